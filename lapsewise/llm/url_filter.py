"""URL filtering by longest matching rule, with a fallback to gradient-boosted trees trained on URL features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from lapsewise.llm.columns import total
from lapsewise.llm.frames import sample_rows, materialize

# Prior weight, in labelled URLs, used to smooth each suffix's block rate towards the overall rate.
SUFFIX_SMOOTHING = 5.0
TRAINING_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` ('allow' or 'block') to URLs on ``host`` or its subdomains with the path prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and its suffix statistics. With fewer than two classes, ``trees`` is None and the rate is used."""

    trees: GBTClassificationModel | None
    suffix_counts: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and any path, query or fragment; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, excluding any query or fragment; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url, lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group_index
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and ``verdict`` (or null). The first rule wins ties."""
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed_df = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed_df.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 200_000,
    n_trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train a GBT classifier on a hash-based sample of up to ``max_examples`` distinct (``url``, ``blocked``) rows.

    Rows containing nulls are dropped. Suffix features use 5-fold out-of-fold target encoding, which avoids label
    leakage and makes the training features resemble those of unseen URLs.
    """
    examples = materialize(
        sample_rows(
            labelled_df.select("url", "blocked").dropna().distinct(),
            max_examples,
            "url",
            "blocked",
        )
    )
    examples = examples.withColumns(
        {"label": col("blocked").cast("double"), "fold": pmod(F.hash("url"), lit(5))}
    )
    n_examples, block_rate = examples.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    count_exprs = [count("*").alias("n"), F.sum("label").alias("n_blocked")]
    suffixes = examples.select(
        "label", "fold", explode(array(*_suffix_keys(col("url")))).alias("suffix")
    )
    suffix_counts = materialize(suffixes.groupBy("suffix").agg(*count_exprs))
    if block_rate in (0, 1):
        return UrlModel(None, suffix_counts, block_rate)

    out_of_fold_df = suffixes.withColumn(
        "fold", explode(array_remove(sequence(lit(0), lit(4)), col("fold")))
    )
    features_df = _with_features(
        examples,
        materialize(out_of_fold_df.groupBy("suffix", "fold").agg(*count_exprs)),
        block_rate,
        "fold",
    )
    train_df = features_df.repartition(-(-n_examples // TRAINING_ROWS_PER_TASK)).select(
        "features", "label"
    )
    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=3, seed=0
    ).fit(train_df)
    return UrlModel(gbt_model, suffix_counts, block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``apply_rules`` columns and ``block_probability``, which determines ``verdict`` when no rule matches.

    The model blocks URLs scoring strictly above ``threshold``. Null URLs are treated as empty. Row count is preserved.
    """
    nested_df = pages.select(struct("*").alias("page"), "url")
    if model.trees is None:
        scored_df = nested_df.select("page", lit(model.block_rate).alias("score"))
    else:
        predictions = model.trees.transform(
            _with_features(nested_df, model.suffix_counts, model.block_rate)
        )
        scored_df = predictions.select(
            "page", vector_to_array("probability")[1].alias("score")
        )
    scored_df = scored_df.select(
        col("page").withField("block_probability", col("score")).alias("page")
    ).select("page.*")
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return apply_rules(scored_df, rules).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    length = greatest(F.length(text), lit(1))
    frequencies = transform(
        array_distinct(split(text, "")),
        lambda char: 1 - F.length(replace(text, char)) / length,
    )
    return total(transform(frequencies, lambda p: -p * log2(p)), "double")


def _lexical_features(
    url: Column, host: Column, path: Column, query: Column
) -> list[Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return [
        *map(F.length, (url, host, path, query)),
        count_matches(path, "/[^/]"),
        count_matches(host, r"\."),
        count_matches(host, "-"),
        *(
            count_matches(text, "[0-9]") / greatest(F.length(text), lit(1))
            for text in (url, host, path)
        ),
        *map(entropy, (url, host)),
        count_matches(query, "[?&][^&]"),
        count_matches(url, "[%@~!*]"),
        url.startswith("https:").cast("int"),
    ]


def _suffix_keys(url: Column) -> list[Column]:
    """Return hashed join keys for the host's last 1, 2 and 3 labels, the file extension, and the first directory."""
    host, path = extract_host(url), extract_path(url)
    parts = [
        *(substring_index(host, ".", -n_labels) for n_labels in (1, 2, 3)),
        regexp_extract(path, r"\.([^./]*+)\z", 1),
        regexp_extract(path, r"\A/([^/]*+)/", 1),
    ]
    return [xxhash64(lit(index), part) for index, part in enumerate(parts)]


def _with_features(
    df: DataFrame, suffix_counts: DataFrame, block_rate: float, *join_keys: str
) -> DataFrame:
    """Add ``features``. The counts are bounded by the training sample, so they are broadcast to avoid skew on hosts."""
    url = coalesce("url", lit(""))
    smoothed_rates = []
    for index, suffix in enumerate(_suffix_keys(url)):
        counts = suffix_counts.withColumnsRenamed(
            {"n": f"n_{index}", "n_blocked": f"n_blocked_{index}"}
        )
        df = df.withColumn("suffix", suffix).join(
            broadcast(counts), ["suffix", *join_keys], "left"
        )
        n, n_blocked = (
            coalesce(f"{name}_{index}", lit(0)) for name in ("n", "n_blocked")
        )
        smoothed_rates.append(
            (n_blocked + SUFFIX_SMOOTHING * block_rate) / (n + SUFFIX_SMOOTHING)
        )
    parsed_df = df.withColumns(
        {
            "url": url,
            "host": extract_host(url),
            "path": extract_path(url),
            "query": _extract_url_part(url, 3),
        }
    )
    lexical_features = _lexical_features(*map(col, ("url", "host", "path", "query")))
    return parsed_df.withColumn(
        "features", array_to_vector(array(*lexical_features, *smoothed_rates))
    )
