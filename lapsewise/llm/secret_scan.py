"""Detect secrets using regexes for known formats and a randomness model for everything else.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on identifiers. A long
token is flagged if it is much more likely under the first. Training and scanning use only DataFrame expressions.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from lapsewise.llm.columns import (
    let,
    sequence_from_one,
    prefix_sums,
    total,
    text_or_empty,
)
from lapsewise.llm.frames import sample_rows

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"
TOKEN_CHARACTER_PATTERN = r"[\w+/-]"

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Interpolation weight of the character-class model, which smooths the probabilities of unseen bigrams.
CLASS_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log ratio of transition probabilities (random string vs. identifier) for each ASCII bigram."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score an ASCII string: positive suggests a random string, negative an identifier."""

        def score(table: Column, codes: Column) -> Column:
            bigram_scores = transform(
                sequence_from_one(size(codes) - 1),
                lambda i: table[128 * codes[i - 1] + codes[i]],
            )
            return total(bigram_scores, "double")

        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        ascii_codes = transform(split(token, ""), lambda character: F.ascii(character))
        return let(
            log_ratios,
            lambda table: let(ascii_codes, lambda codes: score(table, codes)),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on the ``sample`` and ``is_random`` columns, skipping rows with a null.

    Bigrams are counted in Spark, so at most 2 * 66 * 66 counts are needed. With no samples, every score is 0.
    """
    bigrams = regexp_extract_all(
        "sample", lit(f"(?=({TOKEN_CHARACTER_PATTERN}{{2}}))"), 1
    )
    counts = (
        samples.select("is_random", explode(bigrams).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    random_probs, identifier_probs = (
        _estimate_transition_probabilities(
            {row["pair"]: row["count"] for row in counts if row["is_random"] == label}
        )
        for label in (True, False)
    )
    log_ratios = [0.0] * 128 * 128
    for pair in random_probs:
        log_ratios[128 * ord(pair[0]) + ord(pair[1])] = round(
            math.log(random_probs[pair] / identifier_probs[pair]), 4
        )
    return RandomnessModel(tuple(log_ratios))


def _estimate_transition_probabilities(counts: dict[str, int]) -> dict[str, float]:
    """Return the smoothed transition probability P(second | first) for every character bigram."""
    char_to_class = {
        character: char_class
        for char_class in CHARACTER_CLASSES
        for character in char_class
    }
    char_counts = Counter()
    class_counts = Counter()
    class_pair_counts = Counter()
    for (first, second), count in counts.items():
        char_counts[first] += count
        class_counts[char_to_class[first]] += count
        class_pair_counts[char_to_class[first], char_to_class[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = char_to_class[first]
        target = char_to_class[second]
        class_prob = (
            (class_pair_counts[source, target] + 1)
            / (class_counts[source] + len(CHARACTER_CLASSES))
            / len(target)
        )
        char_prob = (counts.get(first + second, 0) + class_prob) / (
            char_counts[first] + 1
        )
        return CLASS_WEIGHT * class_prob + (1 - CLASS_WEIGHT) * char_prob

    return {
        first + second: estimate_probability(first, second)
        for first, second in product(ALPHABET, repeat=2)
    }


def generate_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic training samples in the corpus's languages, for use when no labelled data is available.

    Adjacent words from at most ``max_documents`` documents are joined into identifiers (snake_case, camelCase, etc.).
    Their MD5 digests, in common key encodings such as hex and Base64, provide the random strings.
    """
    word_pairs = regexp_extract_all(
        lower(text_or_empty()), lit(r"\b[a-z]+ [a-z]+\b"), 0
    )
    sampled_docs = sample_rows(docs.select("doc_id", "text"), max_documents, "doc_id")
    pairs = sampled_docs.select(explode(word_pairs).alias("pair"))
    first, second = (split("pair", " ")[index] for index in (0, 1))
    number = pmod(xxhash64("pair"), lit(2100)).cast("string")
    identifiers = [
        *(concat_ws(separator, first, second) for separator in ("", "_", "-", "/")),
        concat(first, initcap(second)),
        concat(initcap(first), initcap(second)),
        upper(concat_ws("_", first, second)),
        concat_ws("_", first, number, second),
    ]
    digest = md5("pair")
    base64 = F.base64(unhex(digest))
    keys = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(base64),
        lower(base64),
    ]
    labelled = [
        struct(sample.alias("sample"), lit(is_random).alias("is_random"))
        for is_random, samples in ((False, identifiers), (True, keys))
        for sample in samples
    ]
    return pairs.distinct().select(inline(array(*labelled)))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_ratio: float = 10.0,
    min_ratio_per_character: float = 0.4,
) -> DataFrame:
    """Add a ``spans`` column of (kind, start, exclusive end) in code points. Null or empty text yields no spans.

    Ties on start are ordered by kind: 'assign' (a value assigned to a name such as password), 'access' (a cloud access
    key), 'hex', then 'random' (a token of at least ``min_length`` characters whose log-likelihood ratio meets both
    thresholds). A 'random' span is dropped if the previous span already covers it.
    """
    text = text_or_empty()

    def is_random(token: Column) -> Column:
        threshold = greatest(lit(min_ratio), min_ratio_per_character * length(token))
        return model.log_likelihood_ratio(token) >= threshold

    rules = {
        "assign": (
            ASSIGNMENT_PATTERN,
            lambda match: length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH,
        ),
        "access": (ACCESS_KEY_PATTERN, lambda match: lit(True)),
        "hex": (HEX_KEY_PATTERN, lambda match: lit(True)),
        "random": (
            f"(?<!{TOKEN_CHARACTER_PATTERN}){TOKEN_CHARACTER_PATTERN}{{{min_length},}}={{0,2}}",
            is_random,
        ),
    }
    all_spans = concat(
        *(
            _find_spans(text, kind, rank, *rule)
            for rank, (kind, rule) in enumerate(rules.items())
        )
    )

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (span["kind"] != "random") | (
                span["end"] > coalesce(get(spans, index - 1)["end"], lit(0))
            )

        fields = ("kind", "start", "end")
        return transform(
            F.filter(spans, should_keep),
            lambda span: struct(*(span[name].alias(name) for name in fields)),
        )

    return docs.withColumn("spans", let(sort_array(all_spans), drop_redundant_spans))


def _find_spans(
    text: Column,
    kind: str,
    rank: int,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return spans for matches that satisfy ``predicate``. End offsets are prefix sums of gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = when(
            array_contains(matches["accepted"], True), split(text, pattern)
        ).otherwise(array())
        segment_lengths = transform(
            gaps, lambda gap, index: length(gap) + get(matches, index)["length"]
        )

        def to_span(end: Column, index: Column) -> Column:
            match = get(matches, index)
            start = (end - match["length"]).alias("start")
            span = struct(
                start,
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(kind).alias("kind"),
            )
            return when(match["accepted"], span)

        return array_compact(transform(prefix_sums(segment_lengths), to_span))

    def evaluate_match(match: Column) -> Column:
        return struct(length(match).alias("length"), predicate(match).alias("accepted"))

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match),
        build_spans,
    )
