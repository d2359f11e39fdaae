"""Score document quality with hierarchical empirical Bayes.

For each label (such as low quality or toxic), a logistic classifier maps the text to a log-likelihood ratio. This
updates a prior: the label's rate among the other documents with the same path, shrunk towards the host rate, which is
in turn shrunk towards the corpus rate. Shrinkage strength is estimated from the corpus itself: sites that differ only
by sampling noise are fully pooled, and a site with few documents always stays close to its parent's rate.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from lapsewise.llm.arrays import (
    ALPHANUMERIC_MASK,
    WordBatch,
    hash_spans,
    list_array,
    encode_utf8,
)
from lapsewise.llm.frames import (
    row_key,
    sample_rows,
    materialize,
    make_text_udf,
    drop_rejected_rows,
)

# SQL predicates on the labels table that define the positive class of each rejection label.
LABEL_CONDITIONS = {"low_quality": "quality = 0", "toxic": "toxic = 1"}

STEM_BYTES = (4, 5, 6, 7)
MAX_INDICATOR_TERMS = 5000
# Minimum G statistic for an indicator term. About one term in a million reaches it by chance.
MIN_INDICATOR_SIGNIFICANCE = 24.0
MIN_INDICATOR_ODDS_RATIO = 10.0
# Indicator terms add no further signal once they make up this fraction of a text's words.
INDICATOR_SATURATION = 0.02
RIDGE_PENALTY = 0.5
# Prior weight, as a pseudo-count of documents, used when there is no between-site variance.
FULL_POOLING_WEIGHT = 1e15

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>=_~^",
    "|",
    "\n",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            index
            for index, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class DocumentClassifier:
    """Per-label indicator terms (``cues``), feature weights and base rates in the training sample."""

    cues: Mapping[str, np.ndarray]
    weights: np.ndarray
    base_rates: tuple[float, ...]

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the per-label log odds of each text, assuming the training sample's base rates."""
        return _matrix_to_list_array(_features(texts, self.cues) @ self.weights)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    conditions: Mapping[str, str] = LABEL_CONDITIONS,
    max_examples: int = 20_000,
) -> DocumentClassifier:
    """Fit the classifier on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    Nulls are ignored per label, and conflicting labels for one id resolve to positive. A label that lacks either
    positive or negative examples is never predicted.
    """
    spark = docs.sparkSession
    doc_labels = labels.groupBy("doc_id").agg(
        array(*(F.max(expr(rule)) for rule in conditions.values())).alias("faults")
    )
    sampled_labels = broadcast(
        sample_rows(materialize(doc_labels), max_examples, "doc_id")
    )
    examples = materialize(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
    )
    indicator_terms = dict(
        zip(conditions, _select_indicator_terms(examples, len(conditions)))
    )

    features_udf = make_text_udf(
        spark,
        lambda texts: _matrix_to_list_array(_features(texts, indicator_terms)),
        "array<double>",
    )
    featurized = examples.select(
        row_key().alias("key"), features_udf("text").alias("features"), "faults"
    )
    sample = (
        featurized.orderBy(xxhash64("key"))
        .limit(max_examples)
        .select("features", "faults")
        .collect()
    )
    n_features = _features(pa.array([""]), indicator_terms).shape[1]
    features = np.array([row["features"] for row in sample]).reshape(-1, n_features)
    targets = np.array([row["faults"] for row in sample], float).reshape(
        -1, len(conditions)
    )
    weights, base_rates = zip(
        *(_fit_logistic(features[~np.isnan(y)], y[~np.isnan(y)]) for y in targets.T)
    )
    return DocumentClassifier(indicator_terms, np.stack(weights, axis=1), base_rates)


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    max_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``kept``, and three probabilities for each label.

    ``<label>_text`` uses only the text, ``<label>_prior`` uses the rest of the site, and ``<label>`` is the posterior.
    A document is kept unless any posterior exceeds ``max_probability``. A null host or path forms its own group.
    A text without words is never kept. All other columns are dropped.
    """
    scores = _compute_posteriors(docs, classifier, host, path, max_probability)
    return scores.select("key.doc_id", *scores.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    max_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all their columns."""
    return drop_rejected_rows(
        docs,
        _compute_posteriors(docs, classifier, host, path, max_probability).where(
            "NOT kept"
        ),
    )


def _compute_posteriors(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    max_probability: float,
) -> DataFrame:
    log_odds_udf = make_text_udf(
        docs.sparkSession, classifier.log_odds, "array<double>"
    )
    text_scores = materialize(
        docs.select(
            row_key().alias("key"),
            xxhash64(host).alias("host"),
            xxhash64(xxhash64(host), path).alias("path"),
            coalesce(col("text").rlike(r"\S"), lit(False)).alias("has_words"),
            log_odds_udf("text").alias("log_odds"),
        )
    )
    label_indices = range(len(classifier.cues))
    text_probs = [_sigmoid(col("log_odds")[i]) for i in label_indices]
    path_stats = materialize(
        text_scores.groupBy("host", "path").agg(
            F.count("*").alias("n"), array(*map(F.sum, text_probs)).alias("sums")
        )
    )
    host_sums = array(*(F.sum(col("sums")[i]) for i in label_indices)).alias(
        "host_sums"
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(F.sum("n").alias("host_n"), host_sums)
    )
    site_stats = materialize(path_stats.join(host_stats, "host"))

    columns = {}
    for i, name, (rate, host_weight, path_weight) in zip(
        label_indices,
        classifier.cues,
        _estimate_priors(host_stats, site_stats, label_indices),
    ):
        # Leave-one-out: each document is counted at one level only and is excluded from its own prior.
        path_sum = col("sums")[i]
        host_sum = col("host_sums")[i]
        host_rate = (host_sum - path_sum + host_weight * rate) / (
            col("host_n") - col("n") + host_weight
        )
        prior = (path_sum - text_probs[i] + path_weight * host_rate) / (
            col("n") - 1 + path_weight
        )
        log_ratio = col("log_odds")[i] - _logit(lit(classifier.base_rates[i]))
        columns |= {
            f"{name}_text": text_probs[i],
            f"{name}_prior": prior,
            name: _sigmoid(_logit(prior) + log_ratio),
        }
    is_kept = reduce(
        lambda acc, name: acc & (columns[name] <= max_probability),
        classifier.cues,
        col("has_words"),
    )
    score_columns = (column.alias(name) for name, column in columns.items())
    return text_scores.join(site_stats.drop("host"), "path").select(
        "key", is_kept.alias("kept"), *score_columns
    )


def _estimate_priors(
    host_stats: DataFrame, site_stats: DataFrame, label_indices: range
) -> list[tuple[float, float, float]]:
    """Return each label's corpus rate and its host and path prior weights, as pseudo-counts of documents."""
    n, *sums = host_stats.agg(
        F.sum("host_n"), *(F.sum(col("host_sums")[i]) for i in label_indices)
    ).first()
    rates = [((label_sum or 0) + 0.5) / ((n or 0) + 1) for label_sum in sums]
    host_rates = [col("host_sums")[i] / col("host_n") for i in label_indices]
    host_weights = _estimate_prior_weights(
        host_stats, col("host_n"), col("host_sums"), lit(n or 1), list(map(lit, rates))
    )
    path_weights = _estimate_prior_weights(
        site_stats, col("n"), col("sums"), col("host_n"), host_rates
    )
    return list(zip(rates, host_weights, path_weights))


def _estimate_prior_weights(
    groups: DataFrame,
    n: Column,
    sums: Column,
    parent_n: Column,
    parent_rates: list[Column],
) -> list[float]:
    """Estimate beta prior weights by the method of moments: the groups' overdispersion is 1 / (weight + 1)."""
    moments = []
    for i, rate in enumerate(parent_rates):
        variance = rate * (1 - rate) * (1 - n / parent_n)
        moments.append(
            struct(
                F.sum(n * (sums[i] / n - rate) ** 2 - variance),
                F.sum(variance * (n - 1)),
            )
        )
    return [
        (
            max(max_excess_var / excess_var - 1, 1.0)
            if max_excess_var and excess_var > 0
            else FULL_POOLING_WEIGHT
        )
        for excess_var, max_excess_var in groups.agg(*moments).first()
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-6)), lit(1 - 1e-6))
    return log(clipped / (1 - clipped))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _hash_terms(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and of longer words' prefix stems, plus the source word index of each hash."""
    terms = [words.hashes]
    word_indices = [np.arange(len(words.hashes))]
    for length in STEM_BYTES:
        word_indices.append(np.flatnonzero(words.ends - words.starts > length))
        terms.append(
            ~hash_spans(
                words.data,
                words.starts[word_indices[-1]],
                np.full(len(word_indices[-1]), length),
            )
        )
    return np.concatenate(terms).view(np.int64), np.concatenate(word_indices)


def _select_indicator_terms(examples: DataFrame, n_labels: int) -> list[np.ndarray]:
    """For each label, return the terms with a much higher document frequency in positive than in negative examples."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts, ALPHANUMERIC_MASK)
        terms, word_indices = _hash_terms(words)
        doc_indices = words.owners()[word_indices]
        unique_indices = np.unique(terms + doc_indices, return_index=True)[1]
        unique_indices = unique_indices[np.argsort(doc_indices[unique_indices])]
        return list_array(
            np.searchsorted(doc_indices[unique_indices], np.arange(len(texts) + 1)),
            terms[unique_indices],
        )

    class_counts = [
        count_if(col("faults")[i] == target)
        for i in range(n_labels)
        for target in (True, False)
    ]
    totals = examples.agg(*class_counts).first()
    terms_udf = make_text_udf(
        examples.sparkSession, extract_distinct_terms, "array<long>"
    )
    occurrences = examples.select(
        "faults", explode_outer(terms_udf("text")).alias("term")
    )
    counts = materialize(
        occurrences.groupBy("term")
        .agg(array(*class_counts).alias("n"))
        .where(array_max("n") > 2)
    )

    def select_top_terms(label_index: int) -> np.ndarray:
        n_positive, n_negative = totals[2 * label_index : 2 * label_index + 2]
        doc_freqs = [col("n")[2 * label_index + offset] for offset in (0, 1)]
        rates = [
            (doc_freqs[0] + 0.5) / (n_positive + 1),
            (doc_freqs[1] + 0.5) / (n_negative + 1),
        ]
        pooled_rate = (doc_freqs[0] + doc_freqs[1] + 1) / (n_positive + n_negative + 2)
        g_statistic = 2 * sum(
            count * log(rate / pooled_rate)
            + (size - count) * log((1 - rate) / (1 - pooled_rate))
            for count, size, rate in zip(doc_freqs, (n_positive, n_negative), rates)
        )
        is_predictive = _logit(rates[0]) - _logit(rates[1]) >= math.log(
            MIN_INDICATOR_ODDS_RATIO
        )
        candidates = counts.where(
            col("term").isNotNull()
            & is_predictive
            & (g_statistic >= MIN_INDICATOR_SIGNIFICANCE)
        )
        return np.array(
            [
                row["term"]
                for row in candidates.orderBy(-g_statistic, "term").take(
                    MAX_INDICATOR_TERMS
                )
            ],
            np.int64,
        )

    return [select_top_terms(i) for i in range(n_labels)]


def _features(texts: pa.Array, indicator_terms: Mapping[str, np.ndarray]) -> np.ndarray:
    """Extract length, character class, repetition and indicator term features. The first column is the intercept."""
    words = WordBatch.of(texts, ALPHANUMERIC_MASK)
    n_texts = len(texts)
    n_words = np.maximum(words.counts(), 1)
    doc_indices = words.owners()
    unclassified_bytes = bytes(
        byte for byte, class_id in enumerate(_BYTE_TO_CLASS) if not class_id
    )
    class_ids = [
        text.translate(_BYTE_TO_CLASS, unclassified_bytes)
        for text in encode_utf8(texts)
    ]
    class_counts = [
        np.array([ids.count(class_id) for ids in class_ids], float)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]

    def compute_duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            (doc_indices << 40) | (hashes >> np.uint64(24)).view(np.int64)
        )
        return (
            np.bincount(
                sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40,
                minlength=n_texts,
            )
            / n_words
        )

    repeat_doc_indices = doc_indices[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    columns = [
        np.ones(n_texts),
        np.log(n_words),
        np.log1p(
            np.bincount(doc_indices, words.ends - words.starts, n_texts) / n_words
        ),
        # Smooth the denominator so that one capital or full stop does not inflate the ratio for a very short text.
        *(np.minimum(count / (n_words + 5), 1) for count in class_counts),
        compute_duplicate_fraction(words.shingles(3)[0]),
        np.bincount(repeat_doc_indices, minlength=n_texts) / n_words,
    ]
    terms, word_indices = _hash_terms(words)
    for label_terms in indicator_terms.values():
        matched_words = np.unique(
            word_indices[pd.Series(terms, copy=False).isin(label_terms).to_numpy()]
        )
        n_matches = np.bincount(doc_indices[matched_words], minlength=n_texts)
        columns += [
            n_matches > 0,
            n_matches > 1,
            np.sqrt(np.minimum(n_matches / n_words / INDICATOR_SATURATION, 1)),
        ]
    return np.stack(columns, axis=1)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression by Newton's method. Return its weights and the positive class rate."""
    weights = np.zeros(features.shape[1])
    if not 0 < targets.sum() < len(targets):
        weights[0] = -100.0
        return weights, 0.5
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    mean[0], scale[0] = 0.0, 1.0
    standardized = (features - mean) / scale
    penalty = np.diag([1e-6] + [RIDGE_PENALTY] * (len(weights) - 1))
    for _ in range(100):
        probs = (1 + np.tanh(standardized @ weights / 2)) / 2
        hessian = (standardized.T * (probs * (1 - probs))) @ standardized + penalty
        step = np.linalg.solve(
            hessian, standardized.T @ (targets - probs) - penalty @ weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    weights /= scale
    weights[0] -= weights @ mean
    return weights, float(targets.mean())
