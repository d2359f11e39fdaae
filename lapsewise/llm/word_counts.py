"""A word-level unigram model with add-one smoothing, used as the baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    size,
)

from lapsewise.llm.arrays import WordBatch, list_array, struct_array
from lapsewise.llm.frames import (
    count_values,
    row_key,
    share,
    materialize,
    make_text_udf,
)

WORD_LOOKUP_SCHEMA = "struct<n_words long, common_sum double, rare_words array<long>>"


def unigram_scores(
    docs: DataFrame, train_df: DataFrame, n_common_words: int = 250_000
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (log10) per distinct document.

    Tokens are ASCII-lowercased words, compared as 64-bit hashes, plus one end-of-document token. All training tokens
    are counted. Counts for up to ``n_common_words`` frequent words are broadcast to avoid join skew, and the rest are
    looked up with a join, so the limit does not affect the results.
    """
    word_counts = materialize(
        count_values(train_df, lambda texts: WordBatch.of(texts).hashes, "word")
    )
    n_end_tokens = train_df.count()
    n_words, n_distinct = word_counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    common_log_counts = share(
        docs.sparkSession, _collect_common_word_log_counts(word_counts, n_common_words)
    )

    def look_up_words(texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts)
        hashes = words.hashes.view(np.int64)
        log_counts = common_log_counts.value.reindex(hashes, fill_value=0.0).to_numpy()
        rare_indices = np.flatnonzero(log_counts == 0)
        return struct_array(
            n_words=words.counts(),
            common_sum=np.bincount(words.owners(), log_counts, len(texts)).astype(
                float
            ),
            rare_words=list_array(
                np.searchsorted(rare_indices, words.offsets), hashes[rare_indices]
            ),
        )

    lookup_col = make_text_udf(docs.sparkSession, look_up_words, WORD_LOOKUP_SCHEMA)(
        "text"
    ).alias("found")
    doc_stats = materialize(
        docs.select(row_key().alias("key"), lookup_col)
        .select("key", "found.*")
        .dropDuplicates(["key"])
    )
    rare_word_stats = (
        doc_stats.select("key", explode("rare_words").alias("word"))
        .join(word_counts, "word")
        .groupBy("key")
        .agg(
            count("*").alias("n_rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_sum"),
        )
    )
    n_tokens = col("n_words") + 1
    denominator = n_words + n_end_tokens + n_distinct + bool(n_end_tokens) + 1
    log_numerator = col("common_sum") + col("rare_sum") + math.log10(n_end_tokens + 1)
    return (
        doc_stats.join(rare_word_stats, "key", "left")
        .fillna(0, ["n_rare_known", "rare_sum"])
        .select(
            "key",
            n_tokens.alias("n_tokens"),
            (
                col("n_words")
                - size("rare_words")
                + col("n_rare_known")
                + int(n_end_tokens > 0)
            ).alias("n_known"),
            lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
            (log_numerator - n_tokens * math.log10(denominator)).alias("base_score"),
        )
    )


def _collect_common_word_log_counts(word_counts: DataFrame, limit: int) -> pd.Series:
    """Collect log10(count + 1) by word, using the lowest power-of-two count threshold met by up to ``limit`` words."""
    histogram = dict(word_counts.groupBy(length(F.bin("n"))).count().collect())
    min_bits = next(
        cutoff
        for cutoff in range(1, 65)
        if sum(n for bits, n in histogram.items() if bits >= cutoff) <= limit
    )
    common_words = word_counts.where(col("n") >= 1 << (min_bits - 1)).toArrow()
    return pd.Series(
        np.log10(common_words["n"].to_numpy() + 1.0), common_words["word"].to_numpy()
    )
