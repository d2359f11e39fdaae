"""Benchmark decontamination as a prefix-filtered set join between benchmark windows and documents.

A window is a set of word shingles, all of which must appear in a document span of the same length. Full containment
needs a prefix of only one element, so each window is represented by its rarest shingle in the corpus. That shingle is
the sole join key between documents and windows. Length and position then identify the only span that can match the
window, and its words are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
)

from lapsewise.llm.arrays import ALPHANUMERIC_MASK, WordBatch, list_array, struct_array
from lapsewise.llm.columns import sequence_from_one
from lapsewise.llm.frames import (
    count_values,
    row_key,
    share,
    materialize,
    make_text_udf,
    drop_rejected_rows,
)

# Cap the Bloom filter, which drops most corpus shingles before the join, at 2^26 bits (8 MB) for any benchmark.
MAX_BITMAP_BITS = 26
PROBES_SCHEMA = "struct<n_words long, probes array<struct<shingle long, position long, before long, context string>>>"

_SEPARATORS_TO_SPACES = bytes(
    byte if is_word_byte else 32 for byte, is_word_byte in enumerate(ALPHANUMERIC_MASK)
)


@dataclass(frozen=True)
class ContaminationRule:
    """Flag a document if matches of ``window`` consecutive benchmark words cover at least ``percent`` of its words.

    ``shingle`` is the number of words in a join key. It affects performance only, not the result.
    """

    window: int = 13
    percent: int = 5
    shingle: int = 4


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (0-based positions), ``item_ids`` (sorted) and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than a window counts as one window. Texts are split into
    words on ASCII punctuation and whitespace, with A-Z lower-cased. Texts without words match nothing. Rows with the
    same item id count as one item. An item with a null id contributes to ``hit_words`` but not to ``item_ids``.
    A document exactly at the threshold is contaminated. Other input columns are dropped.
    """
    return _compute_overlap(docs, benchmark, rule).select(
        "key.doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that are not contaminated, with all their columns."""
    return drop_rejected_rows(
        docs, _compute_overlap(docs, benchmark, rule).filter("contaminated")
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, rule))
    prefixes = materialize(_select_rarest_shingles(windows, docs))
    shingle_filter = _broadcast_shingle_filter(prefixes)
    probe_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: shingle_filter.value.probes(texts, rule.window),
        PROBES_SCHEMA,
    )
    doc_probes = materialize(
        docs.select(row_key().alias("key"), probe_udf("text").alias("found")).select(
            "key", "found.*"
        )
    )

    start = col("position") - col("offset")
    length = size("words")
    matches = (
        doc_probes.select("key", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .filter((start >= 0) & (start + length <= col("n_words")))
        .filter(_slice_context(col("before") - col("offset"), length) == col("words"))
    )
    matches = materialize(matches.select("key", "words", start.alias("start")))
    covered_positions = sequence("start", col("start") + length - 1)
    hit_words = matches.select("key", explode(covered_positions).alias("hit_words"))
    matched_items = (
        matches.select("key", "words")
        .distinct()
        .join(windows.select("words", "item_id"), "words")
    )

    result = doc_probes.select("key", "n_words")
    for hits in (
        hit_words,
        matched_items.select("key", col("item_id").alias("item_ids")),
    ):
        col_name = hits.columns[1]
        hits_per_doc = hits.groupBy("key").agg(
            sort_array(collect_set(col_name)).alias(col_name)
        )
        result = result.join(hits_per_doc, "key", "left").withColumn(
            col_name, coalesce(col_name, array())
        )
    n_hit_words = size("hit_words").cast("long")
    return result.withColumn(
        "contaminated",
        (n_hit_words > 0) & (100 * n_hit_words >= rule.percent * col("n_words")),
    )


def _slice_context(offset: Column, length: Column) -> Column:
    return F.slice(
        split("context", " "), greatest(offset + 1, lit(1)).cast("int"), length
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per sliding window: ``item_id``, ``words``, hashed ``shingles`` and the shingle ``width``."""
    width = min(rule.shingle, rule.window)

    def tokenize(texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts, ALPHANUMERIC_MASK)
        word_strings = pa.array(
            words.data.translate(_SEPARATORS_TO_SPACES).split(), pa.binary()
        ).cast(pa.string())
        hashes = words.shingles(width)[0].view(np.int64)
        return struct_array(
            words=list_array(words.offsets, word_strings),
            shingles=list_array(words.offsets, hashes),
        )

    tokenize_udf = make_text_udf(
        benchmark.sparkSession,
        tokenize,
        "struct<words array<string>, shingles array<long>>",
    )
    length = least(size("words"), lit(rule.window))
    return (
        benchmark.select("item_id", inline(array(tokenize_udf("text"))))
        .filter(size("words") > 0)
        .withColumn("first", explode(sequence_from_one(size("words") - length + 1)))
        .select(
            "item_id",
            F.slice("words", col("first"), length).alias("words"),
            F.slice(
                "shingles", col("first"), greatest(length - width + 1, lit(1))
            ).alias("shingles"),
            least(length, lit(width)).alias("width"),
        )
    )


def _select_rarest_shingles(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the ``shingle`` with the lowest corpus frequency, and its ``offset``, for each distinct window."""
    window_shingles = windows.select(
        "words", "width", posexplode("shingles").alias("offset", "shingle")
    )
    shingle_filter = _broadcast_shingle_filter(window_shingles)
    counts = count_values(
        docs,
        lambda texts: shingle_filter.value.passing(
            WordBatch.of(texts, ALPHANUMERIC_MASK)
        )[0],
        "shingle",
    )
    rarest = F.min(struct(coalesce("n", lit(0)), "shingle", "offset")).alias("rarest")
    rarest_per_window = (
        window_shingles.join(counts, "shingle", "left")
        .groupBy("words", "width")
        .agg(rarest)
    )
    return rarest_per_window.select("words", "width", "rarest.shingle", "rarest.offset")


def _broadcast_shingle_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the shingles. An oversized benchmark only sends more false positives to the join."""
    n_shingles, widths = shingles.agg(count("*"), collect_set("width")).first()
    bitmap = np.zeros(
        1 << (min(n_shingles.bit_length() + 14, MAX_BITMAP_BITS) - 6), np.int64
    )
    block_mask = expr(
        "bit_or(shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63)))"
    )
    block_index = shiftright("shingle", 32).bitwiseAND(len(bitmap) - 1)
    block_indices, block_masks = (
        shingles.groupBy(block_index).agg(block_mask).toArrow().columns
    )
    bitmap[block_indices.to_numpy()] = block_masks.to_numpy()
    return share(shingles.sparkSession, _ShingleFilter(bitmap, sorted(widths)))


@dataclass(frozen=True)
class _ShingleFilter:
    bitmap: np.ndarray
    widths: list[int]

    def passing(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles that may be in the benchmark and their first-word indices, sorted by index."""
        candidates = [np.zeros((2, 0), np.int64)]
        for width in self.widths:
            hashes, is_full = words.shingles(width)
            hashes = hashes.view(np.int64)
            blocks = self.bitmap.take((hashes >> 32) & (len(self.bitmap) - 1))
            positions = np.flatnonzero(
                (blocks >> (hashes & 63)) & (blocks >> ((hashes >> 6) & 63)) & is_full
            )
            candidates.append(np.stack([hashes[positions], positions]))
        hashes, positions = np.concatenate(candidates, axis=1)
        order = np.argsort(positions, kind="stable")
        return hashes[order], positions[order]

    def probes(self, texts: pa.Array, window_size: int) -> pa.Array:
        """Return each text's candidate shingles with the surrounding words that a window could cover."""
        words = WordBatch.of(texts, ALPHANUMERIC_MASK)
        shingles, positions = self.passing(words)
        text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        first_positions = np.maximum(
            positions - window_size + 1, words.offsets[text_indices]
        )
        last_positions = (
            np.minimum(positions + window_size, words.offsets[text_indices + 1]) - 1
        )
        contexts = [
            b" ".join(
                words.data[start:end].translate(_SEPARATORS_TO_SPACES).split()
            ).decode()
            for start, end in zip(
                words.starts[first_positions].tolist(),
                words.ends[last_positions].tolist(),
            )
        ]
        probes = struct_array(
            shingle=shingles,
            position=positions - words.offsets[text_indices],
            before=positions - first_positions,
            context=pa.array(contexts, pa.string()),
        )
        return struct_array(
            n_words=words.counts(),
            probes=list_array(np.searchsorted(positions, words.offsets), probes),
        )
