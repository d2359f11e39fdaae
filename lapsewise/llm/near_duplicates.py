"""Near-duplicate clustering: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

No step enumerates all pairs in a bucket, and bucket sizes are not capped.

1. Documents with identical shingle sets are linked up front, and one of them represents the set in later steps.
2. Each bucket member is compared with a single pivot, the most central member. This fully resolves most buckets.
3. If a bucket still spans multiple components, a prefix filter finds all remaining edges between them.

Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    max_by,
    min_by,
    posexplode,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from lapsewise.llm.arrays import (
    WordBatch,
    list_array,
    mix64,
    counts_to_offsets,
    struct_array,
)
from lapsewise.llm.columns import total
from lapsewise.llm.components import connected_components
from lapsewise.llm.frames import broadcast_if_small, materialize, make_text_udf

# A signature keeps 16 bits of each MinHash value, so a band of four fits exactly in one long.
MINHASHES_PER_BAND = 4
MINHASH_BITS = 16
# Upper bound on the false-negative probability that the signature check adds for a pair at the threshold.
SIGNATURE_ERROR_PROBABILITY = 1e-9

SKETCH_SCHEMA = (
    "struct<n_shingles long, set_key long, set_check long, signature array<long>>"
)
SHINGLE_SET_SCHEMA = "struct<set_key long, shingles array<long>>"


@dataclass(frozen=True)
class MinHash:
    """Match texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    A pair with similarity s shares no bucket with probability (1 - s^4)^bands: by default 2.5e-7 at the threshold.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's set size, set hash and MinHash signature, using multiply-shift hashing."""
        shingles, offsets = self._sets(texts)
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        products = np.empty_like(shingles)
        multipliers = mix64(
            np.arange(1, MINHASHES_PER_BAND * self.bands + 1, dtype=np.uint64)
        ) | np.uint64(1)
        minhashes = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=products), starts)
            for factor in multipliers
        ]
        bands = (
            mix64(np.stack(minhashes, axis=1)).astype(np.uint16).ravel().view(np.int64)
        )
        return struct_array(
            n_shingles=np.diff(offsets),
            set_key=_segment_sums(shingles, offsets),
            set_check=_segment_sums(mix64(shingles), offsets),
            signature=list_array(counts_to_offsets(has_shingles * self.bands), bands),
        )

    def shingle_set(self, texts: pa.Array) -> pa.Array:
        """Return each text's set hash and its distinct shingles."""
        shingles, offsets = self._sets(texts)
        return struct_array(
            set_key=_segment_sums(shingles, offsets),
            shingles=list_array(offsets, shingles.view(np.int64)),
        )

    def least_agreement(self) -> int:
        """Return how many MinHash values must match for a miss rate of at most ``SIGNATURE_ERROR_PROBABILITY``."""
        n = MINHASHES_PER_BAND * self.bands
        similarity = self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n)
        )
        return sum(
            cumulative_prob <= SIGNATURE_ERROR_PROBABILITY
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        hashes, counts = mix64(words.shingles(self.width)[0]), words.counts()
        counts = np.maximum(counts - self.width + 1, counts > 0)
        sorted_hashes = [
            np.sort(hashes[start : start + count])
            for start, count in zip(words.offsets.tolist(), counts.tolist())
        ]
        shingles = np.concatenate([hashes[:0], *sorted_hashes])
        offsets = counts_to_offsets(counts)
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            shingles[is_first_occurrence],
            counts_to_offsets(is_first_occurrence)[offsets],
        )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values.view(np.int64))[offsets])


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts as one
    shingle. Texts without words and rows with a null id match nothing and are kept. Rows with the same id form one
    node, so they share a component. A pair exactly at the threshold is a match. Other input columns are dropped.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sketch_udf = make_text_udf(spark, settings.sketch, SKETCH_SCHEMA)
    sketches = materialize(
        docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    dedup_keys = ["set_key", "set_check", "n_shingles"]
    unique_sketches = materialize(
        eligible.groupBy(dedup_keys).agg(
            F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
        )
    )
    exact_matches = eligible.join(
        unique_sketches.select(*dedup_keys, col("doc_id").alias("original")), dedup_keys
    )

    members = materialize(_bucket_members(unique_sketches))
    sets = materialize(
        _build_shingle_sets(
            docs, materialize(members.select("doc_id").distinct()), settings
        )
    )
    pivot_edges = _confirm(
        members.filter("set_key != pivot").select("set_key", "pivot"),
        unique_sketches,
        sets,
        settings,
    )
    initial_components = connected_components(
        pivot_edges.union(exact_matches.select("doc_id", "original"))
    )

    candidates = _find_cross_component_pairs(
        sets.join(
            broadcast_if_small(_find_unresolved_sets(members, initial_components)),
            "set_key",
        ),
        settings,
    )
    cross_edges = _confirm(candidates, unique_sketches, sets, settings)
    merged_components = connected_components(
        _relabel(
            _relabel(cross_edges, "one", initial_components),
            "other",
            initial_components,
        )
    )

    labelled = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    labelled = _relabel(
        _relabel(labelled, "component_id", initial_components),
        "component_id",
        merged_components,
    )
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the lowest id in each cluster, breaking ties by text and preserving all columns.

    Rows with a null id are always kept.
    """
    id_counts = (
        cluster_near_duplicates(docs, settings)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    unaffected_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    same_id_docs = docs.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduplicated = (
        same_id_docs.groupBy("doc_id")
        .agg(min_by(struct("*"), struct("text")).alias("row"))
        .select("row.*")
    )
    return unaffected_docs.union(deduplicated).select(
        *(f"`{name}`" for name in docs.columns)
    )


def _bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Pair each set with the pivot of every multi-member bucket it belongs to. Pivots are also paired with themselves.

    The pivot is the member with the most collisions across all its bands, which makes it central to its group. Each
    aggregate is materialized before it is joined back, so adaptive query execution (AQE) can split skewed buckets.
    """
    bands = unique_sketches.select(
        "set_key", "doc_id", explode("signature").alias("bucket")
    )
    collisions = materialize(
        bands.join(
            materialize(bands.groupBy("bucket").count().filter("count > 1")), "bucket"
        )
    )
    n_collisions = F.sum("count").over(Window.partitionBy("set_key"))
    ranked = collisions.select(
        "bucket", "set_key", struct(n_collisions, "set_key").alias("rank")
    )
    pivots = materialize(
        ranked.groupBy("bucket").agg(max_by("set_key", "rank").alias("pivot"))
    )
    return (
        collisions.join(pivots, "bucket")
        .select("set_key", "doc_id", "pivot")
        .distinct()
    )


def _build_shingle_sets(
    docs: DataFrame, ids: DataFrame, settings: MinHash
) -> DataFrame:
    shingle_set_udf = make_text_udf(
        docs.sparkSession, settings.shingle_set, SHINGLE_SET_SCHEMA
    )
    candidate_docs = docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
    sets = candidate_docs.select("doc_id", shingle_set_udf("text").alias("set")).select(
        "doc_id", "set.*"
    )
    return sets.dropDuplicates(["set_key", "doc_id"])


def _confirm(
    pairs: DataFrame, sketches: DataFrame, sets: DataFrame, settings: MinHash
) -> DataFrame:
    """Verify set key pairs by signature, then by exact Jaccard similarity. Return matching ids ``one`` and ``other``.

    Only the second key of a pair may be skewed. It is joined last, when the rows are large enough for AQE to split the
    skewed partitions.
    """
    sides = ("one", "other")
    pairs = pairs.toDF("one_key", "other_key")
    for side in sides:
        pairs = pairs.join(
            sketches.select("set_key", "signature").toDF(f"{side}_key", side),
            f"{side}_key",
        )
    candidates = pairs.filter(
        total(zip_with("one", "other", _count_matching_minhashes))
        >= settings.least_agreement()
    )
    pairs = candidates = materialize(candidates.select("one_key", "other_key"))
    for side in sides:
        side_sets = sets.select("set_key", "doc_id", "shingles").toDF(
            f"{side}_key", side, f"{side}_set"
        )
        candidate_sets = side_sets.join(
            broadcast_if_small(candidates.select(f"{side}_key")),
            f"{side}_key",
            "left_semi",
        )
        pairs = pairs.join(candidate_sets, f"{side}_key")
    intersection_size = F.size(array_intersect("one_set", "other_set")).cast("long")
    total_size = F.size("one_set").cast("long") + F.size("other_set")
    return pairs.filter(
        (100 + settings.percent) * intersection_size >= settings.percent * total_size
    ).select(*sides)


def _count_matching_minhashes(one_band: Column, other_band: Column) -> Column:
    band_xor = one_band.bitwiseXOR(other_band)
    minhash_diffs = (
        shiftright(band_xor, MINHASH_BITS * index)
        for index in range(MINHASHES_PER_BAND)
    )
    return sum(
        (diff.bitwiseAND((1 << MINHASH_BITS) - 1) == 0).cast("int")
        for diff in minhash_diffs
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    joined = df.join(components.toDF(column, "lowest"), column, "left")
    return joined.withColumn(column, coalesce("lowest", column)).select(df.columns)


def _find_unresolved_sets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``set_key`` and ``component`` of all sets paired with a pivot whose buckets span multiple components."""
    members = _relabel(members, "doc_id", components).withColumnRenamed(
        "doc_id", "component"
    )
    pivots = members.groupBy("pivot").agg(
        (F.min("component") < F.max("component")).alias("is_split")
    )
    unresolved = members.join(
        materialize(pivots.filter("is_split")), "pivot", "left_semi"
    )
    return materialize(unresolved.select("set_key", "component").distinct())


def _find_cross_component_pairs(sets: DataFrame, settings: MinHash) -> DataFrame:
    """Use prefix filtering to return candidate set key pairs that include every match between different components.

    Only shingles that occur in multiple components can contribute. With those in a global rarest-first order, the
    overlap of two sets cannot exceed the number either has remaining (``left``) from their first common shingle on.
    This gives each shingle an upper bound (``reach``) on the size of a matching set, and prunes texts that only share
    a footer without generating their pairs.
    """
    percent = settings.percent
    size = F.size("shingles").cast("long").alias("size")
    shingles = sets.select(
        "set_key", "component", size, explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    sorted_sets = (
        shingles.join(
            materialize(shingle_stats.filter("is_shared").select("shingle", "n")),
            "shingle",
        )
        .groupBy("set_key", "component", "size")
        .agg(
            sort_array(collect_list(struct("n", "shingle")), asc=False)[
                "shingle"
            ].alias("common_first")
        )
    )
    ranked_shingles = sorted_sets.select(
        "set_key",
        "component",
        "size",
        posexplode("common_first").alias("place", "shingle"),
    )
    prefixes = materialize(
        ranked_shingles.withColumn("left", col("place").cast("long") + 1)
        .filter(f"100 * left >= {percent} * size")
        .selectExpr(
            "shingle",
            "set_key",
            "component",
            "size",
            f"{100 + percent} * left div {percent} - size AS reach",
        )
    )
    index_prefixes = prefixes.filter("reach >= size").toDF(
        "shingle", "other_key", "other", "other_size", "other_reach"
    )
    # Join on per-component bounds first, so members of the same component, however large, are never paired.
    component_bounds = index_prefixes.groupBy("shingle", "other").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    pair_filter = "component != other AND other_size <= least(size, reach) AND size <= other_reach"
    probes = (
        prefixes.join(materialize(component_bounds), "shingle")
        .filter(pair_filter)
        .drop("other_size", "other_reach")
    )
    return (
        probes.join(index_prefixes, ["shingle", "other"])
        .filter(pair_filter)
        .select("set_key", "other_key")
        .distinct()
    )
