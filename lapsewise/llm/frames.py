"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, struct, xxhash64

from lapsewise.session import make_scratch_path

# NumPy is fastest on arrays that fit in the CPU cache.
SLICE_BYTES = 1 << 19
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# About 100 MB as a hash table of fixed-width keys.
MAX_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory as Parquet and read it back.

    Like a checkpoint, this survives executor loss. It also allows column pruning and gives the planner accurate sizes.
    """
    path = make_scratch_path(df.sparkSession, "corpus")
    df.write.option("parquet.block.size", 16 << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a table of fixed-width keys and add a broadcast hint if it is small. Larger tables use a shuffle join."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def row_key() -> Column:
    """Build a join key from the document id and text hash that also works for null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in the ``key`` column of ``rejected``."""
    rejected_keys = broadcast_if_small(materialize(rejected.select("key").distinct()))
    return docs.join(rejected_keys, row_key() == rejected_keys["key"], "left_anti")


def sample_rows(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing ``key_cols``. Return all rows if they fit."""
    sample_hash = pmod(xxhash64(*key_cols), lit(1 << 62))
    oversampled_fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(sample_hash <= int(oversampled_fraction * (1 << 62)))
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size model along with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``SLICE_BYTES``."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64)
        // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of type ``return_type`` from a kernel that returns one value per text in a batch."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    limit_arrow_batch_size(spark)
    return arrow_udf(apply_kernel, return_type)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to keep batches of long texts small, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def count_values(
    docs: DataFrame, kernel: Callable[[pa.Array], np.ndarray], value_col: str
) -> DataFrame:
    """Count the 64-bit values that ``kernel`` extracts from all texts. Return ``value_col`` and ``n``.

    Each task pre-aggregates, so even a frequent value is sent to Spark only once per two million values extracted.
    """

    def aggregate_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(chunks).view(np.int64), return_counts=True)),
            [value_col, "n"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            chunks += [
                kernel(batch["text"][row_slice])
                for row_slice in text_slices(batch["text"])
            ]
            if sum(map(len, chunks)) >= 2_000_000:
                yield aggregate_counts(chunks)
                chunks = []
        if chunks:
            yield aggregate_counts(chunks)

    limit_arrow_batch_size(docs.sparkSession)
    return (
        docs.select("text")
        .mapInArrow(count_partition, f"{value_col} long, n long")
        .groupBy(value_col)
        .agg(F.sum("n").alias("n"))
    )
