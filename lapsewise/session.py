"""Spark session setup, shared scratch storage, and helpers for running Spark jobs concurrently."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Compressed rows expand to about 30x their stored size in a task that groups and sorts them.
STORED_BYTES_PER_TASK = 8 * 2**20

# The value Spark reports when a table's size is unknown.
UNKNOWN_SIZE = 2**63 - 1

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Partitions are monthly or daily. For a few dozen, a listing job or one task per partition is mostly overhead.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build compiles far more than the default 100 classes, and jobs share most of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("lapsewise").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lapsewise-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it can be reused even after executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count sized for the largest source table, and at least the session's shuffle partitions.

    With a fixed count, the data each task sorts in memory would grow with the table until it spills.
    """
    max_table_bytes = max(
        (size for df in dfs for size in _get_table_sizes(df)), default=0
    )
    return max(
        get_shuffle_partitions(dfs[0].sparkSession),
        math.ceil(max_table_bytes / STORED_BYTES_PER_TASK),
    )


def repartition_by_keys(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, defaulting to the session's shuffle partitions.

    The explicit count stops adaptive query execution (AQE) from coalescing them. AQE considers only byte size,
    so it would put small but compute-heavy workloads into a single task.
    """
    return df.repartition(tasks or get_shuffle_partitions(df.sparkSession), *keys)


@contextmanager
def job_threads(spark: SparkSession, width: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action to a thread pool with the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(width) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def parallel_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item on up to ``width`` threads so the resulting Spark jobs run concurrently."""
    with job_threads(spark, width) as submit:
        futures = [submit(action, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent actions concurrently and return their results in order."""
    return tuple(parallel_map(spark, lambda action: action(), actions, len(actions)))


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a self-contained module with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(module)


def _get_table_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each stored table that ``df`` reads, based on Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return [size for size in sizes if size != UNKNOWN_SIZE]
