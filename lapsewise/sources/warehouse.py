"""A file-based table store with atomic commits.

Overwriting a Parquet directory in place exposes partial data if the job fails, and a job cannot read and
overwrite the same table. Spark therefore always writes to a new directory (*staging*), and a small versioned
manifest then records the directories that make up each table (*publishing*). Superseded directories are kept
for active readers; ``superseded_folders`` lists them for the deployment's retention job.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lapsewise.session import parallel_map, make_scratch_path
from lapsewise.sources.csv_files import read_csv, write_csv
from lapsewise.sources.folders import Folder
from lapsewise.sources.layouts import LAYOUTS

MANIFEST_FOLDER = "_manifests"
DEFAULT_PARTITION = "all"

# Account IDs dominate the size of every large table, and Spark's default codec barely compresses them.
COMPRESSION = "zstd"

# Each append adds a directory. Once a partition has this many, the next append compacts them into one.
MAX_APPENDS = 32

# On local file systems a rename can overwrite its target, so serialize publishes across an application's threads.
_PUBLISH_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """The requested table does not exist."""


class WriteConflictError(RuntimeError):
    """Another job modified the table after this update read it. The update is safe to retry."""


@dataclass(frozen=True)
class TableVersion:
    """A table's directories by partition, and the last batch ID applied by each stream."""

    format: str
    schema: dict
    folders: dict[str, list[str]]
    batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Manifest:
    """A published warehouse state: its table versions and the ``source`` location of externally stored inputs."""

    number: int = 0
    tables: dict[str, TableVersion] = field(default_factory=dict)
    source: str | None = None


@dataclass(frozen=True)
class StagedChange:
    """A table version that is written but not yet published. An update is valid only while ``base`` is current."""

    table: str
    version: TableVersion
    is_update: bool = False
    base: TableVersion | None = None

    def marking(self, stream_id: str, batch_id: int) -> StagedChange:
        """Return a copy that records ``batch_id`` as applied by ``stream_id`` in the same commit."""
        batches = {**self.version.batches, stream_id: batch_id}
        return replace(self, version=replace(self.version, batches=batches))


class Warehouse:
    """The tables stored under ``root``, which defaults to a new path in the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(
            spark, root or make_scratch_path(spark, "warehouse")
        ).address()
        self._manifests = Folder(spark, f"{self.root}/{MANIFEST_FOLDER}")

    def manifest(self) -> Manifest:
        """Return the latest published manifest."""
        # Manifest numbers are contiguous, so binary search avoids listing the many files a long-running stream creates.
        upper_bound = 1
        while self._manifests.has(_manifest_name(upper_bound)):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._manifests.has(_manifest_name(n)),
        )
        if not number:
            return Manifest()
        payload = json.loads(self._manifests.read_text(_manifest_name(number)))
        tables = {
            table: TableVersion(**version)
            for table, version in payload["tables"].items()
        }
        return Manifest(number, tables, payload["source"])

    def tables(self) -> dict[str, TableVersion]:
        """Return the published version of every table."""
        return self.manifest().tables

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``. Later commits do not affect the returned DataFrame."""
        return self._read(self._published(table), partitions)

    def folders(self, table: str) -> list[str]:
        """List a table's current data directories, for tools that read the files directly."""
        return self._paths(self._published(table))

    def write(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        change = self.stage(table, df, file_format)
        self.publish(change)
        return self.preview(change)

    def stage(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> StagedChange:
        """Write a new version of a table without publishing it."""
        folders = self._write_folders(table, df, file_format)
        return StagedChange(
            table, TableVersion(file_format, df.schema.jsonValue(), folders)
        )

    def stage_merge(
        self,
        table: str,
        incoming_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> StagedChange:
        """Stage a rewrite of only the partitions in ``incoming_df``, replacing their rows with ``merge(existing_df)``.

        ``incoming_df`` must have the table's columns and is read more than once. A missing table is treated as empty.
        """
        return self._stage_update(table, incoming_df, merge, keep_stored=False)

    def stage_append(
        self,
        table: str,
        incoming_df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StagedChange:
        """Stage an append of ``incoming_df``.

        If given, ``deduplicate`` receives the existing rows of the affected partitions and returns the rows to append.
        """
        return self._stage_update(
            table, incoming_df, deduplicate or (lambda _: incoming_df), keep_stored=True
        )

    def preview(self, change: StagedChange) -> DataFrame:
        """Read a table as it will be once ``change`` is published."""
        return self._read(change.version)

    def publish(self, *changes: StagedChange, source: str | None = None) -> None:
        """Commit the staged changes atomically, recording the ``source`` they were built from."""
        external_source = source and Folder(self.spark, source).address()
        if external_source == self.root:
            external_source = None
        with _PUBLISH_LOCK:
            while True:
                latest = self.manifest()
                for change in changes:
                    if (
                        change.is_update
                        and latest.tables.get(change.table) != change.base
                    ):
                        raise WriteConflictError(
                            f"{change.table} changed while it was being updated"
                        )
                tables = latest.tables | {
                    change.table: change.version for change in changes
                }
                manifest = Manifest(
                    latest.number + 1, tables, external_source or latest.source
                )
                if self._manifests.create_text(
                    _manifest_name(manifest.number), json.dumps(asdict(manifest))
                ):
                    return

    def superseded_folders(self) -> list[str]:
        """List data directories that no published table references, including those staged by running jobs."""
        unreferenced = []
        for table, version in self.tables().items():
            referenced = {
                path.split("/")[1]
                for paths in version.folders.values()
                for path in paths
            }
            dir_names = Folder(self.spark, f"{self.root}/{table}").names()
            unreferenced += [
                f"{self.root}/{table}/{name}"
                for name in dir_names
                if name not in referenced
            ]
        return sorted(unreferenced)

    def _published(self, table: str) -> TableVersion:
        version = self.tables().get(table)
        if version is None:
            raise MissingTableError(f"there is no table {table} in {self.root}")
        return version

    def _paths(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> list[str]:
        selected = (
            version.folders if partitions is None else {*partitions, DEFAULT_PARTITION}
        )
        return [
            f"{self.root}/{path}"
            for name in sorted(selected)
            for path in version.folders.get(name, ())
        ]

    def _read(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = self._paths(version, partitions)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        if version.format == "csv":
            return read_csv(self.spark, paths, schema, multiline=True)
        reader, (base_path, _, partition_dir) = self.spark.read.schema(schema), paths[
            0
        ].rsplit("/", 2)
        if partition_dir.split("=")[0] in schema.names:
            return (
                reader.option("basePath", base_path)
                .parquet(*paths)
                .select(*schema.names)
            )
        return reader.parquet(*paths)

    def _write_folders(
        self, table: str, df: DataFrame, file_format: str
    ) -> dict[str, list[str]]:
        folder = f"{table}/written=as{uuid.uuid4().hex}"
        layout = LAYOUTS.get(table)
        path = f"{self.root}/{folder}"
        if file_format == "csv":
            write_csv(df, path)
            return {DEFAULT_PARTITION: [folder]}
        if layout is None:
            df.write.parquet(path, compression=COMPRESSION)
            return {DEFAULT_PARTITION: [folder]}

        def write_partition(name: str) -> list[str]:
            partition_df = df.filter(expr(layout.partition) == name)
            partition_df.write.parquet(
                f"{path}/{layout.column}={name}", compression=COMPRESSION
            )
            return [f"{folder}/{layout.column}={name}"]

        if layout.names:
            return dict(
                zip(
                    layout.names,
                    parallel_map(self.spark, write_partition, layout.names),
                )
            )

        df = df.withColumn(layout.column, expr(layout.partition))
        if layout.gather:
            # Unlike repartition, a rebalance lets Spark split a skewed partition across multiple tasks.
            df = df.hint("rebalance", layout.column)
        if layout.order:
            df = df.sortWithinPartitions(layout.column, *layout.order)
        df.write.parquet(path, partitionBy=layout.column, compression=COMPRESSION)
        prefix = f"{layout.column}="
        partition_dirs = (
            name for name in Folder(self.spark, path).names() if name.startswith(prefix)
        )
        return {
            name.removeprefix(prefix): [f"{folder}/{name}"] for name in partition_dirs
        }

    def _stage_update(
        self,
        table: str,
        incoming_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        keep_stored: bool,
    ) -> StagedChange:
        base = self.tables().get(table)
        layout = LAYOUTS.get(table)
        current = base or TableVersion("parquet", incoming_df.schema.jsonValue(), {})
        # Rows written without partitioning may belong to any partition.
        affected = {DEFAULT_PARTITION}
        if layout and current.folders and DEFAULT_PARTITION not in current.folders:
            # Partitions are daily or monthly, so there are few enough to collect to the driver.
            affected = {
                str(row[0])
                for row in incoming_df.selectExpr(layout.partition).distinct().collect()
            }
        if not affected:
            return StagedChange(table, current, is_update=True, base=base)

        existing_df = self._read(current, affected)
        output_df = transform(existing_df)
        needs_compaction = any(
            len(current.folders.get(name, ())) >= MAX_APPENDS for name in affected
        )
        if keep_stored and (
            needs_compaction or (layout and DEFAULT_PARTITION in current.folders)
        ):
            output_df, keep_stored = (
                existing_df.unionByName(output_df).hint("rebalance"),
                False,
            )
        folders = {
            name: paths
            for name, paths in current.folders.items()
            if keep_stored or name not in affected
        }
        if not folders:
            current = replace(current, schema=output_df.schema.jsonValue())
        elif dict(output_df.dtypes) != dict(existing_df.dtypes):
            raise ValueError(
                f"the new rows of {table} do not have the columns of those that stay"
            )
        for name, paths in self._write_folders(
            table, output_df, current.format
        ).items():
            folders[name] = folders.get(name, []) + paths
        return StagedChange(
            table, replace(current, folders=folders), is_update=True, base=base
        )


def _manifest_name(number: int) -> str:
    return f"{number:012d}.json"
