"""Read input tables stored at ``<folder>/<table>.parquet``, each a single file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.folders import Folder
from lapsewise.sources.schemas import get_schema_ddl
from lapsewise.sources.warehouse import MissingTableError


def has_input(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether the input table exists in ``folder``."""
    return Folder(spark, folder).has(f"{table}.parquet")


def read_input(
    spark: SparkSession, folder: str, table: str, declared: bool = True
) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema from its files if ``declared`` is False."""
    if not has_input(spark, folder, table):
        raise MissingTableError(f"there is no table {table} in {folder}")
    reader = spark.read.schema(get_schema_ddl(table)) if declared else spark.read
    return reader.parquet(f"{folder}/{table}.parquet")


def stream_input(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")
