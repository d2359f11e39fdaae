"""Jobs that profile the raw data and validate the labels rebuilt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import audits, profiling
from lapsewise.plans.tables import TableResolver
from lapsewise.sources.schemas import RAW_TABLES
from lapsewise.sources.warehouse import Warehouse


def column_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute an exact profile of every column in the raw tables, and write the report."""
    return Warehouse(spark, target).write(
        "column_profile", profiling.column_profile(_read_raw_tables(spark, source))
    )


def column_top_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most frequent values of every raw column."""
    return profiling.top_values(_read_raw_tables(spark, source))


def approx_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate distinct counts for every raw column, for cheap routine profiling of large loads."""
    return profiling.approx_column_profile(_read_raw_tables(spark, source))


def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy hitters in every raw column, such as hot account keys and sentinel amounts."""
    return profiling.approx_frequent_values(_read_raw_tables(spark, source))


def data_quality_findings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a report on duplicates, invalid ages, quick resubscriptions, zero payments and missing logs."""
    tables = TableResolver(spark, source)
    findings = audits.data_quality_findings(
        tables["members"], tables["payment_transactions"], tables["user_logs"]
    )
    return Warehouse(spark, target).write("data_quality_findings", findings)


def label_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the rebuilt churn labels against independently recorded billing cycles, and write the report."""
    tables = TableResolver(spark, source)
    report = audits.label_validation(
        tables["billing_cycles"], tables["snapshot_labels"]
    )
    return Warehouse(spark, target).write("label_validation", report)


def label_disagreements(spark: SparkSession, source: str) -> DataFrame:
    """Return the billing cycles whose rebuilt label is incorrect or missing."""
    tables = TableResolver(spark, source)
    return audits.label_disagreements(
        tables["billing_cycles"], tables["snapshot_labels"]
    )


def _read_raw_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    tables = TableResolver(spark, source)
    return {table: tables.read(table, declared=False) for table in RAW_TABLES}
