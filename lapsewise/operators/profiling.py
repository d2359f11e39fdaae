"""Column profiling for arbitrary tables: exact, or sketch-based to avoid shuffling column values."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, row_number

from lapsewise.functions.statistics import distinct_sketch
from lapsewise.operators.summaries import union_all

TOP_VALUES = 10

# A value is frequent at 2% of rows or more and rare below 1%. The sketch error is under 0.1% of rows, so
# a threshold at the midpoint includes every frequent value and excludes every rare one.
FREQUENT_VALUE_MIN_SHARE = 0.015
MAX_TRACKED_VALUES = 3000


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type, null count, exact distinct count and, for non-string columns, min and max."""
    return _describe_tables(tables, _profile_columns)


def top_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's most frequent values, including null."""
    # Spark applies the rank limit per partition before the shuffle, so no task receives all of a column's values.
    frequency_window = Window.partitionBy("table_name", "column_name").orderBy(
        desc("n"), asc_nulls_last("value_text")
    )
    return (
        _describe_tables(
            tables,
            lambda rows: _value_counts(rows).select("position", "value_text", "n"),
        )
        .select(
            "table_name",
            "column_name",
            row_number().over(frequency_window).alias("value_rank"),
            "value_text",
            "n",
        )
        .filter(col("value_rank") <= TOP_VALUES)
    )


def approx_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact null count and approximate distinct count."""

    def build_agg_sql(column: str) -> str:
        return (
            f"count(*) AS n_rows, count(*) - count({column}) AS n_null,"
            f" hll_sketch_estimate({distinct_sketch(column)}) AS approx_distinct"
        )

    return _describe_tables(
        tables, lambda rows: _aggregate_columns(rows, build_agg_sql)
    )


def approx_frequent_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find each column's frequent non-null values (heavy hitters), such as hot keys and sentinel amounts."""

    def build_agg_sql(column: str) -> str:
        top_k_sql = f"approx_top_k({column}, {int(1 / FREQUENT_VALUE_MIN_SHARE) + 10}, {MAX_TRACKED_VALUES})"
        format_item_sql = (
            "c -> struct(string(c.item) AS value_text, c.count AS approx_count)"
        )
        return f"transform({top_k_sql}, {format_item_sql}) AS candidates, count(*) AS n_rows"

    return (
        _describe_tables(tables, lambda rows: _aggregate_columns(rows, build_agg_sql))
        .selectExpr("table_name", "column_name", "inline(candidates)", "n_rows")
        .filter(
            f"value_text IS NOT NULL AND approx_count >= {FREQUENT_VALUE_MIN_SHARE} * n_rows"
        )
    )


def _describe_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile each table with its columns renamed c0, c1, ..., then map ``position`` back to the column name."""
    return union_all(
        profile_fn(
            rows.toDF(*(f"c{position}" for position in range(len(rows.columns))))
        )
        .select(
            lit(name).alias("table_name"),
            _lookup_by_position(rows.columns).alias("column_name"),
            "*",
        )
        .drop("position")
        for name, rows in tables.items()
    )


def _lookup_by_position(values: list[str]) -> Column:
    return lit(values)[col("position")]


def _aggregate_columns(
    rows: DataFrame, build_agg_sql: Callable[[str], str]
) -> DataFrame:
    """Compute the same aggregates for every column in one pass; return one row per column."""
    structs = (
        f"struct({i} AS position, {build_agg_sql(column)})"
        for i, column in enumerate(rows.columns)
    )
    return rows.selectExpr(f"array({', '.join(structs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def _value_counts(rows: DataFrame) -> DataFrame:
    """Count the values of all columns in one pass. Input columns outside a row's grouping set are null."""
    position_cases = " ".join(
        f"WHEN grouping({column}) = 0 THEN {i}" for i, column in enumerate(rows.columns)
    )
    return (
        rows.groupingSets([[column] for column in rows.columns], *rows.columns)
        .agg(expr(f"CASE {position_cases} END AS position"), expr("count(*) AS n"))
        .withColumn("value_text", _coalesce_as_string(rows.columns))
    )


def _coalesce_as_string(expressions: list[str]) -> Column:
    return expr(
        f"coalesce({', '.join(f'string({value})' for value in [*expressions, 'NULL'])})"
    )


def _profile_columns(rows: DataFrame) -> DataFrame:
    non_string_cols = [column for column, dtype in rows.dtypes if dtype != "string"]
    zero_counts = rows.sparkSession.range(
        len(rows.columns), numPartitions=1
    ).selectExpr("int(id) AS position", "0L AS n")
    null_count_sql = "sum(IF(value_text IS NULL, n, 0))"
    return (
        union_all([_value_counts(rows), zero_counts])
        .groupBy("position")
        .agg(
            _lookup_by_position([dtype for _, dtype in rows.dtypes]).alias("data_type"),
            expr("sum(n) AS n_rows"),
            expr(f"{null_count_sql} AS n_null"),
            expr(f"{null_count_sql} / greatest(sum(n), 1) AS null_rate"),
            expr("count(value_text) AS n_distinct"),
            _coalesce_as_string([f"min({column})" for column in non_string_cols]).alias(
                "min_value"
            ),
            _coalesce_as_string([f"max({column})" for column in non_string_cols]).alias(
                "max_value"
            ),
        )
    )
