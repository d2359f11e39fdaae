"""Helpers for combining results from multiple DataFrames into one report."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = union_all(summaries)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def values_to_df(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Return one row per value, so that a report can include entries that have no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def count_rows(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Count the rows of each DataFrame in one pass, returning its name in ``name_column`` and count in ``n_rows``."""
    spark = next(iter(dfs.values())).sparkSession
    tagged_dfs = (
        df.select(lit(name).alias(name_column), expr("1 AS tick"))
        for name, df in dfs.items()
    )
    return (
        union_all([*tagged_dfs, values_to_df(spark, name_column, dfs)])
        .groupBy(name_column)
        .agg(count("tick").alias("n_rows"))
    )


def find_duplicate_keys(df: DataFrame, key_columns: Iterable[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row counts."""
    return df.groupBy(*key_columns).agg(count("*").alias("n_rows")).filter("n_rows > 1")
