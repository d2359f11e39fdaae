"""Exact ranks, running totals and quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from lapsewise.session import materialize, get_shuffle_partitions


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<column>_so_far`` and a total ``<column>_total`` within each group.

    A window over ``group_cols`` would sort each group in a single task. Instead, rows are evenly
    range-partitioned and summed per partition, and only a group's subtotals are combined in one task.
    ``order_cols`` must uniquely order the rows within a group.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partition_keys = {"owner": struct(*group_cols), "slice": spark_partition_id()}
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *group_cols, *order_cols).withColumns(
            partition_keys
        )
    )

    group_window = Window.partitionBy("owner").orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend one row per group and partition with its starting offsets and group totals to avoid a join.
    offsets = (
        partitioned.groupBy("owner", "slice")
        .agg(*(F.sum(col).alias(col) for col in value_cols))
        .select(
            "owner",
            "slice",
            lit(True).alias("opens"),
            *(
                zeroifnull(F.sum(col).over(preceding_window)).alias(f"{col}_before")
                for col in value_cols
            ),
            *(
                F.sum(col).over(unbounded_window).alias(f"{col}_total")
                for col in value_cols
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy("slice", "owner")
        .orderBy(isnull("opens"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{col}_so_far": F.sum(coalesce(f"{col}_before", col)).over(cumulative_window)
        for col in value_cols
    }
    totals |= {
        f"{col}_total": F.max(f"{col}_total").over(cumulative_window)
        for col in value_cols
    }
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(num_partitions, "slice")
        .withColumns(totals)
        .filter("opens IS NULL")
        .select(*df.columns, *totals)
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``."""
    ranked = with_running_totals(
        df.withColumn("row", lit(1)), group_cols, order_cols, ["row"]
    )
    return ranked.selectExpr(
        *df.columns, "row_so_far AS rank", "row_total AS group_size"
    )


def exact_quantiles(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return linearly interpolated quantiles per group, and any aggregates in ``extra_aggs``.

    ``value_counts`` has one row per group and ``value``, with its frequency ``n``. Spark's built-in exact
    percentile would hold all of a group's distinct values in one task's memory. ``extra_aggs`` may reference
    ``n_total`` and, for each column in ``sum_cols``, ``<column>_total``.
    """

    def value_at(position: str) -> str:
        return f"max(IF({position} BETWEEN n_so_far - n AND n_so_far - 1, value, NULL))"

    def interpolate_quantile(q: float) -> Column:
        position = f"{q}D * (n_total - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    return (
        with_running_totals(value_counts, group_cols, ["value"], ["n", *sum_cols])
        .groupBy(*group_cols)
        .agg(
            *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
            *extra_aggs,
        )
    )
