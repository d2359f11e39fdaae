"""Point-in-time aggregates without range joins.

Anchor rows (the as-of dates) are unioned with events, partitioned by account and sorted once. A running
aggregate then summarises the events preceding each anchor. The cost is linear in the row count, regardless
of how many anchors an account has. Events must be pre-aggregated to a few rows per account and day, so that
the size of each window partition is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import explode, expr, isnull, lit

from lapsewise.session import repartition_by_keys, estimate_num_partitions


class TrailingAggregate(NamedTuple):
    """A SQL aggregate over the events 1 to ``days`` days before the cutoff, or over all prior events by default.

    If ``days`` is set, the aggregate must be a sum or a count, and an empty window yields 0.
    """

    aggregate: str
    days: int | None = None


def by_account(days: DataFrame, *to_meet: DataFrame) -> DataFrame:
    """Repartition daily rows by account if needed, sizing the partition count for ``days`` plus ``to_meet``.

    DataFrames that pass each other as ``to_meet`` are co-partitioned, so combining them needs no further shuffle.
    """
    return repartition_by_keys(
        days, "msno", tasks=estimate_num_partitions(days, *to_meet)
    )


def with_prior_aggregates(
    anchors: DataFrame,
    events: DataFrame,
    aggregates: Mapping[str, str],
    cutoff_expr: str = "cutoff_date",
) -> DataFrame:
    """Add SQL ``aggregates`` over the account's events whose ``day`` is strictly earlier than ``cutoff_expr``."""
    passthrough_columns = ", ".join(
        column for column in anchors.columns if column != "msno"
    )
    packed_anchors = anchors.selectExpr(
        "msno", f"{cutoff_expr} AS day", f"struct({passthrough_columns}) AS anchor"
    )
    # Sort anchors before same-day events to exclude the cutoff day from the window.
    prior_window = (
        Window.partitionBy("msno")
        .orderBy("day", isnull("anchor"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        by_account(packed_anchors, events)
        .unionByName(by_account(events, packed_anchors), allowMissingColumns=True)
        .withColumns(
            {
                name: expr(aggregate).over(prior_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("anchor IS NOT NULL")
        .selectExpr("msno", "anchor.*", *aggregates)
    )


def with_trailing_aggregates(
    snapshots: DataFrame, events: DataFrame, measures: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Add trailing-window measures to snapshots, which must have one row per ``msno`` and ``cutoff_date``.

    A window's total is the running total at the cutoff minus the running total at the window's start. This
    avoids a sliding frame, which would re-aggregate its full 90 days for every row.
    """
    lookbacks = sorted({0, *(measure.days or 0 for measure in measures.values())})
    aggregates = dict.fromkeys(measure.aggregate for measure in measures.values())
    running_columns = {
        aggregate: f"running_{index}" for index, aggregate in enumerate(aggregates)
    }

    passthrough_columns = ", ".join(
        column for column in snapshots.columns if column != "msno"
    )
    # Co-partition snapshots with events before the explode, so that any shuffle moves fewer rows.
    partitioned_snapshots = by_account(snapshots, events)
    anchors = partitioned_snapshots.withColumn(
        "lookback", explode(lit(lookbacks))
    ).selectExpr(
        "msno",
        "cutoff_date",
        "lookback",
        f"IF(lookback = 0, struct({passthrough_columns}), NULL) AS snapshot",
    )
    running_totals = with_prior_aggregates(
        anchors,
        events,
        {name: sql for sql, name in running_columns.items()},
        "date_sub(cutoff_date, lookback)",
    )

    def build_measure_expr(measure: TrailingAggregate) -> str:
        total_column = running_columns[measure.aggregate]
        if measure.days is None:
            return total_column
        offset = lookbacks.index(measure.days)
        total_at_start = f"lead({total_column}, {offset}) OVER (PARTITION BY msno, cutoff_date ORDER BY lookback)"
        return f"coalesce({total_column}, 0) - coalesce({total_at_start}, 0)"

    return (
        running_totals.selectExpr(
            "msno",
            "snapshot",
            *(f"{build_measure_expr(m)} AS {name}" for name, m in measures.items()),
        )
        .filter("snapshot IS NOT NULL")
        .selectExpr("msno", "snapshot.*", *measures)
    )
