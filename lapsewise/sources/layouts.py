"""Partition layouts for the larger warehouse tables, so reads and updates touch only the relevant partitions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Layout:
    """A table's layout: ``partition`` is the partition key's SQL expression, ``order`` the sort order within files."""

    partition: str
    order: tuple[str, ...] = ()
    # Rebalancing by partition key before writing avoids small files, but is wasteful with only a few partitions.
    gather: bool = True
    # Partition column name. If it is a column of the table, Spark prunes partitions for any filter on it.
    column: str = "part"
    # If all partition values are listed, each is written with a filter. This costs one scan each but avoids a sort.
    names: tuple[str, ...] = ()


def by_month(date_column: str, *sort_columns: str) -> Layout:
    """Return a layout partitioned by month. Parquet statistics enable data skipping for filters on ``sort_columns``."""
    return Layout(
        f"coalesce(string(trunc({date_column}, 'MM')), 'unknown')",
        sort_columns or (date_column,),
    )


def list_month_partitions(start_date: date, end_date: date) -> list[str]:
    """List the ``by_month`` partitions covering ``start_date`` to ``end_date``, inclusive."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1).isoformat() for month in months]


def list_day_partitions(start_date: date, end_date: date) -> list[str]:
    """List the daily partitions from ``start_date`` to ``end_date``, inclusive."""
    return [
        (start_date + timedelta(days)).isoformat()
        for days in range((end_date - start_date).days + 1)
    ]


# Unlisted tables are stored as a single partition. New rows are recent, so partitioning by date keeps updates small;
# partitioning by account would touch every partition. Tables looked up by account are sorted by it instead.
LAYOUTS = {
    "distinct_transactions": by_month("transaction_date"),
    "transaction_fact": by_month("transaction_date", "msno"),
    # Rows are already partitioned by month during aggregation.
    "daily_activity": replace(by_month("log_date", "msno", "log_date"), gather=False),
    "membership_spells": by_month("spell_expire", "msno"),
    "snapshot_labels": by_month("cutoff_date", "msno"),
    "feature_table": by_month("cutoff_date", "cutoff_date", "msno"),
    "model_predictions": Layout("cutoff_date", ("msno",), column="cutoff_date"),
    "risk_exposure": by_month("cutoff_date"),
    "sequence_tensor": Layout("split", gather=False),
    "sequence_snapshots": Layout("split", gather=False),
    "sequence_model_inputs": Layout("split", names=("train", "val", "test")),
}
