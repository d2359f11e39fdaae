"""Data freshness and completeness metrics, based on dates in the data rather than the current date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapsewise.functions.statistics import share
from lapsewise.operators.summaries import merge_summaries


def activity_freshness(customers: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the latest activity date and the number of listening log rows for each customer."""
    activity_stats = logs.groupBy("msno").agg(
        expr("max(log_date) AS last_activity_date"), expr("count(*) AS reports")
    )
    return customers.join(activity_stats, "msno", "left").selectExpr(
        "msno",
        "last_activity_date",
        "coalesce(reports, 0) AS n_activity_rows",
        "reports IS NULL AS has_no_activity_ever",
    )


def freshness_summary(freshness: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row with the latest activity date, the share of customers with activity, and the snapshot range."""
    activity_summary = freshness.agg(
        expr("max(last_activity_date) AS max_activity_date"),
        expr("count(*) AS n_customers"),
        expr("count_if(has_no_activity_ever) AS n_customers_no_activity"),
        share("count(last_activity_date)", "count(*)").alias("pct_with_any_activity"),
    )
    date_range = snapshots.selectExpr(
        "min(cutoff_date) AS min_snapshot_date", "max(cutoff_date) AS max_snapshot_date"
    )
    return merge_summaries(activity_summary, date_range)
