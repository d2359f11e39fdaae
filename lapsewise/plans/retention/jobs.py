"""Jobs that report observed churn and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import features, marts, retention
from lapsewise.plans.tables import TableResolver
from lapsewise.sources.schemas import SNAPSHOT_KEY
from lapsewise.sources.warehouse import Warehouse


def naive_churn_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly churn directly from raw transactions, without building membership spells."""
    return retention.naive_churn_by_month(
        TableResolver(spark, source)["payment_transactions"]
    )


def naive_churn_drift(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare early and late monthly churn to assess a time-based split; write the series and the summary."""
    warehouse = Warehouse(spark, target)
    staged_series = warehouse.stage(
        "naive_churn_series",
        retention.filter_months_by_min_expiries(naive_churn_by_month(spark, source)),
    )
    staged_summary = warehouse.stage(
        "naive_churn_drift", retention.churn_drift(warehouse.preview(staged_series))
    )
    warehouse.publish(staged_series, staged_summary)
    return warehouse.preview(staged_summary)


def retention_study(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a report of churn by plan length, spell tenure and signup cohort, with confidence intervals."""
    tables = TableResolver(spark, source)
    report = retention.retention_study(
        tables["snapshot_labels"], tables["customer_dimension"]
    )
    return Warehouse(spark, target).write("retention_study", report)


def plan_churn_stability(spark: SparkSession, source: str) -> DataFrame:
    """Check whether the effect of plan length on churn holds in both halves of the observed period."""
    return retention.plan_churn_stability(
        TableResolver(spark, source)["snapshot_labels"]
    )


def engagement_decay(spark: SparkSession, source: str) -> DataFrame:
    """Compare listening activity in the 30 days before expiry between renewers and churners, with an effect size."""
    tables = TableResolver(spark, source)
    labelled_df = (
        tables["snapshot_labels"]
        .filter("churn IS NOT NULL")
        .select(*SNAPSHOT_KEY, "churn")
    )
    return retention.compare_engagement_by_churn(
        features.with_activity(labelled_df, tables["activity_days"])
    )


def monthly_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Report active subscribers, new spells, churn and renewal for every month."""
    return TableResolver(spark, source)["monthly_metrics"]


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report churn by signup month."""
    return TableResolver(spark, source)["cohort_retention"]


def cohort_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of each signup cohort that is active 0 to 17 months later."""
    return TableResolver(spark, source)["cohort_heatmap"]


def retention_curve(spark: SparkSession, source: str) -> DataFrame:
    """Report retention by plan length and tenure since registration."""
    return TableResolver(spark, source)["retention_curve"]


def active_subscriber_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the monthly mart's active subscribers against a direct count, and add the month-end count."""
    tables = TableResolver(spark, source)
    spells = tables.shared("membership_spells")
    return marts.reconcile_active_subscribers(tables["monthly_metrics"], spells)


def approx_active_subscribers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active subscribers per month, quarter and year; summing monthly counts would overcount."""
    tables = TableResolver(spark, source)
    spells = tables.shared("membership_spells")
    return marts.approx_active_subscribers(tables["monthly_metrics"], spells)
