"""Jobs that derive revenue at risk and the retention team's review queues from stored churn scores."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewise.operators import exposure
from lapsewise.operators.summaries import count_rows
from lapsewise.plans.tables import TableResolver
from lapsewise.session import parallel_map
from lapsewise.sources.schemas import SNAPSHOT_KEY
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DASHBOARD_MARTS = (
    "risk_exposure",
    "monthly_metrics",
    "retention_curve",
    "cohort_heatmap",
)
EXTRACT_FOLDER = "dashboard"


def risk_exposure(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and write the 30-day revenue-at-risk mart with all features; return only the exposure columns."""
    mart = Warehouse(spark, target).write(
        "risk_exposure", TableResolver(spark, source).derive("risk_exposure")
    )
    return mart.selectExpr(*exposure.EXPOSURE_COLUMNS)


def exposure_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Report exposure coverage and reconcile the mart's total against an independent recomputation."""
    return exposure.reconcile_exposure(
        TableResolver(spark, source)["snapshot_exposure"]
    )


def current_risk(spark: SparkSession, source: str) -> DataFrame:
    """Return each subscriber's current churn risk, tier and revenue at risk."""
    return TableResolver(spark, source)["current_risk"]


def review_queues(spark: SparkSession, source: str) -> DataFrame:
    """Rank the top 5% of current subscribers, once by probability and once by revenue at risk."""
    return exposure.review_queues(current_risk(spark, source))


def review_queue_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest each review queue on past months, measuring how much churned revenue it would have captured."""
    return exposure.backtest_review_queues(
        TableResolver(spark, source)["snapshot_exposure"]
    )


def review_queue_comparison(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a report on the overlap between the two review queues and the subscribers unique to each."""
    comparison = exposure.compare_review_queues(current_risk(spark, source))
    return Warehouse(spark, target).write("review_queue_comparison", comparison)


def risk_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of current risk and revenue at risk by plan length."""
    return exposure.risk_histogram(current_risk(spark, source))


def segment_observed_vs_predicted(spark: SparkSession, source: str) -> DataFrame:
    """Compare observed churn with mean predicted risk for each plan length and tenure band."""
    return exposure.observed_vs_predicted(
        TableResolver(spark, source)["snapshot_exposure"]
    )


def approx_risk_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate risk percentiles for every month and plan length."""
    return exposure.approx_risk_quantiles(
        TableResolver(spark, source)["snapshot_exposure"]
    )


def risk_driver_drilldown(
    spark: SparkSession, source: str, account: str | None = None
) -> DataFrame:
    """Explode the top risk drivers into labelled rows, for all current subscribers or a single ``account``."""
    tables = TableResolver(spark, source)
    risk_df = (
        tables["current_risk"]
        if account is None
        else tables["current_risk"].filter(col("msno") == account)
    )
    display_columns = (
        *SNAPSHOT_KEY,
        exposure.PROBABILITY_COLUMN,
        exposure.RENEWAL_VALUE_COLUMN,
    )
    return exposure.explode_labelled_drivers(
        risk_df, tables["feature_labels"], display_columns
    )


def dashboard_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the four dashboard marts and the refresh timestamp as CSV, and return each extract's row count.

    The extracts are written to a separate warehouse in ``<target>/dashboard`` and replace the previous set atomically.
    """
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, f"{Warehouse(spark, target).root}/{EXTRACT_FOLDER}")
    metadata = spark.range(1, numPartitions=1).select(
        lit(datetime.now(timezone.utc)).alias("refreshed_at")
    )
    with tables.sharing("transaction_fact", "membership_spells", "snapshot_labels"):
        staged_marts = parallel_map(
            spark,
            lambda mart: warehouse.stage(mart, tables[mart], "csv"),
            DASHBOARD_MARTS,
        )
    warehouse.publish(*staged_marts, warehouse.stage("metadata", metadata, "csv"))

    extracts = {name: warehouse.read(name) for name in (*DASHBOARD_MARTS, "metadata")}
    for name in extracts:
        log.info("the extract %s is in %s", name, *warehouse.folders(name))
    return count_rows(extracts, "extract_name").withColumn(
        "refreshed_at", extracts["metadata"].scalar()
    )
