"""Jobs that serve the restricted metric interface."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewise.metrics import answers, batch, catalogue, freshness, views
from lapsewise.metrics.call_log import ARGUMENT_TYPES, CALL_LOG
from lapsewise.metrics.service import ToolResult, MetricService, RefusedCallError
from lapsewise.plans.tables import TableResolver
from lapsewise.session import materialize
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VIEW_SOURCE_TABLES = ("monthly_metrics", "activity_freshness", "snapshot_exposure")


def approved_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the metric interface's four read-only views in the session and return the segment view."""
    tables = TableResolver(spark, source)
    with tables.sharing("transaction_fact", "snapshot_labels"):
        return views.publish_views(*(tables[name] for name in VIEW_SOURCE_TABLES))[
            views.SEGMENT_SNAPSHOT
        ]


def metric_call(
    spark: SparkSession,
    source: str,
    tool: str,
    arguments: Mapping[str, Any] | None = None,
    target: str | None = None,
) -> ToolResult:
    """Execute one metric tool call and append it to the target's call log. Invalid calls do not read any tables."""
    service = MetricService(
        spark, Warehouse(spark, target), lambda: approved_views(spark, source)
    )
    return service.call(tool, arguments or {})


def activity_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Return each member's latest recorded activity."""
    return TableResolver(spark, source)["activity_freshness"]


def freshness_check(spark: SparkSession, source: str) -> DataFrame:
    """Report the freshness and completeness of the activity and snapshot data."""
    tables = TableResolver(spark, source)
    return freshness.freshness_summary(
        tables["activity_freshness"], tables["member_snapshots"]
    )


def metric_call_validation(spark: SparkSession, source: str) -> DataFrame:
    """Validate each metric call against the fixed catalogue of tools, metrics and segment columns."""
    return catalogue.with_validation_status(
        TableResolver(spark, source)["metric_calls"]
    ).select("call_id", "status")


def monthly_metric_calls(spark: SparkSession, source: str) -> DataFrame:
    """Execute the calls for active subscribers and new subscriptions, by month and in total."""
    tables = TableResolver(spark, source)
    return answers.monthly_metric_answers(
        tables["metric_calls"], tables["monthly_metrics"]
    )


def segment_metric_calls(spark: SparkSession, source: str) -> DataFrame:
    """Execute the calls for churn, renewal, predicted risk or exposure in a period and segment."""
    tables = TableResolver(spark, source)
    return answers.segment_metric_answers(
        tables["metric_calls"], tables["snapshot_exposure"]
    )


def segment_comparison_calls(spark: SparkSession, source: str) -> DataFrame:
    """Execute the calls that compare a metric between two segments or periods, with an effect size."""
    tables = TableResolver(spark, source)
    return answers.comparison_answers(
        tables["metric_calls"], tables["snapshot_exposure"]
    )


def prediction_summary_calls(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the risk distribution and revenue at risk of each requested cohort."""
    tables = TableResolver(spark, source)
    return answers.prediction_summaries(
        tables["metric_calls"], tables["snapshot_exposure"]
    )


def prediction_driver_calls(spark: SparkSession, source: str) -> DataFrame:
    """Return the five most frequent risk drivers for each requested cohort."""
    tables = TableResolver(spark, source)
    return answers.prediction_drivers(
        tables["metric_calls"], tables["snapshot_exposure"]
    )


def metric_call_trace(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run every metric call against the approved views, and write the results and an audit trace."""
    tables = TableResolver(spark, source)
    calls_with_status = materialize(
        catalogue.with_validation_status(tables["metric_calls"])
    )
    _publish_shared_views(tables)
    trace = batch.run_calls(calls_with_status, Warehouse(spark, target))
    return trace.select(
        "call_id", "tool", "status", "row_count", "duration_s", "logged_at"
    )


def metric_call_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Submit the first call per tool and status individually and the rest as a batch; return the stored log."""
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)
    is_first = col("call_id") == F.min("call_id").over(
        Window.partitionBy("tool", "status")
    )
    calls_with_status = materialize(
        catalogue.with_validation_status(tables["metric_calls"]).withColumn(
            "is_first", is_first
        )
    )
    service = MetricService(spark, warehouse, lambda: _publish_shared_views(tables))
    for call in (
        calls_with_status.filter("is_first").orderBy("call_id").toLocalIterator()
    ):
        try:
            service.submit(
                call.tool, {name: call[name] for name in ARGUMENT_TYPES}, call.call_id
            )
        except (RefusedCallError, PySparkException, Py4JJavaError) as error:
            log.info("call %d was not answered: %s", call.call_id, error)
    _publish_shared_views(tables)
    batch.run_calls(
        calls_with_status.filter("NOT is_first").drop("is_first"), warehouse
    )
    return warehouse.read(CALL_LOG).drop("arguments")


def _publish_shared_views(tables: TableResolver) -> None:
    """Register the views so that each is computed once and reused across calls."""
    with tables.sharing(*VIEW_SOURCE_TABLES):
        views.publish_views(*(tables[name] for name in VIEW_SOURCE_TABLES))
