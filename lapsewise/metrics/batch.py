"""Runs a batch of metric calls against the approved views, storing the results and an audit trail."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    expr,
    lit,
    map_from_arrays,
    struct,
    to_json,
    try_element_at,
    zeroifnull,
)

from lapsewise.metrics import answers, views
from lapsewise.metrics.call_log import ARGUMENT_TYPES, append_entries
from lapsewise.metrics.catalogue import (
    MONTHLY_METRICS,
    VALIDATION_MESSAGES,
    ROW_METRICS,
)
from lapsewise.metrics.freshness import freshness_summary
from lapsewise.operators.summaries import union_all
from lapsewise.session import parallel_map, materialize
from lapsewise.sources.warehouse import StagedChange, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CallKind:
    """A type of metric call that is evaluated as a batch against one view.

    ``outputs`` maps each result table to the function that builds it from (calls, view). ``row_count`` and
    ``status`` are SQL aggregate expressions evaluated per call on the first result table.
    """

    selects: str
    view: str
    outputs: dict[str, Callable[[DataFrame, DataFrame], DataFrame]]
    row_count: str
    status: str = "'ok'"


def _answer_freshness_calls(calls: DataFrame, freshness: DataFrame) -> DataFrame:
    summary = freshness_summary(
        freshness, calls.sparkSession.table(views.SEGMENT_SNAPSHOT)
    )
    return calls.withColumn("answer", summary.select(struct("*")).scalar()).select(
        "call_id", "answer.*"
    )


CALL_KINDS = (
    CallKind(
        f"tool = 'query_metrics' AND metric IN {tuple(MONTHLY_METRICS)}",
        views.MONTHLY_METRICS,
        {"monthly_metric_answers": answers.monthly_metric_answers},
        row_count="count(month)",
    ),
    CallKind(
        f"tool = 'query_metrics' AND metric IN {tuple(ROW_METRICS)}",
        views.SEGMENT_SNAPSHOT,
        {"segment_metric_answers": answers.segment_metric_answers},
        row_count="max(n)",
    ),
    CallKind(
        "tool = 'compare_segments'",
        views.SEGMENT_SNAPSHOT,
        {"comparison_answers": answers.comparison_answers},
        row_count="max(n_a + n_b)",
        status="max(status)",
    ),
    CallKind(
        "tool = 'get_prediction_summary'",
        views.PREDICTION_SUMMARY,
        {
            "prediction_summaries": answers.prediction_summaries,
            "prediction_drivers": answers.prediction_drivers,
        },
        row_count="max(n)",
    ),
    CallKind(
        "tool = 'check_freshness'",
        views.ACTIVITY_FRESHNESS,
        {"freshness_answers": _answer_freshness_calls},
        row_count="max(n_customers)",
    ),
)


def run_calls(validated_calls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run validated calls and return their audit log entries, which are also appended to ``metric_call_log``.

    Calls of the same type report the same duration. If a call type fails with a Spark error, its calls are logged
    with status ``failed`` and the other types still run.
    """
    valid_calls = validated_calls.filter("status = 'ok'")
    results = parallel_map(
        warehouse.spark, lambda kind: _answer(kind, valid_calls, warehouse), CALL_KINDS
    )

    arguments_json = to_json(struct(*ARGUMENT_TYPES))
    error_messages = map_from_arrays(
        lit(list(VALIDATION_MESSAGES)), lit(list(VALIDATION_MESSAGES.values()))
    )
    log_entries = materialize(
        validated_calls.join(
            union_all(outcome for outcome, _ in results), "call_id", "left"
        )
        .withColumn("status", coalesce("outcome", "status"))
        .select(
            "call_id",
            "tool",
            *ARGUMENT_TYPES,
            arguments_json.alias("arguments"),
            "status",
            expr("IF(status = 'ok', row_count, 0) AS row_count"),
            zeroifnull("duration_s").alias("duration_s"),
            coalesce("failure", try_element_at(error_messages, "status")).alias(
                "error"
            ),
            current_timestamp().alias("logged_at"),
        )
    )
    staged_changes = [change for _, changes in results for change in changes]
    append_entries(warehouse, log_entries, *staged_changes)
    return log_entries


def _answer(
    kind: CallKind, valid_calls: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, list[StagedChange]]:
    """Stage the result tables for one call type, and return the per-call outcomes and the staged changes."""
    calls = valid_calls.filter(kind.selects)
    start_time = time.perf_counter()
    error_message = None
    try:
        view = warehouse.spark.table(kind.view)
        changes = [
            warehouse.stage(table, build_result(calls, view))
            for table, build_result in kind.outputs.items()
        ]
        outcomes = (
            warehouse.preview(changes[0])
            .groupBy("call_id")
            .agg(
                expr(f"{kind.status} AS outcome"),
                expr(f"{kind.row_count} AS row_count"),
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        log.exception("could not answer the calls with %s", kind.selects)
        changes, error_message = [], str(error)
        outcomes = calls.selectExpr("call_id", "'failed' AS outcome", "0L AS row_count")
    audit_columns = {
        "duration_s": lit(time.perf_counter() - start_time),
        "failure": lit(error_message).cast("string"),
    }
    return outcomes.withColumns(audit_columns), changes
