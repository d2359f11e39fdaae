"""Tests for the metric interface, covering single calls and traced batches."""

from __future__ import annotations

import json

import pytest

from lapsewise.metrics import batch
from lapsewise.metrics.catalogue import with_validation_status
from lapsewise.metrics.service import MetricService, RefusedCallError
from lapsewise.plans.metrics.jobs import (
    approved_views,
    metric_call,
    metric_call_log,
    metric_call_trace,
)
from lapsewise.plans.plain_sql import build_plain_sql
from lapsewise.sources.warehouse import Warehouse
from tests.support import assert_same_rows, read_table, run_sql

YEAR = ("2016-01-01", "2016-12-31")


@pytest.fixture
def service(spark, source):
    approved_views(spark, source)
    return MetricService(spark)


def get_expected_rows(query_name, source):
    return run_sql(build_plain_sql(query_name), source).to_pylist()


def get_largest_expected_answer(query_name, source, row_count_fn):
    """Return the call with the largest underlying row count, and its reference SQL result."""
    result = max(get_expected_rows(query_name, source), key=row_count_fn)
    call_id = result.pop("call_id")
    (call,) = (
        row
        for row in read_table(source, "metric_calls").to_pylist()
        if row["call_id"] == call_id
    )
    return call, result


def get_group_arguments(call, prefix=""):
    return [
        call[prefix + name]
        for name in ("period_start", "period_end", "segment_column", "segment_value")
    ]


def test_single_calls_match_reference_sql_and_are_traced(service, source):
    call, mean = get_largest_expected_answer(
        "segment_metric_calls", source, lambda row: row["n"]
    )
    assert service.query_metrics(
        call["metric"], *get_group_arguments(call)
    ) == pytest.approx(mean)

    call, comparison = get_largest_expected_answer(
        "segment_comparison_calls", source, lambda row: min(row["n_a"], row["n_b"])
    )
    args_a = get_group_arguments(call)
    args_b = get_group_arguments(call, "b_")
    actual = service.compare_segments(
        call["metric"], args_a[:2], args_b[:2], args_a[2:], args_b[2:]
    )
    assert {**actual, "status": "ok"} == pytest.approx(comparison)

    call, summary = get_largest_expected_answer(
        "prediction_summary_calls", source, lambda row: row["n"]
    )
    actual = service.get_prediction_summary(*get_group_arguments(call))
    drivers = [
        row
        for row in get_expected_rows("prediction_driver_calls", source)
        if row["call_id"] == call["call_id"]
    ]
    ranked_drivers = sorted(drivers, key=lambda row: row["driver_rank"])
    assert [row["input_name"] for row in actual.pop("top_drivers")] == [
        row["input_name"] for row in ranked_drivers
    ]
    assert actual == pytest.approx(summary)

    new_spells = {
        str(m["month"]): m["n_new_spells"]
        for m in get_expected_rows("monthly_metrics", source)
        if m["month"].year == 2016
    }
    actual = service.query_metrics("new_subscriptions", *YEAR)
    assert (actual["by_month"], actual["total"]) == (
        new_spells,
        sum(new_spells.values()),
    )

    (freshness,) = get_expected_rows("freshness_check", source)
    assert service.call("check_freshness", {}) == freshness

    row_counts = [
        mean["n"],
        comparison["n_a"] + comparison["n_b"],
        summary["n"],
        12,
        freshness["n_customers"],
    ]
    assert [(entry.row_count, entry.error) for entry in service.trace] == [
        (count, None) for count in row_counts
    ]


def test_arguments_are_not_interpreted_as_sql(service):
    # Simulated SQL injection attempt.
    assert (
        service.query_metrics("churn_rate", *YEAR, "gender", "x' OR '1'='1")["n"] == 0
    )
    with pytest.raises(RefusedCallError, match="no rows"):
        service.compare_segments("churn_rate", YEAR, YEAR[::-1])


def test_batch_traces_every_call(spark, source, target):
    statuses = {
        row["call_id"]: row["status"]
        for row in get_expected_rows("metric_call_validation", source)
    }
    aggregate_rows = get_expected_rows(
        "segment_metric_calls", source
    ) + get_expected_rows("prediction_summary_calls", source)
    row_counts = {row["call_id"]: row["n"] for row in aggregate_rows}
    for row in get_expected_rows("monthly_metric_calls", source):
        row_counts[row["call_id"]] = row_counts.get(row["call_id"], 0) + (
            row["month"] is not None
        )
    for row in get_expected_rows("segment_comparison_calls", source):
        statuses[row["call_id"]], row_counts[row["call_id"]] = (
            row["status"],
            row["n_a"] + row["n_b"],
        )
    n_members = len(read_table(source, "members"))

    trace = metric_call_trace(spark, source, target).collect()
    assert sorted((row.call_id, row.status, row.row_count) for row in trace) == sorted(
        (call_id, status, row_counts.get(call_id, n_members) if status == "ok" else 0)
        for call_id, status in statuses.items()
    )
    assert all(row.duration_s >= 0 and row.logged_at for row in trace)
    log_rows = Warehouse(spark, target).read("metric_call_log").collect()
    assert all((row.error is None) == (row.status == "ok") for row in log_rows)
    assert any(
        json.loads(row.arguments).get("metric") == "churn_rate" for row in log_rows
    )


def test_invalid_single_calls_read_no_tables_and_are_logged_with_arguments(
    spark, tmp_path, target
):
    # Deliberately invalid calls.
    calls = [
        ("run_sql", {"text": "SELECT 1", "metric": " x"}, "unknown_tool"),
        (
            "query_metrics",
            {"metric": "profit", "period_start": YEAR[0], "period_end": YEAR[1]},
            "bad_metric",
        ),
        ("query_metrics", {"metric": "churn_rate"}, "bad_arguments"),
        (
            "get_prediction_summary",
            {"period_start": "yesterday", "period_end": YEAR[1]},
            "bad_arguments",
        ),
        (
            "compare_segments",
            {"metric": "churn_rate", "a_period": 2016, "b_period": list(YEAR)},
            "bad_arguments",
        ),
    ]
    for tool, arguments, _ in calls:
        with pytest.raises(RefusedCallError):
            metric_call(
                spark, str(tmp_path / "no tables here"), tool, arguments, target
            )
    log_rows = (
        Warehouse(spark, target).read("metric_call_log").orderBy("logged_at").collect()
    )
    for row, (tool, arguments, status) in zip(log_rows, calls, strict=True):
        assert (row.tool, row.metric, row.status, row.row_count) == (
            tool,
            arguments.get("metric"),
            status,
            0,
        )
        assert row.error and json.loads(row.arguments).items() >= arguments.items()


def test_single_call_log_matches_batch_trace(spark, source):
    calls = read_table(source, "metric_calls")
    log_df = metric_call_log(spark, source)
    assert_same_rows(log_df.select(calls.column_names), calls)
    outcome_columns = ["call_id", "status", "row_count"]
    assert_same_rows(
        log_df.select(outcome_columns),
        metric_call_trace(spark, source).select(outcome_columns),
    )
    assert all(
        bool(row.error) == (row.status != "ok")
        and row.duration_s >= 0
        and row.logged_at
        for row in log_df.collect()
    )
