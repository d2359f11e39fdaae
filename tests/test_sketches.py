"""Tests that approximate jobs match exact results within their documented error bounds."""

from __future__ import annotations

import math

from lapsewise.plans.exposure.jobs import approx_risk_quantiles
from lapsewise.plans.plain_sql import build_plain_sql
from lapsewise.plans.quality.jobs import approx_column_profile, approx_frequent_values
from lapsewise.plans.retention.jobs import approx_active_subscribers
from tests.support import get_data_folder, run_sql


def query_exact_by_key(sql, source, n_key_columns):
    rows = [tuple(row.values()) for row in run_sql(sql, source).to_pylist()]
    return {row[:n_key_columns]: row[n_key_columns:] for row in rows}


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) if exact else estimate == 0


def test_distinct_counts_are_within_tolerance(spark):
    source = get_data_folder("sf0.01")
    sql = f"SELECT table_name, column_name, n_rows, n_null, n_distinct FROM ({build_plain_sql('column_profile')})"
    exact = query_exact_by_key(sql, source, 2)
    for row in approx_column_profile(spark, source).collect():
        n_rows, n_null, n_distinct = exact.pop(row[:2])
        assert (row.n_rows, row.n_null) == (n_rows, n_null) and is_within_tolerance(
            row.approx_distinct, n_distinct
        )
    assert not exact


def test_sketches_handle_empty_tables(spark, empty_source):
    assert [
        row[2:] for row in approx_column_profile(spark, empty_source).collect()
    ] == [(0, 0, 0)] * 27
    assert approx_frequent_values(spark, empty_source).isEmpty()


def test_frequent_values_are_within_tolerance(spark, source):
    sql = f"""
        SELECT table_name, column_name, value_text, count(*) AS n,
            sum(count(*)) OVER (PARTITION BY table_name, column_name)::BIGINT AS n_rows
        FROM ({build_plain_sql("raw_cells")}) GROUP BY 1, 2, 3"""
    exact = query_exact_by_key(sql, source, 3)
    estimates = {
        row[:3]: row for row in approx_frequent_values(spark, source).collect()
    }
    assert estimates.keys() >= {
        key
        for key, (n, n_rows) in exact.items()
        if key[2] is not None and n >= 0.02 * n_rows
    }
    for key, row in estimates.items():
        n, n_rows = exact[key]
        assert key[2] is not None and row.n_rows == n_rows
        assert n >= 0.01 * n_rows and abs(row.approx_count - n) <= 0.01 * n_rows


def test_risk_quantiles_are_within_tolerance(spark, source):
    sql = f"""
        SELECT date_trunc('month', cutoff_date)::DATE, payment_plan_days, list_sort(list(calibrated_churn_probability))
        FROM ({build_plain_sql("risk_exposure")}) WHERE calibrated_churn_probability IS NOT NULL GROUP BY 1, 2"""
    exact = query_exact_by_key(sql, source, 2)
    for row in approx_risk_quantiles(spark, source).collect():
        (values,) = exact.pop(row[:2])
        assert row.n == len(values)
        for q, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            min_rank = max(math.floor((q - 0.01) * row.n), 1)
            max_rank = min(math.ceil((q + 0.01) * row.n), row.n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not exact


def test_active_subscriber_counts_are_within_tolerance(spark, source):
    sql = f"""
        SELECT grain, date_trunc(grain, month)::DATE, count(DISTINCT month), count(DISTINCT msno)
        FROM (SELECT month, unnest(['month', 'quarter', 'year']) AS grain FROM ({build_plain_sql("monthly_metrics")}))
        LEFT JOIN ({build_plain_sql("membership_spells")}) ON spell_start <= last_day(month) AND spell_expire >= month
        GROUP BY 1, 2"""
    exact = query_exact_by_key(sql, source, 2)
    for row in approx_active_subscribers(spark, source).collect():
        n_months, n_subscribers = exact.pop(row[:2])
        assert row.n_months == n_months and is_within_tolerance(
            row.approx_subscribers, n_subscribers
        )
    assert not exact
