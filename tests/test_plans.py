"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

from __future__ import annotations

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id
from lapsewise.operators import accounts
from lapsewise.operators.staging import daily_activity, transaction_fact
from lapsewise.operators.timeline import by_account
from lapsewise.plans.directory import discover_jobs
from lapsewise.plans.tables import TABLE_BUILDERS, TableResolver
from lapsewise.session import materialize, get_shared_folder
from tests.support import assert_same_rows, day, make_df, listening, make_purchase

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", [*TABLE_BUILDERS])
def test_plan_has_no_cross_join_forced_broadcast_or_row_udf(
    spark, source, plan_of, name
):
    plan = plan_of(
        TableResolver(spark, source)[name]
        if name in TABLE_BUILDERS
        else discover_jobs()[name](spark, source)
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange|BatchEvalPython",
        plan,
    )


def test_features_scan_logs_once_and_join_only_members(spark, source, plan_of):
    plan = plan_of(TableResolver(spark, source)["feature_table"])
    assert plan.count("user_logs.parquet") == 1
    assert len(re.findall(r"^\(\d+\) \w*Join", plan, re.MULTILINE)) == 1


def test_non_activity_jobs_do_not_scan_logs(spark, source, plan_of):
    for name in ("current_risk", "retention_curve"):
        assert "user_logs" not in plan_of(TableResolver(spark, source)[name])


def test_small_account_filter_is_pushed_down_to_scans(spark, source, plan_of):
    plan = plan_of(
        TableResolver(spark, source).features_of(
            accounts.account_filter_from_ids(["busy"])
        )
    )
    for table in ("members", "payment_transactions", "user_logs"):
        assert re.search(
            rf"{table}.parquet\]\nPushedFilters: .*EqualTo\(msno,busy\)", plan
        )


def test_log_scan_pushes_down_date_filter_and_prunes_columns(spark, source, plan_of):
    plan = plan_of(
        TableResolver(spark, source)["activity_days"]
        .filter("day < '2016-01-01'")
        .select("msno", "num_unq")
    )
    assert "LessThan(log_date,2016-01-01)" in plan and "total_secs" not in plan


def test_large_account_filter_uses_semi_join_before_log_aggregation(
    spark, source, monkeypatch
):
    monkeypatch.setattr(accounts, "MOST_NAMED_ACCOUNTS", 0)
    tables = TableResolver(spark, source)
    features_df = tables.features_of(
        accounts.account_filter_from_df(tables["members"].filter("msno = 'busy'"))
    )
    plan = features_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(
        r"Aggregate \[msno#\d+, log_date.*\n(.*Project.*\n)?.*Join LeftSemi", plan
    )
    assert_same_rows(features_df, tables["feature_table"].filter("msno = 'busy'"))


def test_freshness_reads_only_two_log_columns(spark, source, plan_of):
    assert "ReadSchema: struct<msno:string,log_date:date>" in plan_of(
        TableResolver(spark, source)["activity_freshness"]
    )


@pytest.mark.parametrize(
    ("table", "row", "collapse"),
    [
        (
            "payment_transactions",
            lambda msno, date, amount: make_purchase(
                msno, date, None, actual_amount_paid=amount
            ),
            transaction_fact,
        ),
        ("user_logs", listening, daily_activity),
    ],
)
def test_skewed_account_is_aggregated_before_partitioning_by_account(
    spark, table, row, collapse
):
    rows = [
        row("hot" if n % 2 else str(n), day("2016-01-01") + timedelta(n % 19), n)
        for n in range(4000)
    ]
    partition_sizes = (
        by_account(collapse(make_df(spark, table, rows)))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size["count"] for size in partition_sizes) < len(rows) / 10


def test_checkpoints_are_written_to_shared_folder(spark):
    plan = materialize(spark.range(3))._jdf.queryExecution().logical()
    assert plan.rdd().getCheckpointFile().get().startswith(get_shared_folder(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
