"""Tests that task count, rather than task size, scales with table size without changing results."""

from __future__ import annotations

import math
import re
from datetime import timedelta
from pathlib import Path

import pytest

from lapsewise import session
from lapsewise.operators import accounts
from lapsewise.plans.directory import discover_jobs
from lapsewise.plans.plain_sql import build_plain_sql
from lapsewise.plans.tables import TableResolver
from tests.support import (
    assert_same_rows,
    get_data_folder,
    day,
    listening,
    make_source,
    member,
    make_purchase,
    read_table,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

# Must exceed the session's shuffle partition count.
N_TASKS = 11


@pytest.fixture
def outgrown(tmp_path, monkeypatch) -> str:
    """Create a synthetic source with too many subscribers for an IN filter and logs sized for ``N_TASKS`` tasks."""
    msnos = ("hot", "calm", "other", "silent")
    start_date = day("2016-11-10")
    payment_dates = [start_date + timedelta(30 * n) for n in range(6)]
    requests = [
        ("hot", None),
        ("hot", payment_dates[2]),
        ("calm", start_date),
        ("silent", None),
        ("unknown", None),
        (None, None),
    ]
    folder = make_source(
        tmp_path,
        members=map(member, msnos),
        payment_transactions=[
            make_purchase(msno, date, date + timedelta(30))
            for msno in msnos
            for date in payment_dates
        ],
        user_logs=[
            listening(msno, start_date + timedelta(n % 50 * 3), n if n % 7 else None)
            for msno, count in {"hot": 12_000, "calm": 60, "other": 5, None: 3}.items()
            for n in range(count)
        ],
        predict_requests=[
            {"request_id": n, "msno": msno, "cutoff_date": cutoff}
            for n, (msno, cutoff) in enumerate(requests)
        ],
        model_predictions=[],
        saved_models=read_table(get_data_folder("sf0.001"), "saved_models"),
    )
    (log_file,) = Path(folder, "user_logs.parquet").iterdir()
    monkeypatch.setattr(
        session, "STORED_BYTES_PER_TASK", math.ceil(log_file.stat().st_size / N_TASKS)
    )
    monkeypatch.setattr(accounts, "MOST_NAMED_ACCOUNTS", 0)
    return folder


@pytest.fixture
def log_plan(spark, outgrown, monkeypatch):
    """Provide a function that runs a job, checks it against its reference SQL and returns the plans that read the logs."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )

    def run_job(job_name: str) -> str:
        result_df = discover_jobs()[job_name](spark, outgrown)
        assert_same_rows(result_df, run_sql(build_plain_sql(job_name), outgrown))
        plans = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*captured_dfs, result_df)
        )
        return re.sub(
            r"#\d+L?", "", "\n".join(plan for plan in plans if "log_date" in plan)
        )

    return run_job


def assert_partition_count_matches_log_size(plan: str) -> None:
    """Assert that raw logs and their daily aggregates are both hash-partitioned into ``N_TASKS`` partitions."""
    assert set(re.findall(r"hashpartitioning\(msno, period, (\d+)\)", plan)) == {
        str(N_TASKS)
    }
    assert f"hashpartitioning(msno, {N_TASKS})" in plan


def test_large_account_filter_uses_more_partitions_than_log_size_requires(
    spark, outgrown, monkeypatch
):
    monkeypatch.setattr(accounts, "KEYS_PER_TASK", 4)
    tables = TableResolver(spark, outgrown)
    daily_sums_df = accounts.sum_by_account_day(
        tables["user_logs"],
        {"n": "1"},
        accounts.account_filter_from_df(tables["members"]),
    )
    assert daily_sums_df.rdd.getNumPartitions() == accounts.N_PERIODS > N_TASKS
    assert daily_sums_df.selectExpr("sum(n)").first()[0] == 12_065
