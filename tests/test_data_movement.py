"""Tests for how often jobs shuffle their largest data, and for correct results when logs are skewed to one account."""

from __future__ import annotations

import re
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewise.operators import accounts
from lapsewise.operators.timeline import by_account
from lapsewise.plans.plain_sql import build_plain_sql
from lapsewise.plans.tables import TableResolver
from lapsewise.sources import csv_files
from lapsewise.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    listening,
    make_source,
    member,
    make_purchase,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_shuffle_keys(df) -> list[str]:
    """Return the partitioning keys of every shuffle in the physical plan."""
    plan = re.sub(
        r"#\d+L?| ASC NULLS FIRST",
        "",
        df._jdf.queryExecution().executedPlan().toString(),
    )
    return re.findall(r"Exchange \w+partitioning\((.*?), \d+\)", plan)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> str:
    """Write a synthetic dataset in which one account has nearly all log rows, and return its path."""
    account_ids = ("hot", "calm", "other", "silent")
    start = day("2016-09-01")
    payment_dates = [start + timedelta(30 * n) for n in range(6)]
    payments = [
        make_purchase(msno, paid_on, paid_on + timedelta(30))
        for msno in account_ids
        for paid_on in payment_dates
    ]
    logs = [
        listening(
            msno,
            start + timedelta(n % 50 * 3),
            n - 9 if n % 7 else None,
            num_50=n if n % 3 else None,
        )
        for msno, count in zip(account_ids, (12_000, 60, 5))
        for n in range(count)
    ]
    folder = tmp_path_factory.mktemp("skewed")
    return make_source(
        folder,
        members=map(member, account_ids),
        payment_transactions=payments,
        user_logs=logs,
    )


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the last DataFrame written to each warehouse table."""
    dfs_by_table = {}
    original_write = Warehouse._write_folders

    def capture_write(warehouse, table, rows, file_format):
        dfs_by_table[table] = rows
        return original_write(warehouse, table, rows, file_format)

    monkeypatch.setattr(Warehouse, "_write_folders", capture_write)
    return dfs_by_table


def test_daily_sums_are_clustered_by_account_within_partitions(spark, source):
    rows = (
        TableResolver(spark, source)["activity_days"]
        .selectExpr("spark_partition_id()", "msno")
        .collect()
    )
    assert len(list(groupby(rows))) == len(set(rows)) < len(rows)


def test_stored_account_ids_are_compressed(spark, target):
    Warehouse(spark, target).write(
        "ids",
        spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS msno"),
    )
    (file,) = Path(target).rglob("*.parquet")
    assert (
        pq.read_metadata(file).num_rows == 20_000 and file.stat().st_size < 20_000 * 24
    )


@pytest.mark.parametrize("wanted", ["msno IN ('hot', 'calm')", "msno != 'hot'"])
def test_account_filter_join_distributes_hot_key_across_partitions(
    spark, skewed, monkeypatch, wanted
):
    monkeypatch.setattr(accounts, "MOST_NAMED_ACCOUNTS", 0)
    tables = TableResolver(spark, skewed)
    features_df = tables.features_of(
        accounts.account_filter_from_df(tables["members"].filter(wanted))
    )
    assert get_shuffle_keys(features_df).count("msno, period") == 2
    assert_same_rows(
        features_df,
        run_sql(f"FROM ({build_plain_sql('feature_table')}) WHERE {wanted}", skewed),
    )


def test_large_extract_is_split_into_multiple_files(spark, target):
    stored_df = Warehouse(spark, target).write(
        "extract", spark.range(300_000, numPartitions=1), "csv"
    )
    assert len(stored_df.inputFiles()) == 2 and stored_df.count() == 300_000


def test_joining_scores_does_not_reshuffle_features(spark, source):
    assert not [
        key
        for key in get_shuffle_keys(TableResolver(spark, source)["risk_exposure"])
        if "cutoff_date" in key
    ]


def test_multiline_text_round_trips_through_row_limited_csv_files(
    spark, target, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    df = spark.range(35, numPartitions=1).selectExpr(
        "id", r"""'a,"b"\n' || id AS text"""
    )
    csv_files.write_csv(df, target)
    loaded_df = csv_files.read_csv(spark, target, df.schema, multiline=True)
    assert len(loaded_df.inputFiles()) == 4
    assert_same_rows(loaded_df, df)


def test_repartitioned_daily_sums_match_and_avoid_extra_account_shuffle(spark, source):
    tables = TableResolver(spark, source)
    repartitioned_df = by_account(tables.gathered_days())
    assert get_shuffle_keys(repartitioned_df) == ["msno", "msno, period"]
    assert_same_rows(repartitioned_df, tables["activity_days"])
