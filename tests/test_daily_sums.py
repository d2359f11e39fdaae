"""Tests that daily sums materialized in the warehouse give the same results without rescanning the logs."""

from __future__ import annotations

import pytest

from lapsewise.operators.accounts import account_filter_from_ids
from lapsewise.plans.plain_sql import build_plain_sql
from lapsewise.plans.tables import TableResolver
from lapsewise.plans.warehouse.jobs import DAILY_SUMS_TABLE, MODELS, warehouse_build
from lapsewise.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def summed(spark, source, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("summed")))
    warehouse.publish(
        warehouse.stage(
            DAILY_SUMS_TABLE, TableResolver(spark, source)[DAILY_SUMS_TABLE]
        ),
        source=source,
    )
    return warehouse.root


def assert_reads_sums_only(df):
    input_files = " ".join(df.inputFiles())
    assert DAILY_SUMS_TABLE in input_files and "user_logs" not in input_files


def test_single_account_features_use_materialized_sums(spark, source, summed):
    features_df = TableResolver(spark, summed).features_of(
        account_filter_from_ids(["busy"])
    )
    assert_reads_sums_only(features_df)
    assert_same_rows(
        features_df,
        run_sql(
            f"FROM ({build_plain_sql('feature_table')}) WHERE msno = 'busy'", source
        ),
    )


def test_rebuild_refreshes_existing_daily_sums_by_default(
    spark, empty_source, source, target
):
    warehouse = Warehouse(spark, target)
    assert warehouse_build(spark, empty_source, target, daily_sums=True).count() == len(
        MODELS
    )
    assert warehouse.read(DAILY_SUMS_TABLE).isEmpty()
    warehouse_build(spark, source, target)
    assert_same_rows(
        warehouse.read(DAILY_SUMS_TABLE), TableResolver(spark, source)[DAILY_SUMS_TABLE]
    )
    assert_same_rows(
        warehouse.read("feature_table"),
        run_sql(build_plain_sql("feature_table"), source),
    )
