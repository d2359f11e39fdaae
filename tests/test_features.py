"""Tests for point-in-time feature correctness and the data leakage audit."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from lapsewise.operators import features
from lapsewise.plans.features.jobs import feature_cutoff_audit, feature_table
from lapsewise.sources.warehouse import Warehouse
from tests.support import make_df, listening, make_source, member, make_purchase

KEY_SCHEMA = "msno string, cutoff_date date"


@pytest.fixture(scope="module")
def activity(spark):
    logs = [
        *(
            listening("edges", log_date, seconds)
            for log_date, seconds in [
                ("2016-04-30", 1),
                ("2016-04-24", 2),
                ("2016-04-23", 4),
            ]
        ),
        *(
            listening("edges", log_date, seconds)
            for log_date, seconds in [("2016-04-01", 8), ("2016-03-31", 16)]
        ),
        *(
            listening("edges", log_date, seconds)
            for log_date, seconds in [("2016-02-01", 32), ("2016-01-31", 64)]
        ),
        listening("edges", "2016-05-01", 128),
        listening("only on the day", "2016-05-01"),
        listening("long ago", "2014-05-01"),
        listening("null term", "2016-04-30", None, num_985=None),
    ]
    snapshots = [
        {"msno": account, "cutoff_date": "2016-05-01"}
        for account in {row["msno"] for row in logs}
    ]
    daily_df = features.activity_days(make_df(spark, "user_logs", logs))
    rows = features.with_activity(
        make_df(spark, KEY_SCHEMA, snapshots), daily_df
    ).collect()
    return {row.msno: row for row in rows}


def test_windows_include_start_date_and_exclude_cutoff_date(activity):
    row = activity["edges"]
    assert (row.total_secs_7d, row.total_secs_30d, row.total_secs_90d) == (3, 15, 63)
    assert (
        row.active_days_7d,
        row.active_days_30d,
        row.active_days_90d,
        row.days_since_last_activity,
    ) == (2, 4, 6, 1)


def test_log_on_cutoff_date_is_not_counted_as_activity(activity):
    row = activity["only on the day"]
    assert (row.missing_activity_flag, row.last_activity_date, row.total_secs_7d) == (
        True,
        None,
        0,
    )


def test_empty_window_has_zero_seconds_and_null_plays(activity):
    row = activity["long ago"]
    assert (
        row.missing_activity_flag,
        row.days_since_last_activity,
        row.total_secs_90d,
    ) == (False, 731, 0)
    assert (
        row.total_plays_30d
        is row.activity_ratio_7d_to_30d_avg
        is row.share_plays_below25_30d
        is None
    )


def test_null_input_propagates_only_to_dependent_sums(activity):
    row = activity["null term"]
    assert (row.active_days_7d, row.plays_below25_30d) == (1, 1)
    assert row.plays_98_5plus_30d is row.total_plays_30d is None


def test_plan_changes_accumulate_as_cutoff_advances(spark):
    plan_days_by_date = {
        "2016-01-01": 30,
        "2016-02-01": 30,
        "2016-03-01": 90,
        "2016-04-01": 30,
    }
    purchases = [
        make_purchase("a", paid_on, None, payment_plan_days=days)
        for paid_on, days in plan_days_by_date.items()
    ]
    fact_df = make_df(spark, "payment_transactions", purchases)
    cutoffs_df = make_df(
        spark,
        KEY_SCHEMA,
        [{"msno": "a", "cutoff_date": f"2016-0{month}-01"} for month in range(1, 6)],
    )
    rows = sorted(
        features.with_history(
            cutoffs_df, features.compute_history_increments(fact_df)
        ).collect()
    )
    assert [row.prior_renewal_count for row in rows] == [0, 1, 2, 3, 4]
    assert [row.prior_plan_changes for row in rows] == [0, 0, 0, 1, 2]


def test_audit_passes_correct_features_and_detects_leakage(spark, tmp_path):
    folder = make_source(
        tmp_path,
        members=[member("a")],
        payment_transactions=[make_purchase("a", "2016-01-01", "2016-01-31")],
        user_logs=[listening("a", "2016-01-30"), listening("a", "2016-01-31")],
    )
    features_df = feature_table(spark, folder, folder)
    assert (
        feature_cutoff_audit(spark, folder, folder, strict=True).first().n_leaky_secs
        == 1
    )

    warehouse = Warehouse(spark, folder)
    warehouse.write(
        "feature_table",
        features_df.withColumn("total_secs_30d", col("total_secs_30d") + 100),
    )
    with pytest.raises(RuntimeError, match="1 feature rows differ"):
        feature_cutoff_audit(spark, folder, folder, strict=True)
    assert warehouse.read("feature_cutoff_audit").first().passed is False
