"""Tests that ranks, quantiles and ranking metrics stay exact when a group spans many partitions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from lapsewise.functions.statistics import wilson_interval
from lapsewise.operators.ordering import exact_quantiles, with_rank
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCHEMA = "team string, msno string, cutoff_date date, score double, churn int"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with a hot group, a null group and a single-row group. About a third share one score."""
    rng = np.random.default_rng(3)
    teams = ["hot"] * 900 + [None] * 80 + ["lone"]
    scores = np.where(
        rng.random(len(teams)) < 0.33, 0.95, rng.random(len(teams)).round(2)
    )
    return [
        {
            "team": team,
            "msno": f"{i:04d}",
            "score": score,
            "churn": int(team != "lone" and rng.random() < score),
        }
        for i, (team, score) in enumerate(zip(teams, scores))
    ]


def sort_team_by_rank(rows, team):
    return sorted(
        (row for row in rows if row["team"] == team),
        key=lambda row: (-row["score"], row["msno"]),
    )


def test_ranks_are_exact_and_partitions_are_balanced(spark, rows):
    ranked_df = with_rank(
        make_df(spark, SCHEMA, rows), ["team"], [desc("score"), "msno"]
    )
    actual = ranked_df.withColumn("task", spark_partition_id()).collect()
    for team in ("hot", None, "lone"):
        expected = sort_team_by_rank(rows, team)
        assert {(r.msno, r.rank, r.group_size) for r in actual if r.team == team} == {
            (row["msno"], rank, len(expected)) for rank, row in enumerate(expected, 1)
        }
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 5


def test_quantiles_match_numpy(spark, rows):
    quantiles = {"least": 0.0, "low": 0.123, "median": 0.5, "most": 1.0}
    counts_df = (
        make_df(spark, SCHEMA, rows)
        .groupBy("team", col("score").alias("value"))
        .agg(count("*").alias("n"))
    )
    actual = exact_quantiles(counts_df, ["team"], quantiles).collect()
    assert len(actual) == 3
    for team, *values in actual:
        scores = [row["score"] for row in sort_team_by_rank(rows, team)]
        assert values == pytest.approx(np.quantile(scores, list(quantiles.values())))


def test_wilson_interval_edge_cases(spark):
    counts_df = make_df(
        spark,
        "k bigint, n bigint",
        [{"k": 0, "n": 0}, {"k": 0, "n": 10}, {"k": 10, "n": 10}],
    )
    actual = sorted(
        counts_df.select("k", "n", *wilson_interval(col("k"), col("n"))).collect()
    )
    assert np.array([row[2:] for row in actual]).round(4).tolist() == [
        [0, 0],
        [0, 0.2775],
        [0.7225, 1],
    ]
