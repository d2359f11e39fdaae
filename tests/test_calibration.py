"""Tests that the calibrators match brute-force reference fits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from lapsewise.ml import calibration
from lapsewise.ml.calibration import Isotonic, ScoreCounts, Sigmoid, choose_method
from lapsewise.ml.inputs import TimeSplit
from lapsewise.plans.evaluation import jobs
from lapsewise.plans.plain_sql import build_plain_sql
from tests import brute_force
from tests.support import assert_same_rows, day, make_df, run_sql


def fit_platt(labels, scores):
    n_churned = labels.sum()
    n_renewed = (1 - labels).sum()
    return brute_force.fit_logistic(
        scores,
        np.where(labels == 1, (n_churned + 1) / (n_churned + 2), 1 / (n_renewed + 2)),
        0,
    )


def make_score_levels(spark, labels, scores):
    rows = [
        {"churn": int(label), "score": score} for label, score in zip(labels, scores)
    ]
    return ScoreCounts.of(make_df(spark, "churn int, score double", rows))


@pytest.fixture(scope="module")
def held_out(source):
    """Return the scored test rows and their expected scores for each calibration method."""
    rows = run_sql(build_plain_sql("scored_rows"), source).to_pandas()
    val = rows[rows.split == "val"]
    test = rows[rows.split == "test"].drop(columns="split")
    slope, intercept = fit_platt(val.churn.to_numpy(), val.score.to_numpy())
    return test, {
        "raw": test.score,
        "sigmoid": 1 / (1 + np.exp(-(slope * test.score + intercept))),
        "isotonic": np.interp(
            test.score, *brute_force.fit_isotonic(val.churn, val.score)
        ),
    }


@pytest.mark.parametrize(
    ("job", "method"),
    [(jobs.sigmoid_calibration, "sigmoid"), (jobs.isotonic_calibration, "isotonic")],
)
def test_calibrated_scores_match_reference(spark, source, held_out, job, method):
    test, calibrated = held_out
    expected = pa.Table.from_pandas(
        test.assign(calibrated=calibrated[method]), preserve_index=False
    )
    assert_same_rows(job(spark, source), expected)


def test_calibrator_choice_reports_metrics_and_selected_method(spark, source, held_out):
    test, calibrated = held_out
    actual = {
        row.method: row for row in jobs.calibrator_choice(spark, source).collect()
    }
    for method, scores in calibrated.items():
        assert actual[method].n == len(test)
        assert actual[method].average_precision == pytest.approx(
            brute_force.average_precision(test.churn, scores)
        )
        assert actual[method].brier == pytest.approx(
            np.mean((scores - test.churn) ** 2)
        )
    assert [method for method, row in actual.items() if row.chosen] == [
        choose_method(actual)
    ]


def test_empty_validation_split_returns_no_rows(spark, source):
    no_validation_split = TimeSplit(train_until=day("2016-12-31"))
    assert jobs.sigmoid_calibration(spark, source, no_validation_split).isEmpty()
    assert jobs.calibrator_choice(spark, source, split=no_validation_split).isEmpty()


@pytest.mark.parametrize(
    ("raw", "isotonic", "sigmoid", "expected"),
    [
        (0.5, (0.496, 0.1), (0.5, 0.2), "isotonic"),
        (0.5, (0.494, 0.1), (0.5, 0.2), "sigmoid"),
        (0.5, (0.3, 0.1), (0.4, 0.2), "sigmoid"),
        (0.5, (0.5, 0.1), (0.5, 0.1), "isotonic"),
        (None, (None, 0.2), (None, 0.1), "isotonic"),
    ],
)
def test_choose_method_uses_average_precision_and_brier_score(
    raw, isotonic, sigmoid, expected
):
    metrics = {"raw": (raw, 0.0), "isotonic": isotonic, "sigmoid": sigmoid}
    metric_rows = {
        name: Row(method=name, average_precision=ap, brier=brier)
        for name, (ap, brier) in metrics.items()
    }
    assert choose_method(metric_rows) == expected


def test_isotonic_fit_is_exact_across_partitions(spark, like_a_cluster):
    rng = np.random.default_rng(5)
    scores = rng.random(600).round(2)
    labels = rng.random(600) < scores**2
    fitted = Isotonic.fit(make_score_levels(spark, labels, scores))
    distinct_scores, expected = brute_force.fit_isotonic(labels, scores)
    assert np.interp(distinct_scores, fitted.knots, fitted.values) == pytest.approx(
        expected, abs=1e-12
    )
    assert calibration.from_json(calibration.to_json(fitted)) == fitted


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        ([0] * 40 + [1] * 3, [0.01] * 39 + [0.02, 0.98, 0.99, 1.0]),
        ([0, 0, 0], [0.1, 0.2, 0.9]),
        ([1, 0], [0.0, 1.0]),
        ([0] * 500 + [1], [*np.linspace(0, 0.001, 500), 1.0]),
    ],
)
def test_sigmoid_fit_converges_on_separable_and_single_class_data(
    spark, labels, scores
):
    fitted = Sigmoid.fit(make_score_levels(spark, labels, scores))
    assert [fitted.slope, fitted.intercept] == pytest.approx(
        fit_platt(np.array(labels), np.array(scores)), abs=1e-6
    )


def test_sigmoid_fit_has_zero_slope_for_constant_scores(spark):
    fitted = Sigmoid.fit(make_score_levels(spark, [1, 0, 0], [0.4] * 3))
    assert fitted.slope == 0
    assert 1 / (1 + np.exp(-fitted.intercept)) == pytest.approx(
        (2 / 3 + 1 / 4 + 1 / 4) / 3
    )
