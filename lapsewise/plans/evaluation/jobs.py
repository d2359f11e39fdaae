"""Jobs that evaluate and recalibrate the stored scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from lapsewise.ml import drift, evaluation
from lapsewise.ml.calibration import (
    CALIBRATORS,
    Calibrator,
    Isotonic,
    ScoreCounts,
    Sigmoid,
    compare_calibrators,
)
from lapsewise.ml.inputs import DEFAULT_SPLIT, TimeSplit
from lapsewise.ml.saved_model import SavedModel
from lapsewise.operators.exposure import PROBABILITY_COLUMN
from lapsewise.operators.summaries import values_to_df, union_all
from lapsewise.plans.scoring.jobs import load_live_model
from lapsewise.plans.tables import TableResolver
from lapsewise.scoring.score_table import SCORE_TABLE
from lapsewise.scoring.scorer import with_prediction
from lapsewise.session import parallel_map, materialize
from lapsewise.sources.schemas import SNAPSHOT_KEY
from lapsewise.sources.warehouse import Warehouse


def ranking_metrics(
    spark: SparkSession, source: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compute exact average precision, ROC-AUC, top-5% precision and recall, and Brier score for each split."""
    return evaluation.ranking_metrics(
        _load_scored_snapshots(spark, source, split), ["split"]
    )


def calibration_curve(
    spark: SparkSession, source: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compare predicted probability with observed churn in ten equal bins on the test period."""
    return evaluation.calibration_curve(
        _load_scored_snapshots(spark, source, split).filter("split = 'test'")
    )


def segment_evaluation(
    spark: SparkSession, source: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Evaluate the stored scores on the test period within each plan length and tenure band."""
    return evaluation.segment_evaluation(
        _load_scored_snapshots(spark, source, split).filter("split = 'test'")
    )


def sigmoid_calibration(
    spark: SparkSession, source: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Recalibrate the test period's stored scores with Platt scaling fitted on the validation period."""
    return _recalibrate_test_scores(
        _load_scored_snapshots(spark, source, split), Sigmoid
    )


def isotonic_calibration(
    spark: SparkSession, source: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Recalibrate the test period's stored scores with isotonic regression fitted on the validation period."""
    return _recalibrate_test_scores(
        _load_scored_snapshots(spark, source, split), Isotonic
    )


def calibrator_choice(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Select the rank-preserving calibrator with the best Brier score and write the comparison."""
    val_score_counts, test_df = _split_validation_test(
        _load_scored_snapshots(spark, source, split)
    )
    calibrators = parallel_map(
        spark, lambda calibrator_cls: calibrator_cls.fit(val_score_counts), CALIBRATORS
    )
    return Warehouse(spark, target).write(
        "calibrator_choice", compare_calibrators(test_df, calibrators)
    )


def monthly_model_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the stored scores and the live model on the same rows by month, to detect drift over time."""
    tables = TableResolver(spark, source)
    labelled_df = _with_stored_score(
        tables["feature_table"].filter("churn IS NOT NULL"), tables
    )
    scored_df = with_prediction(labelled_df, load_live_model(tables)).selectExpr(
        "trunc(cutoff_date, 'MM') AS cutoff_month",
        "churn",
        f"stack(2, 'stored', score, 'live', {PROBABILITY_COLUMN}) AS (scorer, score)",
    )
    return evaluation.score_quality(scored_df, ["cutoff_month", "scorer"]).drop(
        "n_churn"
    )


def saved_model_metrics(
    spark: SparkSession, source: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Report each saved model's average precision and Brier score on the test period, and flag the live model."""
    tables = TableResolver(spark, source)
    live_model = load_live_model(tables)
    saved_models = tables["saved_models"]
    versions = [
        row.model_version for row in saved_models.select("model_version").collect()
    ]
    test_df = split.select(
        tables.features_between(split.val_until + timedelta(1), split.test_until)
    )
    scored_df = union_all(
        with_prediction(test_df, SavedModel.named(saved_models, version)).select(
            "model_version", "churn", PROBABILITY_COLUMN
        )
        for version in versions
    )
    metrics = evaluation.score_quality(
        scored_df.withColumnRenamed(PROBABILITY_COLUMN, "score"), ["model_version"]
    )
    return (
        values_to_df(spark, "model_version", versions)
        .join(metrics, "model_version", "left")
        .select(
            "model_version",
            (col("model_version") == live_model.model_version).alias("is_live"),
            zeroifnull("n").alias("n_test"),
            zeroifnull("n_churn").alias("n_churn"),
            "average_precision",
            "brier",
        )
    )


def feature_drift(
    spark: SparkSession, source: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Measure each model feature's monthly drift from the training data, to indicate when to retrain."""
    return drift.feature_drift(
        TableResolver(spark, source).shared("feature_table"), split
    )


def _with_stored_score(df: DataFrame, tables: TableResolver) -> DataFrame:
    return df.join(
        tables[SCORE_TABLE].selectExpr(*SNAPSHOT_KEY, f"{PROBABILITY_COLUMN} AS score"),
        SNAPSHOT_KEY,
    )


def _load_scored_snapshots(
    spark: SparkSession, source: str, split: TimeSplit
) -> DataFrame:
    tables = TableResolver(spark, source)
    return _with_stored_score(split.select(tables["member_snapshots"]), tables)


def _split_validation_test(scored_df: DataFrame) -> tuple[ScoreCounts, DataFrame]:
    """Return validation score counts for fitting, and the test set (empty if there are no validation scores)."""
    holdout_df = materialize(
        scored_df.filter("split != 'train'").select(
            *SNAPSHOT_KEY, "churn", "score", "split"
        )
    )
    val_score_counts = ScoreCounts.of(holdout_df.filter("split = 'val'"))
    return val_score_counts, holdout_df.filter(
        (col("split") == "test") & lit(val_score_counts.n_levels > 0)
    ).drop("split")


def _recalibrate_test_scores(
    scored_df: DataFrame, calibrator_cls: type[Calibrator]
) -> DataFrame:
    val_score_counts, test_df = _split_validation_test(scored_df)
    return test_df.withColumn(
        "calibrated", calibrator_cls.fit(val_score_counts).apply(col("score"))
    )
