"""Calibrators that convert model scores into probabilities suitable for expected revenue calculations."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    create_map,
    exp,
    explode,
    lit,
)

from lapsewise.ml.evaluation import score_quality
from lapsewise.session import materialize

# Minimum fraction of the raw average precision that a calibrator must retain to count as rank-preserving.
MIN_RANKING_RETENTION = 0.99


@dataclass(frozen=True)
class ScoreCounts:
    """Labelled scores aggregated to one checkpointed row per distinct ``score``, with ``n`` and ``churned`` counts."""

    rows: DataFrame
    n_levels: int
    n_churned: int
    n_renewed: int

    @classmethod
    def of(cls, scored_df: DataFrame) -> ScoreCounts:
        """Aggregate a DataFrame with ``score`` and ``churn`` columns by score."""
        counts_df = materialize(
            scored_df.groupBy("score").agg(
                count("*").alias("n"), F.sum("churn").alias("churned")
            )
        )
        totals = counts_df.selectExpr(
            "count(*)", "coalesce(sum(churned), 0)", "coalesce(sum(n - churned), 0)"
        ).first()
        return cls(counts_df, *totals)


@dataclass(frozen=True)
class Sigmoid:
    """Platt scaling: a smooth logistic function of the score that avoids ties between distinct scores."""

    method: ClassVar[str] = "sigmoid"
    slope: float
    intercept: float

    @classmethod
    def fit(cls, counts: ScoreCounts) -> Sigmoid:
        """Minimise the log loss against Platt's smoothed targets, which keep the coefficients finite."""
        pos_target = (counts.n_churned + 1) / (counts.n_churned + 2)
        neg_target = 1 / (counts.n_renewed + 2)
        if counts.n_levels < 2:
            n_rows = counts.n_churned + counts.n_renewed
            mean_target = (
                (pos_target * counts.n_churned + neg_target * counts.n_renewed) / n_rows
                if n_rows
                else 0.5
            )
            return cls(0.0, math.log(mean_target / (1 - mean_target)))
        targets_df = counts.rows.select(
            array_to_vector(array("score")).alias("features"),
            (neg_target + (pos_target - neg_target) * col("churned") / col("n")).alias(
                "label"
            ),
            col("n").cast("double"),
        )
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="n", tol=1e-9, maxIter=100
        ).fit(targets_df)
        return cls(float(model.coefficients[0]), model.intercept)

    def apply(self, score: Column) -> Column:
        """Return the calibrated probability."""
        return logistic(self.slope * score + self.intercept)


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression: a non-decreasing fit, linear between knots and constant outside their range."""

    method: ClassVar[str] = "isotonic"
    knots: list[float]
    values: list[float]

    @classmethod
    def fit(cls, counts: ScoreCounts) -> Isotonic:
        """Minimise the squared error. Return the identity mapping if the input is empty."""
        if not counts.n_levels:
            return cls([0.0, 1.0], [0.0, 1.0])
        churn_rates_df = counts.rows.selectExpr(
            "score AS features", "churned / n AS label", "double(n) AS n"
        )
        model = IsotonicRegression(weightCol="n").fit(churn_rates_df)
        # Round so that floating-point error does not break ties between adjacent equal predictions.
        return cls(
            model.boundaries.toArray().tolist(),
            model.predictions.toArray().round(13).tolist(),
        )

    def apply(self, score: Column) -> Column:
        """Return the calibrated probability."""
        knots, values = self.knots, self.values

        @arrow_udf("double")
        def interpolate(scores: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(scores.to_numpy(zero_copy_only=False), knots, values),
                from_pandas=True,
            )

        return interpolate(score)


Calibrator = Sigmoid | Isotonic

# Listed in tie-break order.
CALIBRATORS = (Isotonic, Sigmoid)


def logistic(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-margin))


def compare_calibrators(
    scored_df: DataFrame, calibrators: Sequence[Calibrator]
) -> DataFrame:
    """Evaluate the raw scores and each calibrator on held-out data, and flag the ``chosen`` calibrator."""
    method_scores = [lit("raw"), col("score")]
    for calibrator in calibrators:
        method_scores += [lit(calibrator.method), calibrator.apply(col("score"))]
    rescored_df = scored_df.select(
        "churn", explode(create_map(*method_scores)).alias("method", "score")
    )
    metrics_df = materialize(
        score_quality(rescored_df, ["method"]).select(
            "method", "n", "average_precision", "brier"
        )
    )
    by_method = {row.method: row for row in metrics_df.collect()}
    return metrics_df.withColumn(
        "chosen", col("method") == (choose_method(by_method) if by_method else "")
    )


def choose_method(metrics_by_method: Mapping[str, Row]) -> str:
    """Select the rank-preserving method with the lowest Brier score, falling back to the highest average precision."""
    candidates = [metrics_by_method[calibrator.method] for calibrator in CALIBRATORS]
    raw_ap = metrics_by_method["raw"].average_precision
    if raw_ap is None:
        return candidates[0].method
    if rank_preserving := [
        row
        for row in candidates
        if row.average_precision >= MIN_RANKING_RETENTION * raw_ap
    ]:
        return min(rank_preserving, key=lambda row: row.brier).method
    return max(candidates, key=lambda row: row.average_precision).method


def to_json(calibrator: Calibrator) -> str:
    """Serialise a calibrator to JSON for storage with its model."""
    return json.dumps({calibrator.method: asdict(calibrator)})


def from_json(json_str: str) -> Calibrator:
    """Deserialise a calibrator written by ``to_json``."""
    ((method, fields),) = json.loads(json_str).items()
    return {calibrator.method: calibrator for calibrator in CALIBRATORS}[method](
        **fields
    )
