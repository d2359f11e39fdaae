"""Scoring logic shared by batch, streaming, request and scenario jobs to keep their results consistent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from lapsewise.functions.explanations import serialize_drivers
from lapsewise.ml import trees
from lapsewise.ml.calibration import logistic
from lapsewise.ml.saved_model import SavedModel
from lapsewise.ml.trees import Ensemble, top_contributions
from lapsewise.session import register_pickle_by_value

register_pickle_by_value(trees)

N_DRIVERS = 3

# Contributions are cheaper to compute in bulk, so each task buffers batches until it holds this many input values.
VALUES_PER_STEP = 8_000_000

SCORE_COLUMNS = (
    "calibrated_churn_probability",
    "model_version",
    "top_contributing_features",
)


def with_prediction(
    features: DataFrame, model: SavedModel, n_drivers: int = 0
) -> DataFrame:
    """Add ``margin``, ``calibrated_churn_probability``, ``model_version`` and ``drivers``.

    ``drivers`` lists the ``n_drivers`` inputs with the largest Shapley contribution to the margin. Spark
    computes the inputs; each task then evaluates the trees on a few Arrow batches at a time, with no shuffle.
    """
    used_input_names = {node.input_name for node in model.nodes}
    # Inputs that no tree splits on contribute 0, so only the first few of them can rank among the top drivers.
    unused_inputs = sorted(
        model_input
        for model_input in model.inputs
        if model_input.input_name not in used_input_names
    )[: max(n_drivers, 1)]
    inputs = sorted(
        [
            *unused_inputs,
            *(
                model_input
                for model_input in model.inputs
                if model_input.input_name in used_input_names
            ),
        ]
    )
    input_names = [model_input.input_name for model_input in inputs]
    ensemble = Ensemble(input_names, model.nodes, model.base_margin)
    top_k = min(n_drivers, len(input_names))

    def predict_matrices(matrices: list[np.ndarray]) -> Iterator[pa.Array]:
        stacked = np.hstack(matrices)
        end_offsets = np.cumsum([matrix.shape[1] for matrix in matrices])
        contributions = np.split(
            ensemble.contributions(stacked) if top_k else stacked[:0],
            end_offsets[:-1],
            axis=1,
        )
        for matrix, batch_contributions in zip(matrices, contributions):
            top_indices, top_values = top_contributions(batch_contributions, top_k)
            entries = pa.StructArray.from_arrays(
                [
                    pa.array(input_names).take(top_indices.ravel()),
                    pa.array(top_values.ravel()),
                ],
                ["input_name", "contribution"],
            )
            drivers = pa.ListArray.from_arrays(
                np.arange(matrix.shape[1] + 1, dtype=np.int32) * top_k, entries
            )
            yield pa.StructArray.from_arrays(
                [pa.array(ensemble.margins(matrix)), drivers], ["margin", "drivers"]
            )

    @arrow_udf(
        "struct<margin: double, drivers: array<struct<input_name: string, contribution: double>>>"
    )
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrices = []
        for batch in batches:
            matrices.append(
                np.ascontiguousarray(
                    batch.flatten().to_numpy().reshape(len(batch), len(input_names)).T
                )
            )
            if not top_k or sum(matrix.size for matrix in matrices) >= VALUES_PER_STEP:
                yield from predict_matrices(matrices)
                matrices = []
        if matrices:
            yield from predict_matrices(matrices)

    probability = logistic(
        model.calibration_slope * col("prediction.margin") + model.calibration_intercept
    )
    if model.calibrator:
        probability = model.calibrator.apply(probability)
    input_array = expr(
        f"array({', '.join(model_input.sql() for model_input in inputs)})"
    )
    return (
        features.withColumn("prediction", predict(input_array))
        .withColumns(
            {
                "calibrated_churn_probability": probability,
                "model_version": lit(model.model_version),
            }
        )
        .selectExpr("* EXCEPT (prediction)", "prediction.*")
    )


def compute_scores(
    features: DataFrame, model: SavedModel, *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns`` with the churn probability, model version and serialized top drivers."""
    return (
        with_prediction(features, model, N_DRIVERS)
        .withColumn("top_contributing_features", serialize_drivers("drivers"))
        .selectExpr(*passthrough_columns, *SCORE_COLUMNS)
    )


def rank_top_drivers(
    features: DataFrame, model: SavedModel, *passthrough_columns: str
) -> DataFrame:
    """Explode each row's top drivers into one row per driver, with ``passthrough_columns``, rank and contribution."""
    return (
        with_prediction(features, model, N_DRIVERS)
        .selectExpr(
            *passthrough_columns, "posexplode_outer(drivers) AS (position, entry)"
        )
        .selectExpr(*passthrough_columns, "position + 1 AS driver_rank", "entry.*")
    )
