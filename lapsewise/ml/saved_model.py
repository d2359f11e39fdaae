"""Churn model persistence. Each model is stored as one table row with everything needed for scoring."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.ml import calibration
from lapsewise.ml.inputs import MISSING_CATEGORY
from lapsewise.ml.trees import Node
from lapsewise.sources.schemas import get_schema_ddl


class NoSavedModelError(LookupError):
    """Raised when no saved model is available for scoring."""

    def __init__(self) -> None:
        super().__init__(
            "there is no saved model; train one with the retrain_and_rescore job"
        )


class ModelInput(NamedTuple):
    """A numeric feature (nulls become ``fill_value``) or one-hot ``category`` (nulls become ``MISSING_CATEGORY``)."""

    input_name: str
    feature: str
    category: str | None
    fill_value: float | None

    def sql(self) -> str:
        """Return the input as a SQL expression, with the feature name and category safely escaped."""
        column = "`" + self.feature.replace("`", "``") + "`"
        if self.category is None:
            return f"coalesce(try_cast({column} AS DOUBLE), double('{self.fill_value or 0.0!r}'))"
        string_expr = (
            f"nullif(string({column}), '')"
            if self.feature == "gender"
            else f"string({column})"
        )
        return f"double(coalesce({string_expr}, '{MISSING_CATEGORY}') = string(X'{self.category.encode().hex()}'))"


@dataclass(frozen=True)
class SavedModel:
    """A tree ensemble whose margin is mapped to a probability by a logistic function, then an optional calibrator.

    ``training`` holds the training metadata: encoding, settings and test metrics.
    """

    model_version: str
    inputs: list[ModelInput]
    nodes: list[Node]
    base_margin: float
    calibration_slope: float = 1.0
    calibration_intercept: float = 0.0
    calibrator: calibration.Calibrator | None = None
    training: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def live(cls, saved_models_df: DataFrame) -> SavedModel:
        """Load the model with the highest version."""
        rows = (
            saved_models_df.orderBy(desc("model_version"))
            .limit(1)
            .toArrow()
            .to_pylist()
        )
        if not rows:
            raise NoSavedModelError
        (row,) = rows
        return cls(
            row["model_version"],
            [ModelInput(**model_input) for model_input in row["inputs"]],
            [Node(**node) for node in row["nodes"]],
            row["base_margin"],
            row["calibration_slope"],
            row["calibration_intercept"],
            calibration.from_json(row["calibrator"]) if row.get("calibrator") else None,
            json.loads(row.get("training") or "{}"),
        )

    @classmethod
    def named(cls, saved_models_df: DataFrame, model_version: str) -> SavedModel:
        """Load the model with the given version."""
        return cls.live(saved_models_df.where(col("model_version") == model_version))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame for the ``saved_models`` table."""
        # Widen cover to bigint: it counts training rows and can overflow an int.
        schema_ddl = get_schema_ddl("saved_models").replace("cover:int", "cover:bigint")
        schema = StructType.fromDDL(f"{schema_ddl}, calibrator string, training string")
        row = {
            **vars(self),
            "inputs": [model_input._asdict() for model_input in self.inputs],
            "nodes": [node._asdict() for node in self.nodes],
            "calibrator": (
                calibration.to_json(self.calibrator) if self.calibrator else None
            ),
            "training": json.dumps(self.training),
        }
        return spark.createDataFrame(
            pa.Table.from_pylist([row], to_arrow_schema(schema)), schema
        )


def next_version(live_version: str | None) -> str:
    """Return a version that sorts after ``live_version``, so the retrained model becomes the live model."""
    if version_match := re.fullmatch(
        r"(.*boosted_v)([0-8][0-9]{4})(_[a-z]+)?", live_version or ""
    ):
        return f"{version_match[1]}{int(version_match[2]) + 1:05d}"
    return f"{live_version}_boosted_v00001" if live_version else "boosted_v00001"
