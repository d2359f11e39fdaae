"""The stored score table, which has one row per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewise.ml.saved_model import SavedModel
from lapsewise.scoring.scorer import compute_scores
from lapsewise.session import materialize
from lapsewise.sources.schemas import SNAPSHOT_KEY
from lapsewise.sources.warehouse import StagedChange, Warehouse

SCORE_TABLE = "model_predictions"


def stage_all_scores(
    warehouse: Warehouse, features: DataFrame, model: SavedModel
) -> StagedChange:
    """Score ``features`` and stage the results as a full overwrite of the score table."""
    return warehouse.stage(SCORE_TABLE, compute_scores(features, model, *SNAPSHOT_KEY))


def upsert_scores(warehouse: Warehouse, features: DataFrame, model: SavedModel) -> int:
    """Score ``features``, upsert the results atomically, and return the number of rows upserted.

    The operation is idempotent and rewrites only the affected date partitions.
    """
    scores = materialize(compute_scores(features, model, *SNAPSHOT_KEY))
    n_rows = scores.count()

    def merge_scores(existing_scores: DataFrame) -> DataFrame:
        return existing_scores.join(scores, SNAPSHOT_KEY, "anti").unionByName(scores)

    if n_rows:
        warehouse.publish(warehouse.stage_merge(SCORE_TABLE, scores, merge_scores))
    return n_rows
