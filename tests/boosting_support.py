"""Helpers to generate synthetic training data and count the Spark stages that a fit runs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession

from lapsewise.ml.inputs import TrainingSet

FEATURE_NAMES = [
    "signed",
    "positive",
    "negative",
    *(f"city_{city}" for city in range(6)),
]


def make_training_set(
    spark: SparkSession, inputs: np.ndarray | None = None
) -> TrainingSet:
    """Build a training set from ``inputs`` with synthetic labels, alternating sparse and dense vectors.

    By default, ``inputs`` holds random values for ``FEATURE_NAMES``.
    """
    rng = np.random.default_rng(1)
    if inputs is None:
        numeric_features = rng.integers([-5, 1, -9], [6, 20, 0], (3000, 3))
        inputs = np.hstack([numeric_features, np.eye(6)[rng.integers(6, size=3000)]])
    churn = np.sin(inputs * rng.normal(size=inputs.shape[1])).sum(
        axis=1
    ) > rng.logistic(size=len(inputs))
    vectors = (
        (
            Vectors.dense(row)
            if i % 2
            else Vectors.sparse(len(row), row.nonzero()[0], row[row != 0])
        )
        for i, row in enumerate(inputs)
    )
    rows = [
        (str(i), "2016-01-31", "train", int(churn[i]), vector)
        for i, vector in enumerate(vectors)
    ]
    labelled_df = spark.createDataFrame(
        rows, ["msno", "cutoff_date", "split", "churn", "inputs"]
    )
    return TrainingSet.of(labelled_df, "inputs", rows_per_task=lambda _: 500)


def count_stages(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the stages that an action runs, on any thread."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        1
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    )
