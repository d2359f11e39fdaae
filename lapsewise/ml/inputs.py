"""Model feature definitions and time-based train, validation and test splits."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, xxhash64

from lapsewise.session import materialize
from lapsewise.sources.schemas import SNAPSHOT_KEY

# The 28 model features, grouped by encoding.
NUMERIC_FEATURES = (
    "bd",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "discount",
    "tenure_since_registration_days",
    "prior_renewal_count",
    "prior_cancellation_count",
    "distinct_payment_methods_used",
    "prior_plan_changes",
    "total_secs_7d",
    "total_secs_30d",
    "total_secs_90d",
    "num_unq_30d",
    "active_days_7d",
    "active_days_30d",
    "active_days_90d",
    "days_since_last_activity",
    "activity_ratio_7d_to_30d_avg",
    "share_plays_98_5plus_30d",
    "share_plays_below25_30d",
)
FLAG_FEATURES = ("bd_is_valid", "is_auto_renew", "missing_activity_flag")
CATEGORY_FEATURES = ("city", "gender", "registered_via", "payment_method_id")

MISSING_CATEGORY = "missing"
SEED = 42

# Training runs many short iterations, so task overhead dominates small partitions. Larger ones add memory pressure.
ROWS_PER_TASK = 50_000


class NoTrainingRowsError(ValueError):
    """Raised when fitting a model with no labelled training rows."""

    def __init__(self) -> None:
        super().__init__("there are no labelled rows in the training period")


@dataclass(frozen=True)
class TimeSplit:
    """The last cutoff date of each split. Splitting by time prevents future data from leaking into training."""

    train_until: date = date(2016, 11, 30)
    val_until: date = date(2016, 12, 31)
    test_until: date = date(2017, 2, 28)

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add a ``split`` column, which is null for censored rows and rows after the test period."""
        split_expr = f"""CASE
            WHEN churn IS NULL THEN NULL
            WHEN cutoff_date <= DATE '{self.train_until}' THEN 'train'
            WHEN cutoff_date <= DATE '{self.val_until}' THEN 'val'
            WHEN cutoff_date <= DATE '{self.test_until}' THEN 'test'
        END"""
        return features_df.withColumn("split", expr(split_expr))

    def select(self, features_df: DataFrame) -> DataFrame:
        """Add a ``split`` column and drop rows that belong to no split."""
        return self.assign(features_df).filter("split IS NOT NULL")


DEFAULT_SPLIT = TimeSplit()


def split_summary(df: DataFrame) -> DataFrame:
    """Return the row count, churn count, churn rate and date range of each split."""
    return df.groupBy("split").agg(
        count("*").alias("n"),
        F.sum("churn").alias("n_churn"),
        avg("churn").alias("churn_rate"),
        F.min("cutoff_date").alias("first_cutoff"),
        F.max("cutoff_date").alias("last_cutoff"),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training rows, partitioned and sorted by key hash for a balanced, cluster-independent layout."""

    rows: DataFrame
    n_renewed: int
    n_churned: int

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        *columns: str,
        rows_per_task: Callable[[int], int] = lambda _: ROWS_PER_TASK,
    ) -> TrainingSet:
        """Select ``churn`` and ``columns`` from the train split. ``rows_per_task`` receives the split's row count."""
        train_df = labelled_df.filter("split = 'train'")
        n_rows, n_churned = train_df.selectExpr(
            "count(*)", "count_if(churn = 1)"
        ).first()
        if not n_rows:
            raise NoTrainingRowsError
        n_partitions = max(2, math.ceil(n_rows / rows_per_task(n_rows)))
        shuffled_df = train_df.repartition(
            n_partitions, *SNAPSHOT_KEY
        ).sortWithinPartitions(xxhash64(*SNAPSHOT_KEY))
        return cls(
            materialize(shuffled_df.select("churn", *columns)),
            n_rows - n_churned,
            n_churned,
        )

    @property
    def n_rows(self) -> int:
        """Total number of training rows."""
        return self.n_renewed + self.n_churned

    @property
    def imbalance(self) -> float:
        """Class imbalance, as the ratio of renewed to churned rows."""
        return self.n_renewed / max(self.n_churned, 1)
