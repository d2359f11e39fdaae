"""Revenue exposure (churn probability times renewal value) and the reporting views built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    percentile_approx,
    regexp_replace,
    row_number,
    trunc,
    when,
)

from lapsewise.functions.bands import (
    explode_plan_and_tenure_segments,
    review_capacity,
    risk_tier,
    probability_bucket,
)
from lapsewise.functions.explanations import parse_drivers
from lapsewise.operators.ordering import with_rank
from lapsewise.sources.schemas import SNAPSHOT_KEY

# Standard plan lengths, in days.
REGULAR_PLANS = (7, 30, 90, 180, 410)

# Renewal values are normalised to this many days so that plan lengths are comparable.
VALUE_DAYS = 30

PROBABILITY_COLUMN = "calibrated_churn_probability"
RENEWAL_VALUE_COLUMN = "expected_next_renewal_value_30d"
REVENUE_EXPOSURE_COLUMN = "revenue_exposure_30d"

RISK_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

EXPOSURE_COLUMNS = (
    *SNAPSHOT_KEY,
    "churn",
    "label_censored",
    "city",
    "gender",
    "registered_via",
    "tenure_since_registration_days",
    "payment_plan_days",
    "actual_amount_paid",
    PROBABILITY_COLUMN,
    "model_version",
    "top_contributing_features",
    "excluded_nonpositive_value",
    "excluded_irregular_plan",
    RENEWAL_VALUE_COLUMN,
    REVENUE_EXPOSURE_COLUMN,
)


def with_exposure(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each snapshot's score, renewal value and revenue exposure.

    Free, refunded and irregular plans have no meaningful renewal value, so they get null rather than zero.
    Amounts use decimal arithmetic with division last, so the single rounding to cents is exact.
    """

    def scaled_renewal_value(factor: str) -> Column:
        amount_sql = f"{factor} * actual_amount_paid * {VALUE_DAYS} / CAST(payment_plan_days AS DECIMAL(3,0))"
        is_eligible = "NOT (excluded_nonpositive_value OR excluded_irregular_plan)"
        return expr(f"IF({is_eligible}, CAST({amount_sql} AS DECIMAL(14,2)), NULL)")

    # The wide feature rows are already partitioned by account; adding the date as a join key would reshuffle them.
    # An account has at most one score per day, so comparisons per row are bounded by the number of days.
    renamed_scores = scores.withColumnsRenamed(
        {"msno": "scored_msno", "cutoff_date": "scored_date"}
    )
    return (
        features.join(
            renamed_scores,
            expr("msno = scored_msno AND datediff(cutoff_date, scored_date) = 0"),
            "left",
        )
        .drop("scored_msno", "scored_date")
        .selectExpr(
            "*",
            "actual_amount_paid <= 0 AS excluded_nonpositive_value",
            f"payment_plan_days NOT IN {REGULAR_PLANS} AS excluded_irregular_plan",
        )
        .withColumns(
            {
                RENEWAL_VALUE_COLUMN: scaled_renewal_value("1"),
                REVENUE_EXPOSURE_COLUMN: scaled_renewal_value(
                    f"CAST({PROBABILITY_COLUMN} AS DECIMAL(16,15))"
                ),
            }
        )
    )


def unrounded_exposure() -> Column:
    """Return revenue exposure as a double; null unless both amount and plan length are positive."""
    exposure_sql = f"{PROBABILITY_COLUMN} * double(actual_amount_paid) * {VALUE_DAYS} / payment_plan_days"
    return expr(
        f"IF(actual_amount_paid > 0 AND payment_plan_days > 0, {exposure_sql}, NULL)"
    )


def reconcile_exposure(exposure: DataFrame) -> DataFrame:
    """Return exclusion counts, the mart's total exposure and a total recomputed from amounts and scores."""
    recomputed = when(
        col("payment_plan_days").isin(*REGULAR_PLANS), unrounded_exposure()
    )
    return exposure.agg(
        count("*").alias("n_rows"),
        count_if("excluded_nonpositive_value").alias("n_nonpositive"),
        count_if("excluded_irregular_plan").alias("n_irregular"),
        count(REVENUE_EXPOSURE_COLUMN).alias("n_with_exposure"),
        F.sum(REVENUE_EXPOSURE_COLUMN).alias("total_exposure"),
        F.sum(recomputed).alias("recomputed_total"),
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each subscriber by cutoff date."""
    recency_window = Window.partitionBy("msno").orderBy(desc("cutoff_date"))
    return (
        snapshots.withColumn("age", row_number().over(recency_window))
        .filter("age = 1")
        .drop("age")
    )


def current_risk(exposure: DataFrame) -> DataFrame:
    """Return each subscriber's latest snapshot if its exposure is non-null, with no fallback to older ones."""
    return (
        get_latest_snapshots(exposure)
        .filter(isnotnull(REVENUE_EXPOSURE_COLUMN))
        .select(
            *SNAPSHOT_KEY,
            "payment_plan_days",
            PROBABILITY_COLUMN,
            risk_tier(PROBABILITY_COLUMN).alias("risk_tier"),
            RENEWAL_VALUE_COLUMN,
            REVENUE_EXPOSURE_COLUMN,
            "top_contributing_features",
        )
    )


def review_queues(current_snapshots: DataFrame) -> DataFrame:
    """Build two review queues, one ranked by churn probability and one by revenue exposure."""
    return (
        _rank_by_risk_and_exposure(current_snapshots)
        .filter("queued")
        .selectExpr(
            "ranking",
            "rank AS queue_rank",
            *SNAPSHOT_KEY,
            PROBABILITY_COLUMN,
            RENEWAL_VALUE_COLUMN,
            REVENUE_EXPOSURE_COLUMN,
            "top_contributing_features",
        )
    )


def compare_review_queues(current_snapshots: DataFrame) -> DataFrame:
    """Compute the overlap between the queues and the mean renewal value of subscribers unique to each."""

    def mean_value_if(condition: str) -> Column:
        return expr(f"avg(IF({condition}, double({RENEWAL_VALUE_COLUMN}), NULL))")

    subscribers = (
        _rank_by_risk_and_exposure(
            current_snapshots.select(
                *SNAPSHOT_KEY,
                PROBABILITY_COLUMN,
                RENEWAL_VALUE_COLUMN,
                REVENUE_EXPOSURE_COLUMN,
            )
        )
        .groupBy("msno", RENEWAL_VALUE_COLUMN, REVENUE_EXPOSURE_COLUMN)
        .agg(
            expr("bool_or(queued AND ranking = 'probability') AS by_probability"),
            expr("bool_or(queued AND ranking = 'exposure') AS by_exposure"),
        )
    )
    capacity = review_capacity("count(*)")
    overlap = expr("count_if(by_probability AND by_exposure)")
    return subscribers.agg(
        count("*").alias("n_current"),
        F.sum(REVENUE_EXPOSURE_COLUMN).alias("total_exposure"),
        capacity.alias("k"),
        overlap.alias("n_overlap"),
        (overlap / capacity).alias("overlap_share"),
        mean_value_if("by_probability AND NOT by_exposure").alias(
            "mean_value_probability_only"
        ),
        mean_value_if("by_exposure AND NOT by_probability").alias(
            "mean_value_exposure_only"
        ),
        mean_value_if("true").alias("mean_value_all"),
    )


def backtest_review_queues(exposure: DataFrame) -> DataFrame:
    """Compare monthly exposure with the renewal value lost to churn, and report the share each queue captures."""

    def sum_amount_if(column: str, condition: str, alias: str) -> Column:
        return expr(
            f"CAST(sum(IF({condition}, {column}, 0)) AS DECIMAL(24,2)) AS {alias}"
        )

    labelled = exposure.filter(
        f"churn IS NOT NULL AND {REVENUE_EXPOSURE_COLUMN} IS NOT NULL"
    ).select(
        trunc("cutoff_date", "MM").alias("cutoff_month"),
        *SNAPSHOT_KEY,
        "churn",
        PROBABILITY_COLUMN,
        RENEWAL_VALUE_COLUMN,
        REVENUE_EXPOSURE_COLUMN,
    )
    return (
        _rank_by_risk_and_exposure(labelled, "cutoff_month")
        .groupBy("cutoff_month", "ranking")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(churn = 1) AS n_churn"),
            sum_amount_if(REVENUE_EXPOSURE_COLUMN, "true", "total_exposure"),
            sum_amount_if(RENEWAL_VALUE_COLUMN, "churn = 1", "lapsed_value"),
            expr("count_if(queued) AS k"),
            expr("count_if(queued AND churn = 1) AS n_churn_in_queue"),
            sum_amount_if(
                RENEWAL_VALUE_COLUMN, "queued AND churn = 1", "lapsed_value_in_queue"
            ),
        )
        .withColumn(
            "value_recall",
            expr("try_divide(double(lapsed_value_in_queue), double(lapsed_value))"),
        )
    )


def risk_histogram(current_snapshots: DataFrame) -> DataFrame:
    """Count subscribers and sum exposure by plan length and churn probability bucket of width 0.1."""
    return current_snapshots.groupBy(
        "payment_plan_days",
        least(probability_bucket(PROBABILITY_COLUMN), lit(9)).alias("risk_bin"),
    ).agg(count("*").alias("n"), F.sum(REVENUE_EXPOSURE_COLUMN).alias("total_exposure"))


def observed_vs_predicted(exposure: DataFrame) -> DataFrame:
    """Compare observed churn with mean predicted probability for each plan length and tenure band."""
    return (
        explode_plan_and_tenure_segments(exposure)
        .groupBy("segment_type", "segment")
        .agg(
            count("*").alias("n"),
            count("churn").alias("n_labeled"),
            avg("churn").alias("observed_churn_rate"),
            count(PROBABILITY_COLUMN).alias("n_scored"),
            avg(PROBABILITY_COLUMN).alias("mean_predicted"),
        )
    )


def approx_risk_quantiles(exposure: DataFrame) -> DataFrame:
    """Estimate risk percentiles by month and plan length in one pass, with a rank error far below 1%."""
    estimates = percentile_approx(PROBABILITY_COLUMN, list(RISK_QUANTILES.values()))
    return (
        exposure.filter(isnotnull(PROBABILITY_COLUMN))
        .groupBy(trunc("cutoff_date", "MM").alias("cutoff_month"), "payment_plan_days")
        .agg(
            count("*").alias("n"),
            *(estimates[i].alias(name) for i, name in enumerate(RISK_QUANTILES)),
        )
    )


def explode_labelled_drivers(
    scores: DataFrame, feature_labels: DataFrame, passthrough_cols: tuple[str, ...]
) -> DataFrame:
    """Explode each explanation into one row per driver, with its caption and the direction of its effect on risk."""
    return (
        parse_drivers(scores)
        .withColumn("feature", regexp_replace("input_name", r"(?s)\A.*?__", ""))
        .join(feature_labels, "feature", "left")
        .selectExpr(
            *passthrough_cols,
            "entry_no",
            "input_name",
            "feature",
            "coalesce(caption, replace(feature, '_', ' ')) AS caption",
            "contribution",
            "IF(contribution > 0, 'up', 'down') AS direction",
        )
    )


def _rank_by_risk_and_exposure(snapshots: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per snapshot and ranking, with its ``rank`` within the group and a ``queued`` flag."""
    candidates = snapshots.selectExpr(
        "*",
        f"stack(2, 'probability', {PROBABILITY_COLUMN}, 'exposure', double({REVENUE_EXPOSURE_COLUMN})) AS (ranking, urgency)",
    )
    ranked = with_rank(
        candidates, [*group_cols, "ranking"], [desc("urgency"), *SNAPSHOT_KEY]
    )
    return ranked.withColumn("queued", col("rank") <= review_capacity("group_size"))
