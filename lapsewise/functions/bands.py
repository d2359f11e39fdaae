"""Bands and tiers that reports group by."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, expr, isnotnull, lit, stack, when

# Inclusive upper bound of each tenure band, in days; longer tenures fall in the open-ended band.
FINE_TENURE_BANDS = {"0-30d": 30, "31-90d": 90, "91-180d": 180, "181-365d": 365}
COARSE_TENURE_BANDS = {"0-90d": 90, "91-365d": 365}
OPEN_TENURE_BAND = "365d+"

# Minimum churn probability for the High and Medium risk tiers.
HIGH_RISK_THRESHOLD = 0.70
MEDIUM_RISK_THRESHOLD = 0.30

# Percentage of subscribers that the retention team has capacity to review.
REVIEW_PERCENT = 5


def tenure_band_number(days_col: str, bands: Mapping[str, int]) -> Column:
    """Return the 1-based tenure band index. Negative tenures fall in the first band and nulls in the last."""
    cases = " ".join(
        f"WHEN {days_col} <= {max_days} THEN {index}"
        for index, max_days in enumerate(bands.values(), 1)
    )
    return expr(f"CASE {cases} ELSE {len(bands) + 1} END")


def tenure_band(days_col: str, bands: Mapping[str, int]) -> Column:
    """Return the label of the band selected by ``tenure_band_number``."""
    return element_at(
        lit([*bands, OPEN_TENURE_BAND]), tenure_band_number(days_col, bands)
    )


def risk_tier(probability_col: str) -> Column:
    """Classify a churn probability as High, Medium or Low."""
    value = col(probability_col)
    return (
        when(value >= HIGH_RISK_THRESHOLD, "High")
        .when(value >= MEDIUM_RISK_THRESHOLD, "Medium")
        .otherwise("Low")
    )


def probability_bucket(probability_col: str) -> Column:
    """Return the largest integer b such that b/10 <= probability; a probability of 1 maps to 10."""
    # Floating-point multiplication can round a value up to a bucket boundary, so check the estimate against it.
    estimate = f"int({probability_col} * 10)"
    return expr(f"{estimate} - int({probability_col} < {estimate} / 10)")


def review_capacity(population: str) -> Column:
    """Return the number of subscribers to review: ``REVIEW_PERCENT`` of ``population``, rounded down, at least 1."""
    return expr(f"greatest(1, {population} * {REVIEW_PERCENT} div 100)")


def explode_plan_and_tenure_segments(snapshots: DataFrame) -> DataFrame:
    """Unpivot each snapshot into a plan length row and a coarse tenure band row, dropping null segments."""
    tenure_col = "tenure_since_registration_days"
    segments = stack(
        lit(2),
        lit("plan_days"),
        col("payment_plan_days").cast("string"),
        lit("tenure_band"),
        when(isnotnull(tenure_col), tenure_band(tenure_col, COARSE_TENURE_BANDS)),
    )
    return snapshots.select("*", segments.alias("segment_type", "segment")).filter(
        "segment IS NOT NULL"
    )
