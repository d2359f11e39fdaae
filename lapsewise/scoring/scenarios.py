"""Validation and scoring of what-if scenarios, which describe subscribers with form fields, not model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from lapsewise.functions.bands import risk_tier
from lapsewise.ml.saved_model import SavedModel
from lapsewise.operators.exposure import PROBABILITY_COLUMN, unrounded_exposure
from lapsewise.operators.features import ACTIVITY_RATIO, ACTIVITY_WINDOWS
from lapsewise.scoring.scorer import SCORE_COLUMNS, compute_scores
from lapsewise.session import repartition_by_keys

# Conditions that identify contradictory values, in reporting order.
CONTRADICTION_RULES = {
    "days_30_below_7": "active_days_30d < active_days_7d",
    "days_90_below_30": "active_days_90d < active_days_30d",
    "hours_30_below_7": "hours_30d < hours_7d",
    "hours_90_below_30": "hours_90d < hours_30d",
    "active_but_absent": "active_days_7d > 0 AND days_since_last_activity > 7",
}

# The form does not collect these codes, so all scenarios use the same defaults.
DEFAULT_CATEGORY_CODES = {"city": 10, "registered_via": 3, "payment_method_id": 4}

DAYS_PER_MONTH = 30.44


def check_scenarios(scenarios: DataFrame) -> DataFrame:
    """List each scenario's contradictions."""
    rules_sql = ", ".join(
        f"IF({condition}, '{code}', NULL)"
        for code, condition in CONTRADICTION_RULES.items()
    )
    return scenarios.selectExpr(
        "scenario_id", f"array_compact(array({rules_sql})) AS problems"
    ).withColumn("is_plausible", size("problems") == 0)


def build_scenario_features(scenarios: DataFrame) -> DataFrame:
    """Derive model features from the form fields."""
    feature_exprs = {
        "gender": "nullif(gender, 'unknown')",
        "bd_is_valid": "bd > 0 AND bd < 100",
        "discount": "plan_list_price - actual_amount_paid",
        "tenure_since_registration_days": f"bigint(tenure_months * {DAYS_PER_MONTH})",
        "days_since_last_activity": "IF(missing_activity_flag, NULL, days_since_last_activity)",
        "share_plays_98_5plus_30d": "IF(hours_30d > 0, share_plays_98_5plus_30d, NULL)",
        "share_plays_below25_30d": "IF(hours_30d > 0, share_plays_below25_30d, NULL)",
        **{f"total_secs_{days}d": f"hours_{days}d * 3600" for days in ACTIVITY_WINDOWS},
        **{feature: str(code) for feature, code in DEFAULT_CATEGORY_CODES.items()},
    }
    return scenarios.withColumns(
        {name: F.expr(expr) for name, expr in feature_exprs.items()}
    ).withColumn("activity_ratio_7d_to_30d_avg", F.expr(ACTIVITY_RATIO))


def score_scenarios(scenarios: DataFrame, model: SavedModel) -> DataFrame:
    """Score all scenarios, including implausible ones, and add risk tier and revenue at risk."""
    features = build_scenario_features(repartition_by_keys(scenarios, "scenario_id"))
    scores = compute_scores(
        features, model, "scenario_id", "actual_amount_paid", "payment_plan_days"
    )
    return scores.select(
        "scenario_id",
        *SCORE_COLUMNS,
        risk_tier(PROBABILITY_COLUMN).alias("risk_tier"),
        unrounded_exposure().alias("revenue_at_risk"),
    )
