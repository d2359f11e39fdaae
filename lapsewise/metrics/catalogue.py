"""Allowlists of tools, metrics and segment columns, and validation of calls against them.

Call arguments are only compared with these names as data. They are never interpolated into SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

TOOLS = (
    "query_metrics",
    "compare_segments",
    "get_prediction_summary",
    "check_freshness",
)

# Metrics available only at monthly grain, mapped to their column in the monthly view.
MONTHLY_METRICS = {
    "active_subscribers": "n_active_subscribers",
    "new_subscriptions": "n_new_spells",
}

# Metrics computed as a mean over snapshots, mapped to the SQL expression to average.
ROW_METRICS = {
    "churn_rate": "churn",
    "renewal_rate": "1 - churn",
    "avg_predicted_risk": "calibrated_churn_probability",
    "avg_revenue_exposure": "revenue_exposure_30d",
}

SEGMENT_COLUMNS = ("payment_plan_days", "city", "gender", "registered_via")

# Error message returned to the caller for each non-ok status.
VALIDATION_MESSAGES = {
    "unknown_tool": f"the tool must be one of {', '.join(TOOLS)}",
    "bad_metric": (
        f"the metric must be one of {', '.join(ROW_METRICS)} or, for query_metrics, {', '.join(MONTHLY_METRICS)}"
    ),
    "half_segment": "a segment needs both a column and a value",
    "bad_segment_column": f"the segment column must be one of {', '.join(SEGMENT_COLUMNS)}",
    "segment_not_supported": "monthly metrics have no breakdown by segment",
    "bad_arguments": "an argument is missing, unknown or malformed; dates are written as YYYY-MM-DD",
    "empty_group": "one of the compared groups has no rows",
}


def with_validation_status(calls: DataFrame) -> DataFrame:
    """Add a ``status`` column with ``ok`` or the call's first validation error. No metric data is read."""
    is_monthly_metric = f"(metric IN {tuple(MONTHLY_METRICS)}) IS TRUE"
    is_row_metric = f"(metric IN {tuple(ROW_METRICS)}) IS TRUE"

    def build_segment_checks(prefix: str, condition: str) -> str:
        column = f"{prefix}segment_column"
        value = f"{prefix}segment_value"
        return f"""
            WHEN {condition} AND ({column} IS NULL) != ({value} IS NULL) THEN 'half_segment'
            WHEN {condition} AND {column} NOT IN {SEGMENT_COLUMNS} THEN 'bad_segment_column'"""

    status_sql = f"""CASE
        WHEN (tool IN {TOOLS}) IS NOT TRUE THEN 'unknown_tool'
        WHEN tool = 'check_freshness' THEN 'ok'
        WHEN tool = 'query_metrics' AND NOT ({is_monthly_metric} OR {is_row_metric}) THEN 'bad_metric'
        WHEN tool = 'compare_segments' AND NOT ({is_row_metric}) THEN 'bad_metric'
        {build_segment_checks("", "true")}
        {build_segment_checks("b_", "tool = 'compare_segments'")}
        WHEN tool = 'query_metrics' AND {is_monthly_metric} AND segment_column IS NOT NULL THEN 'segment_not_supported'
        ELSE 'ok'
    END"""
    return calls.withColumn("status", expr(status_sql))


def accepted(calls: DataFrame, tool: str) -> DataFrame:
    """Return the calls to ``tool`` that pass validation."""
    return with_validation_status(calls).filter(
        (col("tool") == tool) & (col("status") == "ok")
    )
