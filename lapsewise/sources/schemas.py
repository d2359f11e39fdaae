"""Declared schemas of the input tables."""

from __future__ import annotations

SCHEMAS: dict[str, dict[str, str]] = {
    "members": {
        "msno": "string",
        "city": "int",
        "bd": "int",
        "gender": "string",
        "registered_via": "int",
        "registration_init_time": "date",
    },
    "payment_transactions": {
        "msno": "string",
        "payment_method_id": "int",
        "payment_plan_days": "int",
        "plan_list_price": "decimal(12,2)",
        "actual_amount_paid": "decimal(12,2)",
        "is_auto_renew": "int",
        "transaction_date": "date",
        "membership_expire_date": "date",
        "is_cancel": "int",
    },
    "user_logs": {
        "msno": "string",
        "log_date": "date",
        "num_25": "int",
        "num_50": "int",
        "num_75": "int",
        "num_985": "int",
        "num_100": "int",
        "num_unq": "int",
        "total_secs": "decimal(12,1)",
    },
    "billing_cycles": {"msno": "string", "cycle_start": "date", "cycle_expire": "date"},
    "model_predictions": {
        "msno": "string",
        "cutoff_date": "date",
        "calibrated_churn_probability": "double",
        "model_version": "string",
        "top_contributing_features": "string",
    },
    "transaction_files": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "csv_text": "string",
    },
    "predict_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "msno": "string",
        "cutoff_date": "date",
        "features": "string",
    },
    "risk_scenarios": {
        "scenario_id": "bigint",
        "payment_plan_days": "int",
        "plan_list_price": "decimal(12,2)",
        "actual_amount_paid": "decimal(12,2)",
        "is_auto_renew": "boolean",
        "tenure_months": "int",
        "bd": "int",
        "gender": "string",
        "prior_renewal_count": "int",
        "prior_cancellation_count": "int",
        "distinct_payment_methods_used": "int",
        "prior_plan_changes": "int",
        "active_days_7d": "int",
        "active_days_30d": "int",
        "active_days_90d": "int",
        "days_since_last_activity": "int",
        "missing_activity_flag": "boolean",
        "num_unq_30d": "int",
        "hours_7d": "double",
        "hours_30d": "double",
        "hours_90d": "double",
        "share_plays_98_5plus_30d": "double",
        "share_plays_below25_30d": "double",
    },
    "metric_calls": {
        "call_id": "bigint",
        "tool": "string",
        "metric": "string",
        "period_start": "date",
        "period_end": "date",
        "segment_column": "string",
        "segment_value": "string",
        "b_period_start": "date",
        "b_period_end": "date",
        "b_segment_column": "string",
        "b_segment_value": "string",
    },
    "saved_models": {
        "model_version": "string",
        "base_margin": "double",
        "calibration_slope": "double",
        "calibration_intercept": "double",
        "inputs": "array<struct<input_name:string, feature:string, category:string, fill_value:double>>",
        "nodes": (
            "array<struct<tree:int, node:int, input_name:string, threshold:double,"
            " yes_node:int, no_node:int, cover:int, leaf_value:double>>"
        ),
    },
    "feature_labels": {"feature": "string", "caption": "string"},
}

# Tables exported by the operational systems.
RAW_TABLES = ("members", "payment_transactions", "user_logs", "billing_cycles")

TRANSACTION_COLUMNS = tuple(SCHEMAS["payment_transactions"])
ACTIVITY_MEASURES = (
    "num_25",
    "num_50",
    "num_75",
    "num_985",
    "num_100",
    "num_unq",
    "total_secs",
)

# A snapshot is one account at one expiry date: the grain of labels, features and scores.
SNAPSHOT_KEY = ["msno", "cutoff_date"]


def get_schema_ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
