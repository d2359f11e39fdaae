"""Clean raw records and deduplicate or aggregate them to one row per account and day.

Reducing to a daily grain protects the rest of the pipeline from data skew. The shuffle key includes both
date and account, which spreads a hot account's rows across partitions, and the output has at most one row
per account per day. All windows partitioned by account run after this step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from lapsewise.sources.schemas import ACTIVITY_MEASURES, TRANSACTION_COLUMNS

VALID_AGE_RANGE = (10, 90)

# Precedence for deduplicating same-day transactions: columns are compared in order, and nulls always rank last.
DEDUP_ORDER = {
    "membership_expire_date": "highest",
    "is_cancel": "lowest",
    "payment_method_id": "lowest",
    "actual_amount_paid": "highest",
    "payment_plan_days": "lowest",
    "is_auto_renew": "highest",
    "plan_list_price": "highest",
}


def is_valid_age() -> Column:
    """Return whether the reported age ``bd`` is within ``VALID_AGE_RANGE``, or null if it is missing."""
    return col("bd").between(*VALID_AGE_RANGE)


def customer_dimension(members: DataFrame) -> DataFrame:
    """Build the customer dimension, flagging invalid ages without changing them and setting empty genders to null."""
    return members.select(
        "msno",
        "city",
        "bd",
        is_valid_age().alias("bd_is_valid"),
        expr("nullif(gender, '') AS gender"),
        "registered_via",
        "registration_init_time",
    )


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping rows that differ in any transaction column."""
    return transactions.select(*TRANSACTION_COLUMNS).distinct()


def transaction_fact(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions to one per account and day, following ``DEDUP_ORDER``.

    Rows are selected with a max aggregate, so applying this to a fact table plus new rows equals a full rebuild.
    """
    # Bitwise NOT reverses integer ordering, cannot overflow and is its own inverse.
    sort_ops = {
        column: "~" if preference == "lowest" else ""
        for column, preference in DEDUP_ORDER.items()
    }
    sort_key_sql = ", ".join(
        f"{op}{column} AS {column}" for column, op in sort_ops.items()
    )
    return (
        transactions.groupBy("msno", "transaction_date")
        .agg(expr(f"max(struct({sort_key_sql})) AS best"))
        .selectExpr(
            *(
                f"{sort_ops[c]}best.{c} AS {c}" if c in sort_ops else c
                for c in TRANSACTION_COLUMNS
            )
        )
    )


def daily_activity(logs: DataFrame) -> DataFrame:
    """Aggregate listening logs by account and day; ``n_rows`` is the number of source rows."""
    return aggregate_daily_activity(to_partial_daily_activity(logs))


def to_partial_daily_activity(logs: DataFrame) -> DataFrame:
    """Convert each log row to a partial aggregate with the daily activity schema."""
    dtypes = dict.fromkeys(ACTIVITY_MEASURES, "BIGINT") | {
        "total_secs": "DECIMAL(22,1)"
    }
    cast_exprs = (
        f"CAST({measure} AS {dtype}) AS {measure}" for measure, dtype in dtypes.items()
    )
    return logs.selectExpr("msno", "log_date", "1L AS n_rows", *cast_exprs)


def aggregate_daily_activity(
    partial_totals: DataFrame, by_month: bool = False
) -> DataFrame:
    """Sum partial daily totals, such as stored totals and those from a new batch.

    With ``by_month``, the same shuffle range-partitions the output by month into balanced partitions for writing.
    """
    group_cols = ["msno", "log_date"]
    if by_month:
        group_cols = ["month", *group_cols]
        partial_totals = partial_totals.withColumn(
            "month", trunc("log_date", "MM")
        ).repartitionByRange(*group_cols)
    return (
        partial_totals.groupBy(*group_cols)
        .agg(
            *(F.sum(column).alias(column) for column in ("n_rows", *ACTIVITY_MEASURES))
        )
        .withColumn("total_secs", col("total_secs").cast("decimal(22,1)"))
        .drop("month")
    )
