"""Point-in-time features, computed only from transactions and logs dated strictly before the cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number

from lapsewise.operators.accounts import (
    AccountFilter,
    sum_by_account_day_partitioned,
    sum_by_account_day,
)
from lapsewise.operators.timeline import (
    TrailingAggregate,
    by_account,
    with_prior_aggregates,
    with_trailing_aggregates,
)
from lapsewise.sources.schemas import ACTIVITY_MEASURES

ACTIVITY_WINDOWS = (7, 30, 90)

# Log columns summed for each play category. A row with a null in any of them adds nothing to that category.
PLAY_KINDS = {
    "plays_98_5plus": ("num_985", "num_100"),
    "plays_below25": ("num_25",),
    "total_plays": ("num_25", "num_50", "num_75", "num_985", "num_100"),
}

# Integer tenths of a second are as exact as decimals, and much cheaper to sum, shuffle and sort.
DAILY_TERMS = {
    "n_rows": "1",
    "tenths": "bigint(total_secs * 10)",
    **{measure: measure for measure in ACTIVITY_MEASURES if measure != "total_secs"},
    **{kind: f"0L + {' + '.join(columns)}" for kind, columns in PLAY_KINDS.items()},
}

MEMBER_SNAPSHOT_COLUMNS = (
    "msno",
    "cutoff_date",
    "spell_id",
    "spell_start",
    "churn",
    "label_censored",
    "city",
    "bd",
    "bd_is_valid",
    "gender",
    "registered_via",
    "tenure_since_registration_days",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "discount",
    "is_auto_renew",
    "payment_method_id",
)
# Maps each history feature to the daily increment column that it sums.
HISTORY_COLUMNS = {
    "prior_renewal_count": "renewals",
    "prior_cancellation_count": "cancellations",
    "distinct_payment_methods_used": "new_methods",
    "prior_plan_changes": "plan_changes",
}
ACTIVITY_COLUMNS = (
    *(f"total_secs_{days}d" for days in ACTIVITY_WINDOWS),
    "num_unq_30d",
    *(f"active_days_{days}d" for days in ACTIVITY_WINDOWS),
    "last_activity_date",
    *(f"{kind}_30d" for kind in PLAY_KINDS),
    "missing_activity_flag",
    "days_since_last_activity",
    "activity_ratio_7d_to_30d_avg",
    "share_plays_98_5plus_30d",
    "share_plays_below25_30d",
)

# Ratio of 7-day to 30-day average daily listening time; below 1 indicates declining engagement.
ACTIVITY_RATIO = "IF(total_secs_30d > 0, (double(total_secs_7d) / 7) / (double(total_secs_30d) / 30), NULL)"


def feature_table(
    snapshots: DataFrame,
    fact: DataFrame,
    daily_activity: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build all features for the snapshots of known members, including censored snapshots."""
    enriched = with_activity(
        with_history(snapshots, compute_history_increments(fact)), daily_activity
    )
    return _with_member_attributes(enriched, customers).selectExpr(
        *MEMBER_SNAPSHOT_COLUMNS, *HISTORY_COLUMNS, *ACTIVITY_COLUMNS
    )


def member_snapshots(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the feature table rows without the payment history and activity columns."""
    return _with_member_attributes(snapshots, customers).selectExpr(
        *MEMBER_SNAPSHOT_COLUMNS
    )


def build_raw_history_features(
    snapshots: DataFrame, transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the legacy feature variant, which counts raw transactions and sets invalid ages to null."""
    history = with_history(
        snapshots.select("msno", "cutoff_date"),
        compute_raw_history_increments(transactions),
    )
    return history.join(customers, "msno").selectExpr(
        "msno", "cutoff_date", "IF(bd_is_valid, bd, NULL) AS bd", *HISTORY_COLUMNS
    )


def with_history(snapshots: DataFrame, increments: DataFrame) -> DataFrame:
    """Add the four payment history counts by summing the daily ``increments`` before each cutoff."""
    aggregates = {
        name: f"sum(coalesce({column}, 0))" for name, column in HISTORY_COLUMNS.items()
    }
    return with_prior_aggregates(snapshots, increments, aggregates)


def compute_history_increments(fact: DataFrame) -> DataFrame:
    """Compute the increments to the account's history counts for each transaction fact row."""
    account_window = Window.partitionBy("msno").orderBy("transaction_date")
    method_window = Window.partitionBy("msno", "payment_method_id").orderBy(
        "transaction_date"
    )
    enriched = by_account(fact).withColumns(
        {
            "previous_plan": lag("payment_plan_days").over(account_window),
            "use_no": row_number().over(method_window),
        }
    )
    return enriched.selectExpr(
        "msno",
        "transaction_date AS day",
        "int(is_cancel = 0) AS renewals",
        "int(is_cancel = 1) AS cancellations",
        "int(use_no = 1 AND payment_method_id IS NOT NULL) AS new_methods",
        "int(payment_plan_days != previous_plan) AS plan_changes",
    )


def compute_raw_history_increments(transactions: DataFrame) -> DataFrame:
    """Compute daily increments to the history counts from raw transactions, including duplicates.

    Rows within a day are treated as ordered by ascending plan length. A day with n distinct plans therefore
    has n - 1 plan changes, plus one if its shortest plan differs from the previous transaction day's longest.
    """
    account_window = Window.partitionBy("msno").orderBy("day")
    daily_counts = (
        transactions.groupBy("msno", col("transaction_date").alias("day"))
        .agg(
            F.expr("count_if(is_cancel = 0) AS renewals"),
            F.expr("count_if(is_cancel = 1) AS cancellations"),
            F.expr("count(DISTINCT payment_plan_days) AS n_plans"),
            F.expr("min(payment_plan_days) AS shortest_plan"),
            F.expr("max(payment_plan_days) AS longest_plan"),
        )
        .transform(by_account)
        .withColumn("previous_plan", lag("longest_plan").over(account_window))
        .withColumn(
            "plan_changes",
            F.expr("n_plans - 1 + IF(shortest_plan != previous_plan, 1, 0)"),
        )
    )
    new_method_counts = (
        transactions.filter("payment_method_id IS NOT NULL")
        .groupBy("msno", "payment_method_id")
        .agg(F.min("transaction_date").alias("day"))
        .groupBy("msno", "day")
        .agg(count("*").alias("new_methods"))
        .transform(by_account)
    )
    return daily_counts.unionByName(new_method_counts, allowMissingColumns=True)


def activity_days(
    logs: DataFrame, account_filter: AccountFilter | None = None
) -> DataFrame:
    """Aggregate logs by account and ``day`` for features and sequences, with an optional ``account_filter``."""
    return sum_by_account_day(logs, DAILY_TERMS, account_filter).withColumnRenamed(
        "log_date", "day"
    )


def partitioned_activity_days(logs: DataFrame) -> DataFrame:
    """Return the same rows as ``activity_days``, partitioned by account."""
    return sum_by_account_day_partitioned(logs, DAILY_TERMS).withColumnRenamed(
        "log_date", "day"
    )


def with_activity(snapshots: DataFrame, daily_activity: DataFrame) -> DataFrame:
    """Add listening totals, recency and play shares from the output of ``activity_days``.

    Missing logs differ from zero activity: without logs, seconds and counts are 0 but plays and ratios are null.
    """
    aggregates = {
        "last_activity_date": TrailingAggregate("max(IF(n_rows > 0, day, NULL))"),
        "num_unq_30d": TrailingAggregate("sum(num_unq)", 30),
    }
    cast_exprs = {}
    for days in ACTIVITY_WINDOWS:
        aggregates[f"active_days_{days}d"] = TrailingAggregate("sum(n_rows)", days)
        aggregates[f"tenths_{days}d"] = TrailingAggregate("sum(tenths)", days)
        cast_exprs[f"total_secs_{days}d"] = F.expr(
            f"CAST(tenths_{days}d * 0.1 AS DECIMAL(22,1))"
        )
    for kind in PLAY_KINDS:
        aggregates[f"{kind}_30d"] = TrailingAggregate(f"sum({kind})", 30)
        aggregates[f"{kind}_days"] = TrailingAggregate(f"count({kind})", 30)
        cast_exprs[f"{kind}_30d"] = F.expr(
            f"IF({kind}_days > 0, double({kind}_30d), NULL)"
        )

    derived_exprs = {
        "missing_activity_flag": "last_activity_date IS NULL",
        "days_since_last_activity": "datediff(cutoff_date, last_activity_date)",
        "activity_ratio_7d_to_30d_avg": ACTIVITY_RATIO,
        "share_plays_98_5plus_30d": "IF(total_plays_30d > 0, plays_98_5plus_30d / total_plays_30d, NULL)",
        "share_plays_below25_30d": "IF(total_plays_30d > 0, plays_below25_30d / total_plays_30d, NULL)",
    }
    return (
        with_trailing_aggregates(snapshots, daily_activity, aggregates)
        .withColumns(cast_exprs)
        .withColumns({name: F.expr(expr) for name, expr in derived_exprs.items()})
        .selectExpr(*snapshots.columns, *ACTIVITY_COLUMNS)
    )


def _with_member_attributes(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    return snapshots.join(customers, "msno").selectExpr(
        "*",
        "datediff(cutoff_date, registration_init_time) AS tenure_since_registration_days",
        "plan_list_price - actual_amount_paid AS discount",
    )
