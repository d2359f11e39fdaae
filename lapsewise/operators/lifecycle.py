"""Membership spells, prediction snapshots and churn labels, all derived from the transaction fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, expr, lag, lead, when

from lapsewise.operators.timeline import by_account

# A subscriber who renews within this many days of an expiry has not churned.
GRACE_DAYS = 30

PLAN_COLUMNS = (
    "is_auto_renew",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "payment_method_id",
)


def observation_end_date(transactions: DataFrame) -> Column:
    """Return the end of the observation period (the latest transaction date) as a scalar subquery."""
    return transactions.agg(F.max("transaction_date")).scalar()


def membership_spells(fact: DataFrame) -> DataFrame:
    """Aggregate transactions to one row per spell (a period of continuous membership).

    A spell's end state comes from its last transaction. A cancellation can move the expiry earlier, so
    ``spell_expire`` is not always the maximum expiry and may even precede ``spell_start``.
    """
    return (
        _with_spell(fact)
        .groupBy("msno", "spell_id", "spell_start")
        .agg(
            expr("max_by(membership_expire_date, transaction_date) AS spell_expire"),
            expr("count(*) AS n_transactions"),
            expr("bool_or(is_cancel = 1) AS had_cancel_event"),
            expr("max_by(is_auto_renew, transaction_date) AS is_auto_renew_at_end"),
            expr(
                "max_by(payment_plan_days, transaction_date) AS payment_plan_days_at_end"
            ),
        )
    )


def snapshot_labels(
    fact: DataFrame, observation_end: Column | None = None
) -> DataFrame:
    """Build one labelled snapshot per account and expiry date that falls within a spell.

    Plan columns come from the latest transaction with that expiry. ``observation_end`` is the last observed
    date; pass it when ``fact`` contains only a subset of accounts.
    """
    # An expiry may fall in a different spell from its transaction. To avoid a range join, stack spell starts
    # and expiries into one timeline per account and forward-fill the most recently started spell.
    timeline = _with_spell(fact).selectExpr(
        "*",
        """stack(2,
            IF(ends_spell, spell_start, NULL), false,
            membership_expire_date, true
        ) AS (day, is_expiry)""",
    )
    timeline_window = Window.partitionBy("msno").orderBy(
        "day", "is_expiry", "transaction_date"
    )
    latest_spell = expr(
        "last(IF(is_expiry, NULL, struct(spell_id, spell_start, membership_expire_date AS spell_expire)), true)"
    )
    snapshots = (
        timeline.filter("day IS NOT NULL")
        .withColumns(
            {
                "spell": latest_spell.over(
                    timeline_window.rowsBetween(
                        Window.unboundedPreceding, Window.currentRow
                    )
                ),
                "next_day": lead("day").over(timeline_window),
            }
        )
        .filter(
            "is_expiry AND next_day IS DISTINCT FROM day AND day <= spell.spell_expire"
        )
        .selectExpr(
            "msno",
            "day AS cutoff_date",
            "transaction_date",
            "spell.*",
            *PLAN_COLUMNS,
            "is_cancel",
        )
    )
    return with_labels(
        snapshots,
        observation_end_date(fact) if observation_end is None else observation_end,
    )


def with_labels(snapshots: DataFrame, observation_end: Column) -> DataFrame:
    """Label snapshots as of ``observation_end``. A spell's last expiry is censored until its grace period ends."""
    renewed = expr("cutoff_date < spell_expire")
    censored = ~renewed & (date_add("cutoff_date", GRACE_DAYS) > observation_end)
    return snapshots.withColumns(
        {"renewed_in_spell": renewed, "label_censored": censored}
    ).withColumn(
        "churn",
        expr("CASE WHEN renewed_in_spell THEN 0 WHEN NOT label_censored THEN 1 END"),
    )


def _with_spell(fact: DataFrame) -> DataFrame:
    """Add ``spell_id``, ``spell_start`` and an ``ends_spell`` flag to each transaction."""
    account_window = Window.partitionBy("msno").orderBy("transaction_date")
    cumulative_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    adjacent_dates = {
        "previous_expiry": lag("membership_expire_date").over(account_window),
        "next_date": lead("transaction_date").over(account_window),
    }
    starts_spell = _is_lapsed("previous_expiry", "transaction_date")
    with_adjacent_dates = by_account(fact).withColumns(adjacent_dates)
    return with_adjacent_dates.withColumns(
        {
            "spell_id": count_if(starts_spell).over(cumulative_window),
            "spell_start": F.max(when(starts_spell, col("transaction_date"))).over(
                cumulative_window
            ),
            "ends_spell": _is_lapsed("membership_expire_date", "next_date"),
        }
    )


def _is_lapsed(expiry_col: str, next_payment_col: str) -> Column:
    """Return true if the gap from expiry to the next payment exceeds the grace period or either date is null."""
    return expr(
        f"coalesce(datediff({next_payment_col}, {expiry_col}) > {GRACE_DAYS}, true)"
    )
