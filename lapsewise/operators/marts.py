"""Subscription marts: monthly metrics, signup cohorts and retention by plan and tenure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, explode, expr, lit, trunc

from lapsewise.functions.bands import FINE_TENURE_BANDS, tenure_band, tenure_band_number
from lapsewise.functions.statistics import distinct_sketch, share
from lapsewise.operators.summaries import union_all
from lapsewise.session import materialize

HEATMAP_MONTHS = 18


def monthly_metrics(spells: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute active subscribers, new spells, churn and renewal for every month, without gaps.

    An account's spells are more than 30 days apart and never overlap the same month, so the spell count
    equals the distinct subscriber count. Spells are pre-aggregated by their first and last month.
    """
    span_counts = _month_spans(spells).groupBy("first_month", "last_month").count()
    spell_metrics = span_counts.selectExpr(
        "*",
        f"explode({_month_sequence_sql('first_month', 'greatest(first_month, last_month)')}) AS month",
    ).selectExpr(
        "month",
        "IF(month <= last_month, count, 0) AS active",
        "IF(month = first_month, count, 0) AS new",
    )
    snapshot_metrics = snapshots.selectExpr(
        "trunc(cutoff_date, 'MM') AS month", "1 AS snapshot", "churn"
    )
    totals = materialize(
        union_all([spell_metrics, snapshot_metrics])
        .groupBy("month")
        .agg(
            expr("sum(active) AS active"),
            expr("sum(new) AS new"),
            expr("sum(snapshot) AS n_snapshots"),
            expr("sum(snapshot * int(churn IS NOT NULL)) AS n_labeled"),
            expr("sum(churn) AS n_churn"),
        )
    )
    month_spine = totals.selectExpr(
        "min(IF(new > 0, month, NULL)) AS earliest",
        "max(IF(n_snapshots > 0, month, NULL)) AS latest",
    ).selectExpr(f"explode({_month_sequence_sql('earliest', 'latest')}) AS month")
    return month_spine.join(totals, "month", "left").selectExpr(
        "month",
        "coalesce(active, 0) AS n_active_subscribers",
        "n_snapshots",
        "n_labeled",
        "n_churn",
        "try_divide(n_churn, n_labeled) AS churn_rate",
        "n_labeled - coalesce(n_churn, 0) AS n_renewed",
        "coalesce(new, 0) AS n_new_spells",
        "try_divide(n_labeled - n_churn, n_labeled) AS renewal_rate",
    )


def reconcile_active_subscribers(
    monthly_mart: DataFrame, spells: DataFrame
) -> DataFrame:
    """Reconcile monthly active subscribers with a distinct account count, and count those active at month end."""
    direct_counts = (
        _explode_active_months(spells)
        .groupBy("month", "msno")
        .agg(expr("bool_or(spell_expire >= last_day(month)) AS at_month_end"))
        .groupBy("month")
        .agg(
            expr("count(*) AS accounts"), expr("count_if(at_month_end) AS at_month_end")
        )
    )
    return monthly_mart.join(direct_counts, "month", "left").selectExpr(
        "month",
        "n_active_subscribers AS n_mart",
        "coalesce(accounts, 0) AS n_direct",
        "n_active_subscribers = coalesce(accounts, 0) AS reconciled",
        "coalesce(at_month_end, 0) AS n_month_end",
    )


def approx_active_subscribers(monthly_mart: DataFrame, spells: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per month, quarter and year by merging monthly HyperLogLog sketches."""
    sketches = (
        _explode_active_months(spells)
        .groupBy("month")
        .agg(expr(f"{distinct_sketch('msno')} AS sketch"))
    )
    return (
        monthly_mart.join(sketches, "month", "left")
        .withColumn("grain", explode(lit(["month", "quarter", "year"])))
        .groupBy("grain", expr("trunc(month, grain) AS period_start"))
        .agg(
            expr("int(count(*)) AS n_months"),
            expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS approx_subscribers"
            ),
        )
    )


def cohort_retention(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute churn by signup month. Censored snapshots count in ``n_snapshots`` but not in the rate."""
    return (
        snapshots.join(customers, "msno")
        .groupBy(trunc("registration_init_time", "MM").alias("cohort_month"))
        .agg(
            expr("count(*) AS n_snapshots"),
            expr("sum(churn) AS n_churn"),
            expr("avg(churn) AS churn_rate"),
        )
    )


def cohort_heatmap(
    spells: DataFrame, customers: DataFrame, observation_end: Column
) -> DataFrame:
    """Compute the active share of each signup cohort by months since signup, up to ``observation_end``."""
    cohorts = customers.filter("registration_init_time IS NOT NULL").selectExpr(
        "msno", "trunc(registration_init_time, 'MM') AS cohort_month"
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(expr("count(*) AS members"))
    # An account's spells never overlap the same month, so counting spells counts each member once.
    span_counts = (
        _month_spans(spells)
        .join(cohorts, "msno")
        .groupBy("cohort_month", "first_month", "last_month")
        .agg(expr("count(*) AS spells"))
    )
    return (
        union_all([cohort_sizes, span_counts])
        .selectExpr(
            "*", f"explode(sequence(0, {HEATMAP_MONTHS - 1})) AS months_since_signup"
        )
        .withColumn("month", add_months("cohort_month", "months_since_signup"))
        .filter(col("month") <= observation_end)
        .groupBy("cohort_month", "months_since_signup")
        .agg(
            expr("sum(members) AS cohort_size"),
            expr(
                "sum(IF(month BETWEEN first_month AND last_month, spells, 0)) AS n_active"
            ),
        )
        .withColumn("pct_active", share("n_active", "cohort_size"))
    )


def retention_curve(features: DataFrame) -> DataFrame:
    """Compute churn and retention rates of labelled snapshots by plan length and tenure since registration."""
    tenure_col = "tenure_since_registration_days"
    return (
        features.filter("churn IS NOT NULL")
        .groupBy(
            "payment_plan_days",
            tenure_band(tenure_col, FINE_TENURE_BANDS).alias("tenure_band"),
            tenure_band_number(tenure_col, FINE_TENURE_BANDS).alias("tenure_band_sort"),
        )
        .agg(
            expr("count(*) AS n"),
            expr("avg(churn) AS churn_rate"),
            expr("1 - avg(churn) AS retention_rate"),
        )
    )


def _month_spans(spells: DataFrame) -> DataFrame:
    return spells.selectExpr(
        "msno",
        "spell_expire",
        "trunc(spell_start, 'MM') AS first_month",
        "trunc(spell_expire, 'MM') AS last_month",
    )


def _explode_active_months(spells: DataFrame) -> DataFrame:
    """Explode each spell into one row per ``month`` that it overlaps."""
    return _month_spans(spells).selectExpr(
        "*", f"explode({_month_sequence_sql('first_month', 'last_month')}) AS month"
    )


def _month_sequence_sql(start: str, end: str) -> str:
    return f"IF({start} <= {end}, sequence({start}, {end}, INTERVAL 1 MONTH), NULL)"
