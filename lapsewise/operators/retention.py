"""Analysis of observed churn over time and by plan, tenure, cohort and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    date_add,
    date_format,
    desc,
    explode,
    expr,
    inline,
    lit,
    size,
    trunc,
    when,
    zeroifnull,
)

from lapsewise.functions.bands import FINE_TENURE_BANDS, tenure_band
from lapsewise.functions.statistics import cohens_d, wilson_interval
from lapsewise.operators.lifecycle import GRACE_DAYS, observation_end_date
from lapsewise.session import materialize

# Months with fewer expiries are too noisy for measuring drift.
MIN_MONTHLY_EXPIRIES = 100
DRIFT_MONTHS = 12


def naive_churn_by_month(transactions: DataFrame) -> DataFrame:
    """Estimate monthly churn from raw rows, treating any transaction 1 to 30 days after an expiry as a renewal.

    Expiries whose 30-day grace period is not fully observed are excluded.
    """
    daily_events = (
        transactions.selectExpr(
            "msno",
            "stack(2, membership_expire_date, true, transaction_date, false) AS (day, is_expiry)",
        )
        .filter("day IS NOT NULL")
        .groupBy("msno", "day")
        .agg(
            expr("count_if(is_expiry) AS expiries"),
            expr("max(IF(is_expiry, NULL, day)) AS paid_on"),
        )
    )
    lookahead_window = (
        Window.partitionBy("msno")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_events.withColumn("next_payment", F.min("paid_on").over(lookahead_window))
        .filter(
            expr("expiries > 0")
            & (date_add("day", GRACE_DAYS) <= observation_end_date(transactions))
        )
        .groupBy(trunc("day", "MM").alias("expire_month"))
        .agg(
            expr("sum(expiries) AS n"),
            expr(
                f"sum(IF(datediff(next_payment, day) <= {GRACE_DAYS}, 0, expiries)) AS n_not_renewed"
            ),
        )
        .withColumn("naive_churn_rate", expr("n_not_renewed / n"))
    )


def filter_months_by_min_expiries(monthly_churn: DataFrame) -> DataFrame:
    """Filter ``naive_churn_by_month`` output to months with at least ``MIN_MONTHLY_EXPIRIES`` expiries."""
    return monthly_churn.filter(col("n") >= MIN_MONTHLY_EXPIRIES)


def churn_drift(monthly_churn: DataFrame) -> DataFrame:
    """Compare the unweighted mean churn rates of the first and last twelve months."""

    def mean_rate_sql(alias: str, ascending: bool) -> str:
        rates = f"slice(sort_array(series, {ascending}).naive_churn_rate, 1, {DRIFT_MONTHS})"
        return f"try_divide(aggregate({rates}, 0D, (a, b) -> a + b), least(n_months, {DRIFT_MONTHS})) AS {alias}"

    return monthly_churn.selectExpr(
        "count(*) AS n_months",
        "min(expire_month) AS first_month",
        "max(expire_month) AS last_month",
        "collect_list(struct(expire_month, naive_churn_rate)) AS series",
    ).selectExpr(
        "* EXCEPT (series)",
        mean_rate_sql("first_12_avg", True),
        mean_rate_sql("last_12_avg", False),
    )


def retention_study(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute churn rates with Wilson intervals by plan length, tenure in the spell and signup month."""
    members = customers.selectExpr(
        "msno", "registration_init_time", "true AS is_member"
    )
    segments = create_map(
        lit("plan"),
        col("payment_plan_days").cast("string"),
        lit("tenure"),
        tenure_band("datediff(cutoff_date, spell_start)", FINE_TENURE_BANDS),
        lit("cohort"),
        date_format("registration_init_time", "yyyy-MM"),
    )
    ci_low, ci_high = wilson_interval(col("n_churn"), col("n"))
    return (
        snapshots.filter("churn IS NOT NULL")
        .join(members, "msno", "left")
        .select("churn", "is_member", explode(segments).alias("breakdown", "segment"))
        .filter("breakdown != 'cohort' OR is_member")
        .groupBy("breakdown", "segment")
        .agg(
            expr("count(*) AS n"),
            expr("sum(churn) AS n_churn"),
            expr("avg(churn) AS churn_rate"),
        )
        .withColumns({"ci_low": ci_low, "ci_high": ci_high})
    )


def plan_churn_stability(snapshots: DataFrame) -> DataFrame:
    """Compute churn by plan length separately for the two halves of the labelled period."""
    daily_counts = materialize(
        snapshots.filter("churn IS NOT NULL")
        .groupBy("cutoff_date", "payment_plan_days")
        .agg(expr("count(*) AS n"), expr("sum(churn) AS n_churn"))
    )
    midpoint = daily_counts.selectExpr(
        "date_add(min(cutoff_date), int(datediff(max(cutoff_date), min(cutoff_date)) div 2))"
    ).scalar()
    return (
        daily_counts.withColumn("midpoint", midpoint)
        .groupBy(
            expr("IF(cutoff_date < midpoint, 'first', 'second') AS half"),
            "payment_plan_days",
            "midpoint",
        )
        .agg(expr("sum(n) AS n"), expr("sum(n_churn) AS n_churn"))
        .withColumn("churn_rate", expr("n_churn / n"))
    )


def compare_engagement_by_churn(snapshots_with_activity: DataFrame) -> DataFrame:
    """Compare trailing 30-day activity of renewers and churners; a positive Cohen's d means churners listen less."""
    group_stats = (
        snapshots_with_activity.filter("churn IS NOT NULL")
        .groupBy("churn")
        .agg(
            expr("count(*) AS n"),
            expr("double(sum(total_secs_30d)) / count(*) AS mean_secs"),
            expr("stddev_samp(total_secs_30d) AS sd_secs"),
            expr("avg(active_days_30d) AS mean_active_days"),
        )
    )
    moments = "struct(n, mean_secs AS mean, coalesce(sd_secs * sd_secs, 0) AS variance)"
    pivoted_stats = group_stats.selectExpr(
        "collect_list(struct(*)) AS outcomes",
        f"max(IF(churn = 0, {moments}, NULL)) AS renewers",
        f"max(IF(churn = 1, {moments}, NULL)) AS churners",
    )
    effect_size = when(
        size("outcomes") == 2, zeroifnull(cohens_d(col("renewers"), col("churners")))
    )
    return pivoted_stats.select(inline("outcomes"), effect_size.alias("cohens_d"))
