"""Evaluates a table of metric calls as a batch, with one pass over the snapshots per call type.

Snapshots are exploded by segment and pre-aggregated to one row per segment and day.
Calls are then equi-joined to these aggregates on the segment, which avoids a cross join with the snapshots.
Exact percentiles also require grouping by probability; that larger table is joined on segment, month and a salt.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapsewise.functions.explanations import parse_drivers
from lapsewise.functions.statistics import cohens_d
from lapsewise.metrics.catalogue import (
    MONTHLY_METRICS,
    ROW_METRICS,
    SEGMENT_COLUMNS,
    accepted,
)
from lapsewise.operators.exposure import (
    REVENUE_EXPOSURE_COLUMN,
    PROBABILITY_COLUMN,
    RISK_QUANTILES,
)
from lapsewise.operators.ordering import exact_quantiles
from lapsewise.session import materialize

TOP_DRIVERS = 5
ALL_SEGMENT = "everyone"
PROBABILITY_SALT_BUCKETS = 64

# Partial aggregates of each metric per segment and day, which can be rolled up over any period.
DAILY_AGGREGATES = {
    "n_values": "count",
    "total": "sum",
    "variance": "var_pop",
    "lowest": "min",
    "highest": "max",
}


def monthly_metric_answers(calls: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return per-month values and the period total for each monthly metric call. An empty period totals 0."""
    # The mart has one row per calendar month, so it is small enough to attach to every call as a scalar subquery.
    series = monthly.agg(
        collect_list(struct("month", *MONTHLY_METRICS.values()))
    ).scalar()
    return (
        _filter_calls_by_metric(accepted(calls, "query_metrics"), MONTHLY_METRICS)
        .withColumn("series", series)
        .selectExpr(
            "call_id",
            "metric",
            "inline_outer(filter(series, m -> m.month BETWEEN period_start AND period_end))",
        )
        .select(
            "call_id",
            "metric",
            "month",
            _select_metric_column(MONTHLY_METRICS).alias("metric_value"),
        )
        .withColumn(
            "total",
            zeroifnull(F.sum("metric_value").over(Window.partitionBy("call_id"))),
        )
    )


def segment_metric_answers(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the mean of each call's metric over its period and segment, excluding censored snapshots."""
    groups = _select_call_groups(
        _filter_calls_by_metric(accepted(calls, "query_metrics"), ROW_METRICS)
    )
    return (
        _with_daily_aggregates(groups, snapshots.filter("NOT label_censored"))
        .groupBy("call_id", "metric")
        .agg(
            F.expr("coalesce(sum(n_rows), 0) AS n"),
            F.expr("try_divide(sum(total), sum(n_values)) AS metric_value"),
        )
    )


def comparison_answers(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare a metric between two groups, including Cohen's d based on their population variances."""
    comparisons = accepted(calls, "compare_segments")
    groups = _select_call_groups(comparisons).unionByName(
        _select_call_groups(comparisons, "b_")
    )
    group_window = Window.partitionBy("call_id", "is_second")
    # Total variance is the within-day plus the between-day variance. It is set to exactly 0 for a constant group.
    variance_sql = "sum(n_values * (variance + pow(try_divide(total, n_values) - mean, 2))) / sum(n_values)"
    moments_sql = f"""struct(
        coalesce(sum(n_values), 0) AS n,
        max(mean) AS mean,
        IF(min(lowest) < max(highest), {variance_sql}, 0) AS variance
    ) AS moments"""
    both_have_rows = F.expr("a.n > 0 AND b.n > 0")
    comparison_exprs = {
        "value_a": col("a.mean"),
        "value_b": col("b.mean"),
        "difference": F.expr("a.mean - b.mean"),
        "cohens_d": cohens_d(col("a"), col("b")),
    }
    return (
        _with_daily_aggregates(groups, snapshots)
        .withColumn(
            "mean",
            try_divide(
                F.sum("total").over(group_window), F.sum("n_values").over(group_window)
            ),
        )
        .groupBy("call_id", "is_second")
        .agg(F.expr(moments_sql))
        .groupBy("call_id")
        .agg(
            min_by("moments", "is_second").alias("a"),
            max_by("moments", "is_second").alias("b"),
        )
        .select(
            "call_id",
            when(both_have_rows, "ok").otherwise("empty_group").alias("status"),
            col("a.n").alias("n_a"),
            col("b.n").alias("n_b"),
            *(
                when(both_have_rows, expr).alias(name)
                for name, expr in comparison_exprs.items()
            ),
        )
    )


def prediction_summaries(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Summarise the risk distribution (with exact percentiles) and revenue exposure of each requested cohort."""
    groups = _select_call_groups(accepted(calls, "get_prediction_summary"))
    measures = {
        "n": count(PROBABILITY_COLUMN),
        "n_rows": count("*"),
        "n_exposed": count(REVENUE_EXPOSURE_COLUMN),
        "exposure": F.sum(REVENUE_EXPOSURE_COLUMN),
    }
    daily_stats = materialize(
        _explode_segments(snapshots)
        .groupBy("segment", "cutoff_date", col(PROBABILITY_COLUMN).alias("value"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .selectExpr(
            "*",
            "trunc(cutoff_date, 'MM') AS month",
            f"pmod(hash(value), {PROBABILITY_SALT_BUCKETS}) AS salt",
        )
    )
    salted_groups = (
        groups.withColumn("months", daily_stats.agg(collect_set("month")).scalar())
        .selectExpr(
            "*",
            "explode(filter(months, m -> m BETWEEN trunc(period_start, 'MM') AND period_end)) AS month",
        )
        .selectExpr(
            "* EXCEPT (months)",
            f"explode(sequence(0, {PROBABILITY_SALT_BUCKETS - 1})) AS salt",
        )
        .withColumnRenamed("asked_segment", "segment")
    )
    value_counts = (
        daily_stats.join(salted_groups, ["segment", "month", "salt"])
        .filter("cutoff_date BETWEEN period_start AND period_end")
        .groupBy("call_id", "value")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    summary_exprs = [
        F.expr("try_divide(sum(n * value), sum(n)) AS mean_risk"),
        *(
            F.sum(column).alias(column)
            for column in ("n_rows", "n_exposed", "exposure")
        ),
    ]
    return groups.join(
        exact_quantiles(value_counts, ["call_id"], RISK_QUANTILES, summary_exprs),
        "call_id",
        "left",
    ).selectExpr(
        "call_id",
        "coalesce(n_rows, 0) AS n",
        *RISK_QUANTILES,
        "mean_risk",
        "coalesce(n_exposed, 0) AS n_with_exposure",
        "CAST(exposure AS DECIMAL(24,2)) AS total_exposure",
        "try_divide(double(exposure), n_exposed) AS mean_exposure",
    )


def prediction_drivers(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the most frequent features in the prediction explanations of each requested cohort."""
    daily_stats = (
        _explode_segments(parse_drivers(snapshots))
        .groupBy("segment", "cutoff_date", "input_name")
        .agg(F.expr("count(*) AS n"), F.expr("sum(contribution) AS total"))
    )
    rank_window = Window.partitionBy("call_id").orderBy(desc("n"), "input_name")
    return (
        _join_groups(
            _select_call_groups(accepted(calls, "get_prediction_summary")),
            daily_stats,
            "inner",
        )
        .groupBy("call_id", "input_name")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(total) AS total"))
        .withColumn("driver_rank", row_number().over(rank_window))
        .filter(col("driver_rank") <= TOP_DRIVERS)
        .selectExpr(
            "call_id",
            "driver_rank",
            "input_name",
            "n AS n_appearances",
            "total / n AS mean_contribution",
        )
    )


def _filter_calls_by_metric(calls: DataFrame, metrics: Iterable[str]) -> DataFrame:
    return calls.filter(col("metric").isin(*metrics))


def _select_metric_column(metric_columns: Mapping[str, str]) -> Column:
    """Build a CASE expression that selects the column for each call's metric."""
    cases = " ".join(
        f"WHEN '{metric}' THEN {column}" for metric, column in metric_columns.items()
    )
    return F.expr(f"CASE metric {cases} END")


def _select_call_groups(calls: DataFrame, prefix: str = "") -> DataFrame:
    """Select the period and segment of each call's first group, or its second group if ``prefix`` is ``b_``."""
    return calls.selectExpr(
        "call_id",
        "metric",
        f"{bool(prefix)} AS is_second",
        f"{prefix}period_start AS period_start",
        f"{prefix}period_end AS period_end",
        f"coalesce({prefix}segment_column || '=' || {prefix}segment_value, '{ALL_SEGMENT}') AS asked_segment",
    )


def _explode_segments(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per ``segment``. Null values yield a null segment, which never matches."""
    segments_sql = ", ".join(
        f"'{column}=' || string({column})" for column in SEGMENT_COLUMNS
    )
    return snapshots.selectExpr(
        "*", f"explode(array('{ALL_SEGMENT}', {segments_sql})) AS segment"
    )


def _join_groups(groups: DataFrame, daily_stats: DataFrame, how: str) -> DataFrame:
    join_condition = F.expr(
        "asked_segment = segment AND cutoff_date >= period_start AND cutoff_date <= period_end"
    )
    return groups.join(daily_stats, join_condition, how)


def _with_daily_aggregates(groups: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left-join each group to the daily ``n_rows`` and ``DAILY_AGGREGATES`` for its metric, segment and period."""
    agg_exprs = [
        F.expr(f"{function}(double({measure})) AS {metric}_{stat}")
        for metric, measure in ROW_METRICS.items()
        for stat, function in DAILY_AGGREGATES.items()
    ]
    daily_stats = (
        _explode_segments(snapshots)
        .groupBy("segment", "cutoff_date")
        .agg(F.expr("count(*) AS n_rows"), *agg_exprs)
    )
    stat_exprs = {
        stat: _select_metric_column(
            {metric: f"{metric}_{stat}" for metric in ROW_METRICS}
        )
        for stat in DAILY_AGGREGATES
    }
    return _join_groups(groups, daily_stats, "left").withColumns(stat_exprs)
