"""Feature drift relative to the training data, measured by the population stability index (PSI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, lit, log

from lapsewise.ml.inputs import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    TimeSplit,
)
from lapsewise.operators.ordering import with_running_totals
from lapsewise.session import materialize

N_BINS = 10
# Lower bound on bin shares, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def feature_drift(features_df: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute each feature's PSI against the training data for every month after the training period.

    Numeric features are binned at the training deciles. Each flag or category value gets its own bin, as does null.
    """
    df = (
        split.assign(features_df)
        .filter((col("split") == "train") | (col("cutoff_date") > split.train_until))
        .withColumn(
            "cutoff_month", expr("IF(split = 'train', NULL, trunc(cutoff_date, 'MM'))")
        )
    )
    # One row per calendar month. A null month represents the training set.
    month_counts_df = (
        df.groupBy("cutoff_month").agg(count("*").alias("size")).toDF("month", "size")
    )
    bins_df = materialize(
        _binned_counts(df)
        .join(broadcast(month_counts_df), expr("cutoff_month <=> month"))
        .selectExpr(
            "cutoff_month", "feature", "struct(bin) AS bin", "n", "n / size AS share"
        )
    )
    train_bins_df = bins_df.filter("cutoff_month IS NULL").select(
        "feature", "bin", col("share").alias("train_share")
    )

    # Compute a baseline PSI as if all training bins were empty in the month, then correct it for each observed bin.
    empty_bin_psi = _psi_term(lit(0), col("train_share"))
    baseline_df = train_bins_df.groupBy("feature").agg(
        F.sum(empty_bin_psi).alias("baseline")
    )
    return (
        bins_df.filter("cutoff_month IS NOT NULL")
        .join(train_bins_df, ["feature", "bin"], "left")
        .groupBy("cutoff_month", "feature")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(IF(bin.bin IS NULL, n, 0)) AS n_null"),
            F.sum(_psi_term(col("share"), col("train_share")) - empty_bin_psi).alias(
                "correction"
            ),
        )
        .join(broadcast(baseline_df), "feature")
        .selectExpr(
            "cutoff_month",
            "feature",
            "n",
            "n_null",
            "greatest(baseline + correction, 0) AS psi",
        )
    )


def _psi_term(share: Column, train_share: Column) -> Column:
    share, train_share = (
        greatest(value, lit(MIN_BIN_SHARE)) for value in (share, train_share)
    )
    return (share - train_share) * log(share / train_share)


def _binned_counts(df: DataFrame) -> DataFrame:
    exprs = [
        f"'{name}', round(double({name}), 6), string(NULL)" for name in NUMERIC_FEATURES
    ]
    exprs += [
        f"'{name}', double(NULL), string({name})"
        for name in (*FLAG_FEATURES, *CATEGORY_FEATURES)
    ]
    long_df = df.selectExpr(
        "cutoff_month",
        f"stack({len(exprs)}, {', '.join(exprs)}) AS (feature, number, label)",
    )

    train_df = (
        long_df.filter("cutoff_month IS NULL AND number IS NOT NULL")
        .groupBy("feature", "number")
        .count()
    )
    deciles = (
        f"min(IF({N_BINS} * count_so_far >= {i} * count_total, number, NULL))"
        for i in range(1, N_BINS)
    )
    edges_df = (
        with_running_totals(train_df, ["feature"], ["number"], ["count"])
        .groupBy("feature")
        .agg(expr(f"array({', '.join(deciles)}) AS edges"))
    )
    bin_name = expr(
        "IF(number IS NULL, label, string(coalesce(array_size(filter(edges, e -> e < number)), 0)))"
    )
    return (
        long_df.join(broadcast(edges_df), "feature", "left")
        .groupBy("cutoff_month", "feature", bin_name.alias("bin"))
        .agg(count("*").alias("n"))
    )
