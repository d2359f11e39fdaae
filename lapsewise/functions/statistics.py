"""Confidence intervals, effect sizes, exact ratios and distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit, sqrt, try_divide, when

Z_95 = 1.96

# 2**14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval for a proportion; both are 0 when there are no trials."""
    n_successes = successes.cast("double")
    centre = n_successes + z * z / 2
    margin = z * sqrt(
        try_divide(n_successes * (trials - n_successes), trials) + z * z / 4
    )
    denominator = trials + z * z
    lower = when(
        successes > 0, greatest((centre - margin) / denominator, lit(0.0))
    ).otherwise(0.0)
    upper = when(
        trials > 0, least((centre + margin) / denominator, lit(1.0))
    ).otherwise(0.0)
    return lower, upper


def cohens_d(group_a: Column, group_b: Column) -> Column:
    """Return the difference in group means divided by the pooled standard deviation, or null if that is 0.

    Each group is a struct of ``n``, ``mean`` and ``variance``; the caller chooses sample or population variance.
    """
    sum_of_squares = (group_a["n"] - 1) * group_a["variance"] + (
        group_b["n"] - 1
    ) * group_b["variance"]
    degrees_of_freedom = greatest(group_a["n"] + group_b["n"] - 2, lit(1))
    return try_divide(
        group_a["mean"] - group_b["mean"], sqrt(sum_of_squares / degrees_of_freedom)
    )


def share(numerator: str, denominator: str) -> Column:
    """Divide two counts as decimals and round half up to four places; null if ``denominator`` is 0."""
    return expr(
        f"CAST(try_divide(CAST({numerator} AS DECIMAL(19,0)), {denominator}) AS DECIMAL(5,4))"
    )


def distinct_sketch(column: str) -> str:
    """Return the SQL aggregate for a mergeable HyperLogLog sketch of a column's distinct non-null values."""
    # Hash first to support every data type, as well as empty strings, which the sketch would otherwise skip.
    return (
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
    )
