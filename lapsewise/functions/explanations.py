"""Serialize and parse score explanations such as ``num__discount:+0.123, bool__is_auto_renew:-0.045``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, posexplode, split

SEPARATOR = ", "
# A valid entry ends in a colon and a plain decimal number. The feature name may itself contain colons.
CONTRIBUTION_SUFFIX_PATTERN = r":[+-]?[0-9]+(?:\.[0-9]+)?\z"


def serialize_drivers(drivers_col: str) -> Column:
    """Serialize an array of (``input_name``, ``contribution``) structs to a delimited string."""
    entries = expr(
        f"transform({drivers_col}, d -> format_string('%s:%+.3f', d.input_name, d.contribution))"
    )
    return array_join(entries, SEPARATOR)


def parse_drivers(scores: DataFrame) -> DataFrame:
    """Return a row with ``entry_no``, ``input_name`` and ``contribution`` for every valid entry.

    Malformed entries are skipped, leaving gaps in ``entry_no``.
    """
    entries = posexplode(split("top_contributing_features", SEPARATOR)).alias(
        "position", "piece"
    )
    contribution_expr = "substring_index(piece, ':', -1)"
    return (
        scores.select("*", entries)
        .filter(col("piece").rlike(CONTRIBUTION_SUFFIX_PATTERN))
        .selectExpr(
            *scores.columns,
            "position + 1 AS entry_no",
            f"left(piece, length(piece) - length({contribution_expr}) - 1) AS input_name",
            f"try_cast({contribution_expr} AS DOUBLE) AS contribution",
        )
    )
