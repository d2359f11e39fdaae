"""Jobs that compute point-in-time subscriber features from the data available before each expiry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewise.operators import audits, features
from lapsewise.plans.tables import TableResolver
from lapsewise.session import materialize
from lapsewise.sources.schemas import SNAPSHOT_KEY
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def feature_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and write the point-in-time feature table used by the training, scoring and exposure jobs."""
    return Warehouse(spark, target).write(
        "feature_table", TableResolver(spark, source).derive("feature_table")
    )


def history_features(spark: SparkSession, source: str) -> DataFrame:
    """Count purchases, cancellations, payment methods and plan changes strictly before each cutoff."""
    tables = TableResolver(spark, source)
    increments = features.compute_history_increments(tables["transaction_fact"])
    return features.with_history(
        tables["snapshot_labels"].select(*SNAPSHOT_KEY), increments
    )


def activity_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate listening activity over the 7, 30 and 90 days strictly before each cutoff."""
    tables = TableResolver(spark, source)
    return features.with_activity(
        tables["snapshot_labels"].select(*SNAPSHOT_KEY), tables["activity_days"]
    )


def feature_table_raw_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the legacy feature variant, with history from raw transactions and implausible ages set to null."""
    tables = TableResolver(spark, source)
    return features.build_raw_history_features(
        tables["snapshot_labels"],
        tables["payment_transactions"],
        tables["customer_dimension"],
    )


def feature_leakage_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return the feature rows that violate point-in-time correctness."""
    return audits.leakage_violations(TableResolver(spark, source)["feature_table"])


def feature_cutoff_audit(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Verify that features respect the cutoff, and that a window including the cutoff day would be detected.

    The pass/fail status is written with the counts. A failure is logged as an error and, if ``strict``, also raised.
    """
    tables = TableResolver(spark, source)
    transaction_fact = tables.shared("transaction_fact")
    snapshots = tables.shared("snapshot_labels")
    audit = materialize(
        audits.cutoff_audit(
            tables["feature_table"],
            snapshots,
            transaction_fact,
            tables["activity_fact"],
        )
    )
    failure_reason = audits.cutoff_audit_failure(audit.first())
    status_columns = {
        "passed": lit(failure_reason is None),
        "failure": lit(failure_reason).cast("string"),
    }
    Warehouse(spark, target).write(
        "feature_cutoff_audit", audit.withColumns(status_columns)
    )
    if failure_reason:
        log.error("the cutoff audit failed: %s", failure_reason)
        if strict:
            raise RuntimeError(f"the cutoff audit failed: {failure_reason}")
    return audit
