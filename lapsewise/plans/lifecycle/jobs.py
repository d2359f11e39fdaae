"""Jobs that build membership spells and labelled snapshots from members and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import audits
from lapsewise.operators.summaries import find_duplicate_keys
from lapsewise.plans.tables import TableResolver
from lapsewise.session import materialize
from lapsewise.sources.deliveries import accepted_rows, check_files
from lapsewise.sources.schemas import SNAPSHOT_KEY
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.updates import update_snapshots


def customer_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Build the customer dimension from cleaned member records, with a flag for plausible ages."""
    return TableResolver(spark, source)["customer_dimension"]


def distinct_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Stage transactions by dropping exact duplicates."""
    return TableResolver(spark, source)["distinct_transactions"]


def transaction_fact(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate transactions by subscriber and day, keeping the one that determines the membership state."""
    return TableResolver(spark, source)["transaction_fact"]


def membership_spells(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and write each subscriber's continuous membership spells, merging across gaps of up to 30 days."""
    return Warehouse(spark, target).write(
        "membership_spells", TableResolver(spark, source).derive("membership_spells")
    )


def snapshot_labels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and write one snapshot per subscriber and expiry, with its 30-day churn label."""
    warehouse = Warehouse(spark, target)
    staged_snapshots = warehouse.stage(
        "snapshot_labels", TableResolver(spark, source).derive("snapshot_labels")
    )
    snapshots = warehouse.preview(staged_snapshots)
    if not find_duplicate_keys(snapshots, SNAPSHOT_KEY).isEmpty():
        raise RuntimeError(
            "a subscriber has two snapshots for one cutoff date; the stored table is unchanged"
        )
    warehouse.publish(staged_snapshots)
    return snapshots


def snapshot_refresh_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply delivered transactions to the stored snapshots, and return the inserted, updated and deleted labels."""
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)
    missing_tables = {"transaction_fact", "snapshot_labels"} - warehouse.tables().keys()
    # The snapshots must be derived from the same fact table that the update will extend.
    base_resolver = (
        tables
        if "transaction_fact" in missing_tables
        else TableResolver(spark, warehouse.root)
    )
    with base_resolver.computing(missing_tables, warehouse.write):
        files = tables["transaction_files"]
        accepted_transactions = accepted_rows(files, materialize(check_files(files)))
    return update_snapshots(warehouse, accepted_transactions)


def lifecycle_build_stats(spark: SparkSession, source: str) -> DataFrame:
    """Report row counts and sanity-check metrics for the spell, snapshot and feature builds."""
    tables = TableResolver(spark, source)
    return audits.build_stats(
        tables["membership_spells"],
        tables["snapshot_labels"],
        tables["customer_dimension"],
    )


def spell_spotcheck(spark: SparkSession, source: str) -> DataFrame:
    """Return raw transactions and spells for a deterministic sample of ten subscribers, for manual review."""
    return audits.spell_spotcheck(TableResolver(spark, source)["payment_transactions"])
