"""Incrementally update warehouse tables from a batch of new rows.

Each update is atomic and idempotent. Rows may arrive arbitrarily late, so no watermark can bound the
streaming state. The tables themselves serve as the state instead, and each update rewrites only the
affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from lapsewise.operators import lifecycle, staging
from lapsewise.operators.accounts import account_filter_from_df
from lapsewise.session import materialize
from lapsewise.sources import deliveries
from lapsewise.sources.schemas import SNAPSHOT_KEY, TRANSACTION_COLUMNS
from lapsewise.sources.warehouse import StagedChange, Warehouse


class LostProgressError(RuntimeError):
    """A stream's checkpoint does not match its sink table, so continuing would lose or duplicate rows."""


def validate_stream_checkpoint(
    warehouse: Warehouse, stream_id: str | None, next_batch_id: int
) -> None:
    """Raise unless ``daily_activity`` has only this stream's batches, ending at ``next_batch_id`` or the one before."""
    version = warehouse.tables().get("daily_activity")
    applied_batches = version.batches if version else {}
    if applied_batches.keys() - {stream_id} or next_batch_id - applied_batches.get(
        stream_id, -1
    ) not in (0, 1):
        raise LostProgressError(
            f"daily_activity holds the batches {applied_batches}, but stream {stream_id} is at batch {next_batch_id}; "
            "restore the tables together with their _progress folder, or stream into a new warehouse"
        )


def add_daily_activity(
    warehouse: Warehouse, logs: DataFrame, stream_id: str, batch_id: int
) -> None:
    """Aggregate a batch of listening logs into ``daily_activity``.

    A replay would double-count the sums, so the applied batch is recorded. Batch IDs are only unique within a
    stream, so the record is keyed by ``stream_id``.
    """
    validate_stream_checkpoint(warehouse, stream_id, batch_id)
    version = warehouse.tables().get("daily_activity")
    if version and version.batches.get(stream_id) == batch_id:
        return
    partials = staging.to_partial_daily_activity(logs)
    change = warehouse.stage_merge(
        "daily_activity",
        partials,
        lambda existing: staging.aggregate_daily_activity(
            existing.unionByName(partials), by_month=True
        ),
    )
    warehouse.publish(change.marking(stream_id, batch_id))


def append_distinct_transactions(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Deduplicate transactions and append those not already in ``distinct_transactions``."""
    deduped = materialize(staging.distinct_transactions(transactions))
    join_condition = expr(
        " AND ".join(
            f"new.{column} <=> known.{column}" for column in TRANSACTION_COLUMNS
        )
    )
    change = warehouse.stage_append(
        "distinct_transactions",
        deduped,
        lambda existing: deduped.alias("new").join(
            existing.alias("known"), join_condition, "anti"
        ),
    )
    warehouse.publish(change)


def merge_transaction_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Merge accepted files into ``transaction_fact`` and record the rest in ``rejected_files``."""
    validation_results = materialize(deliveries.check_files(files))
    rejected = validation_results.filter("NOT accepted")
    warehouse.publish(
        _stage_transaction_fact(
            warehouse, deliveries.accepted_rows(files, validation_results)
        )[0],
        warehouse.stage_append(
            "rejected_files",
            rejected,
            lambda existing: rejected.join(existing, "file_id", "anti"),
        ),
    )


def update_spells(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Merge transactions into ``transaction_fact`` and recompute ``membership_spells`` for the affected accounts."""
    table = "membership_spells"
    fact_change, accounts = _stage_transaction_fact(warehouse, transactions)
    fact = warehouse.preview(fact_change)
    if table in warehouse.tables():
        filter_accounts = account_filter_from_df(accounts)
        before = filter_accounts(warehouse.read(table))
        after = lifecycle.membership_spells(filter_accounts(fact))
        change, _ = _stage_changed_rows(
            warehouse, table, ["msno", "spell_id"], before, after
        )
    else:
        change = warehouse.stage(table, lifecycle.membership_spells(fact))
    warehouse.publish(fact_change, change)


def update_snapshots(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Merge transactions into ``transaction_fact``, update ``snapshot_labels`` and return the changed labels.

    Accounts with new rows are recomputed. For all other accounts only the observation end date advances,
    which can only resolve censored labels.
    """
    fact_change, accounts = _stage_transaction_fact(warehouse, transactions)
    fact = warehouse.preview(fact_change)
    existing_labels = warehouse.read("snapshot_labels")
    observation_end = lifecycle.observation_end_date(fact)
    censored_labels = existing_labels.filter("label_censored").join(
        accounts, "msno", "anti"
    )
    before = existing_labels.join(accounts, "msno", "semi").unionByName(censored_labels)
    recomputed_labels = lifecycle.snapshot_labels(
        fact.join(accounts, "msno", "semi"), observation_end
    )
    after = recomputed_labels.unionByName(
        lifecycle.with_labels(censored_labels, observation_end)
    )

    change, diff = _stage_changed_rows(
        warehouse, "snapshot_labels", SNAPSHOT_KEY, before, after
    )
    warehouse.publish(fact_change, change)
    return diff.selectExpr(
        *SNAPSHOT_KEY,
        """CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'deleted'
            WHEN old.churn IS DISTINCT FROM new.churn THEN 'relabelled'
        END AS change""",
        "old.churn AS old_churn",
        "new.churn AS new_churn",
    ).filter("change IS NOT NULL")


def _stage_transaction_fact(
    warehouse: Warehouse, transactions: DataFrame
) -> tuple[StagedChange, DataFrame]:
    """Stage a merge into ``transaction_fact``, and return the staged change and the affected accounts."""
    batch_fact = materialize(staging.transaction_fact(transactions))
    change = warehouse.stage_merge(
        "transaction_fact",
        batch_fact,
        lambda existing: staging.transaction_fact(existing.unionByName(batch_fact)),
    )
    return change, batch_fact.select("msno").distinct()


def _stage_changed_rows(
    warehouse: Warehouse,
    table: str,
    keys: list[str],
    before: DataFrame,
    after: DataFrame,
) -> tuple[StagedChange, DataFrame]:
    """Stage replacing the ``before`` rows with ``after``; return the change and a diff of ``old`` and ``new`` rows.

    Most of an account's history is unchanged by recomputation, so only partitions with changed rows are rewritten.
    """
    diff = materialize(
        before.selectExpr(*keys, "struct(*) AS old")
        .join(after.selectExpr(*keys, "struct(*) AS new"), keys, "full")
        .filter("old IS DISTINCT FROM new")
    )
    old_rows, new_rows = (
        diff.filter(isnotnull(side)).select(f"{side}.*") for side in ("old", "new")
    )
    change = warehouse.stage_merge(
        table,
        old_rows.unionByName(new_rows),
        lambda existing: existing.join(old_rows, keys, "anti").unionByName(new_rows),
    )
    return change, diff
