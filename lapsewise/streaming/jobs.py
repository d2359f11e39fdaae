"""Streaming jobs that ingest input table files into the warehouse.

Each stream's checkpoint is stored in its target warehouse, so rerunning a job with the same ``target``
resumes where it stopped.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import lifecycle, staging
from lapsewise.operators.accounts import account_filter_from_df
from lapsewise.plans.scoring.jobs import initialize_score_table, load_live_model
from lapsewise.plans.tables import TableResolver
from lapsewise.scoring.requests import get_requested_snapshots
from lapsewise.scoring.score_table import SCORE_TABLE, upsert_scores
from lapsewise.sources.folders import Folder
from lapsewise.sources.inputs import stream_input
from lapsewise.sources.schemas import get_schema_ddl
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming import updates


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval`` (e.g. ``5 minutes``), the stream processes available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def stream_daily_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate listening logs into one activity row per subscriber and day.

    Replayed logs are indistinguishable from new ones, so the job fails if its checkpoint does not match the table.
    """
    warehouse = Warehouse(spark, target)
    name = "daily_activity"
    checkpoint = Folder(spark, _get_checkpoint_path(warehouse, name))

    def get_stream_id() -> str | None:
        return (
            json.loads(checkpoint.read_text("metadata"))["id"]
            if checkpoint.has("metadata")
            else None
        )

    def process_batch(logs: DataFrame, batch_id: int) -> None:
        updates.add_daily_activity(warehouse, logs, get_stream_id(), batch_id)

    committed = [
        int(entry)
        for entry in Folder(spark, f"{checkpoint.address()}/commits").names()
        if entry.isdigit()
    ]
    updates.validate_stream_checkpoint(
        warehouse, get_stream_id(), max(committed, default=-1) + 1
    )
    _run_stream(warehouse, name, source, "user_logs", pace, process_batch)
    return _read_sink_table(warehouse, name, "user_logs", staging.daily_activity)


def stream_distinct_transactions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the transaction stream, regardless of how late a duplicate arrives."""
    warehouse = Warehouse(spark, target)
    name = "distinct_transactions"

    def process_batch(transactions: DataFrame, _: int) -> None:
        updates.append_distinct_transactions(warehouse, transactions)

    _run_stream(warehouse, name, source, "payment_transactions", pace, process_batch)
    return _read_sink_table(
        warehouse, name, "payment_transactions", staging.distinct_transactions
    )


def stream_file_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate transaction files as they land and merge the accepted ones into the transaction fact table."""
    warehouse = Warehouse(spark, target)
    if "transaction_fact" not in warehouse.tables():
        warehouse.publish(
            warehouse.stage(
                "transaction_fact", TableResolver(spark, source)["transaction_fact"]
            )
        )

    def process_batch(files: DataFrame, _: int) -> None:
        updates.merge_transaction_files(warehouse, files)

    _run_stream(
        warehouse, "file_merge", source, "transaction_files", pace, process_batch
    )
    return warehouse.read("transaction_fact")


def stream_membership_spells(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update membership spells as transactions arrive. Late transactions may merge, split or shorten spells."""
    warehouse = Warehouse(spark, target)
    name = "membership_spells"

    def process_batch(transactions: DataFrame, _: int) -> None:
        updates.update_spells(warehouse, transactions)

    _run_stream(warehouse, name, source, "payment_transactions", pace, process_batch)
    return _read_sink_table(
        warehouse, name, "payment_transactions", lifecycle.membership_spells
    )


def stream_score_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score subscribers as prediction requests arrive, and upsert the results into the score table."""
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)
    model = load_live_model(tables)
    initialize_score_table(tables, warehouse)

    def process_batch(requests: DataFrame, _: int) -> None:
        features = tables.features_of(
            account_filter_from_df(requests.filter("features IS NULL"))
        )
        upsert_scores(warehouse, get_requested_snapshots(requests, features), model)

    _run_stream(
        warehouse, "score_upsert", source, "predict_requests", pace, process_batch
    )
    return warehouse.read(SCORE_TABLE)


def _get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_progress/{name}"


def _read_sink_table(
    warehouse: Warehouse,
    name: str,
    input_table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read a stream's sink table, or return an empty DataFrame with its schema if no file has arrived yet."""
    if name in warehouse.tables():
        return warehouse.read(name)
    return transform(warehouse.spark.createDataFrame([], get_schema_ddl(input_table)))


def _run_stream(
    warehouse: Warehouse,
    name: str,
    source: str,
    input_table: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    folder = TableResolver(warehouse.spark, source).folder_of(input_table)
    query = (
        stream_input(warehouse.spark, folder, input_table, pace.files_per_batch)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", _get_checkpoint_path(warehouse, name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
