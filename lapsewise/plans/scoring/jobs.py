"""Scoring jobs that use the live saved model. None of them trains a model."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, expr, lit, sequence

from lapsewise.ml.saved_model import NoSavedModelError, SavedModel
from lapsewise.operators.accounts import account_filter_from_df, account_filter_from_ids
from lapsewise.operators.exposure import PROBABILITY_COLUMN, explode_labelled_drivers
from lapsewise.operators.summaries import merge_summaries, union_all
from lapsewise.plans.tables import TableResolver
from lapsewise.scoring import requests, scenarios, scorer
from lapsewise.scoring.score_table import SCORE_TABLE, stage_all_scores, upsert_scores
from lapsewise.session import parallel_map, materialize, run_concurrently
from lapsewise.sources.layouts import list_day_partitions, list_month_partitions
from lapsewise.sources.schemas import SNAPSHOT_KEY, get_schema_ddl
from lapsewise.sources.warehouse import MissingTableError, Warehouse

log = logging.getLogger(__name__)


def load_live_model(tables: TableResolver) -> SavedModel:
    """Load the saved model with the highest version, or raise ``NoSavedModelError`` if there is none."""
    try:
        return SavedModel.live(tables["saved_models"])
    except MissingTableError as error:
        raise NoSavedModelError from error


def initialize_score_table(tables: TableResolver, warehouse: Warehouse) -> None:
    """Create the warehouse's score table if it does not exist, seeded with any scores from the source."""
    if SCORE_TABLE in warehouse.tables():
        return
    try:
        initial_scores = tables[SCORE_TABLE]
    except MissingTableError:
        initial_scores = tables.spark.createDataFrame([], get_schema_ddl(SCORE_TABLE))
    warehouse.publish(warehouse.stage(SCORE_TABLE, initial_scores))


def saved_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every feature row with the live model, including censored rows, which represent current subscribers."""
    tables = TableResolver(spark, source)
    scored = scorer.with_prediction(tables["feature_table"], load_live_model(tables))
    return scored.select(*SNAPSHOT_KEY, "margin", PROBABILITY_COLUMN, "model_version")


def saved_model_contributions(spark: SparkSession, source: str) -> DataFrame:
    """Return the three inputs with the largest exact Shapley contributions for each score."""
    tables = TableResolver(spark, source)
    return scorer.rank_top_drivers(
        tables["feature_table"], load_live_model(tables), *SNAPSHOT_KEY
    )


def predictions_full_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the score table with new scores and explanations from the live model."""
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)
    model = load_live_model(tables)
    _, staged_scores = run_concurrently(
        spark,
        lambda: initialize_score_table(tables, warehouse),
        lambda: stage_all_scores(warehouse, tables["feature_table"], model),
    )
    warehouse.publish(staged_scores)
    return warehouse.read(SCORE_TABLE)


def score_day(
    spark: SparkSession, source: str, target: str, day: date | str | None = None
) -> int:
    """Upsert scores for one cutoff date (default: today in UTC) and return the number of rows written."""
    run_date = _as_date(day) if day is not None else datetime.now(timezone.utc).date()
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)
    model = load_live_model(tables)
    if not tables.features_between(run_date, run_date).isEmpty():
        initialize_score_table(tables, warehouse)
    return _score_date_range(tables, warehouse, model, run_date, run_date)


def daily_batch_score(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score the cutoff date with the most snapshots, rerun it to simulate a retry, and return the score table."""
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)
    model = load_live_model(tables)
    date_counts = (
        tables["member_snapshots"]
        .groupBy("cutoff_date")
        .count()
        .orderBy(desc("count"), "cutoff_date")
    )
    _, top_row = run_concurrently(
        spark, lambda: initialize_score_table(tables, warehouse), date_counts.first
    )
    if top_row:
        for _ in range(2):
            _score_date_range(
                tables, warehouse, model, top_row.cutoff_date, top_row.cutoff_date
            )
    return warehouse.read(SCORE_TABLE)


def score_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date | str = "2017-03-01",
    last_day: date | str = "2017-03-31",
) -> DataFrame:
    """Backfill scores for a date range and report the inserted, updated and untouched row counts per date.

    Each month is upserted atomically, so rerunning an interrupted backfill completes the range.
    """
    start_date = _as_date(first_day)
    end_date = _as_date(last_day)
    if start_date > end_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)
    model = load_live_model(tables)
    _, features = run_concurrently(
        spark,
        lambda: initialize_score_table(tables, warehouse),
        lambda: tables.features_between(start_date, end_date),
    )

    def read_scores_in_range() -> DataFrame:
        return warehouse.read(SCORE_TABLE, list_day_partitions(start_date, end_date))

    # Persist the existing keys on the first attempt so that a retry reports against the same baseline.
    baseline_table = f"scores_before_backfill_{start_date:%Y%m%d}_{end_date:%Y%m%d}"
    if baseline_table not in warehouse.tables():
        warehouse.write(
            baseline_table,
            read_scores_in_range().selectExpr(*SNAPSHOT_KEY, "true AS existed"),
        )
    _score_date_range(tables, warehouse, model, start_date, end_date)

    scored_keys = features.selectExpr(*SNAPSHOT_KEY, "true AS scored")
    flagged_scores = (
        read_scores_in_range()
        .join(warehouse.read(baseline_table), SNAPSHOT_KEY, "left")
        .join(scored_keys, SNAPSHOT_KEY, "left")
    )
    date_spine = spark.range(1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("cutoff_date")
    )
    return (
        union_all([flagged_scores, date_spine])
        .groupBy("cutoff_date")
        .agg(
            expr("count_if(scored AND existed IS NULL) AS n_inserted"),
            expr("count_if(scored AND existed) AS n_updated"),
            expr("count_if(scored IS NULL AND existed) AS n_kept"),
            avg(PROBABILITY_COLUMN).alias("mean_probability"),
        )
    )


def scoring_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Report the live model version and summary statistics for the stored scores."""
    tables = TableResolver(spark, source)
    score_stats = tables[SCORE_TABLE].selectExpr(
        "count(*) AS n_scored",
        "max(cutoff_date) AS latest_cutoff_date",
        f"avg({PROBABILITY_COLUMN}) AS mean_probability",
    )
    return merge_summaries(
        tables["saved_models"].selectExpr("max(model_version) AS model_version"),
        score_stats,
    )


def member_request_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Score subscriber requests on demand, at the requested cutoff date or the latest one."""
    tables = TableResolver(spark, source)
    member_requests = tables["predict_requests"].filter("features IS NULL")
    return requests.score_member_requests(
        member_requests,
        tables.features_of(account_filter_from_df(member_requests)),
        load_live_model(tables),
    )


def score_subscriber(
    spark: SparkSession, source: str, account: str, day: date | str | None = None
) -> DataFrame:
    """Score one subscriber on demand at cutoff ``day`` (default: their latest), computing only their features."""
    cutoff = None if day is None else _as_date(day)
    tables = TableResolver(spark, source)
    features = tables.features_of(account_filter_from_ids([account]))
    if cutoff:
        features = features.filter(col("cutoff_date") == cutoff)
    scored = scorer.compute_scores(
        features.orderBy(desc("cutoff_date")).limit(1),
        load_live_model(tables),
        "cutoff_date",
    )
    status = expr("IF(cutoff_date IS NULL, 'not_found', 'ok') AS status")
    return merge_summaries(scored).select(
        lit(account).alias("msno"), status, *scored.columns
    )


def named_subscriber_score(spark: SparkSession, source: str) -> DataFrame:
    """Score the subscriber with the most snapshots at their latest cutoff, their earliest, and the day before that."""
    snapshots_by_account = TableResolver(spark, source)["member_snapshots"].groupBy(
        "msno"
    )
    top_row = (
        snapshots_by_account.agg(F.min("cutoff_date"), count("*").alias("n"))
        .orderBy(desc("n"), "msno")
        .first()
    )
    account, earliest = top_row[:2] if top_row else ("", date.max)
    lookup_dates = {
        "latest": None,
        "earliest": earliest,
        "day_before": earliest - timedelta(1),
    }

    def score_lookup(name: str) -> DataFrame:
        scored = score_subscriber(spark, source, account, lookup_dates[name])
        return materialize(scored.select(lit(name).alias("lookup"), "*"))

    return union_all(parallel_map(spark, score_lookup, lookup_dates)).filter(
        lit(top_row is not None)
    )


def payload_request_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Validate and score requests that supply their features as a JSON payload."""
    tables = TableResolver(spark, source)
    return requests.score_payload_requests(
        tables["predict_requests"], load_live_model(tables)
    )


def scenario_sanity(spark: SparkSession, source: str) -> DataFrame:
    """Flag what-if scenarios with contradictory usage values."""
    return scenarios.check_scenarios(TableResolver(spark, source)["risk_scenarios"])


def scenario_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Batch score what-if scenarios, including risk tier, drivers and revenue at risk."""
    tables = TableResolver(spark, source)
    return scenarios.score_scenarios(tables["risk_scenarios"], load_live_model(tables))


def scenario_explanations(spark: SparkSession, source: str) -> DataFrame:
    """List the features that increase or decrease each scenario's risk, with human-readable labels."""
    passthrough_columns = ("scenario_id", PROBABILITY_COLUMN, "risk_tier")
    return explode_labelled_drivers(
        scenario_scoring(spark, source),
        TableResolver(spark, source)["feature_labels"],
        passthrough_columns,
    )


def _as_date(day: date | str) -> date:
    return day if isinstance(day, date) else date.fromisoformat(day)


def _score_date_range(
    tables: TableResolver,
    warehouse: Warehouse,
    model: SavedModel,
    start_date: date,
    end_date: date,
) -> int:
    features = tables.features_between(start_date, end_date)
    n_written = 0
    for month in list_month_partitions(start_date, end_date):
        in_month = col("cutoff_date").between(month, F.last_day(lit(month)))
        n_written += upsert_scores(warehouse, features.filter(in_month), model)
    log.info("upserted %d scores for %s to %s", n_written, start_date, end_date)
    return n_written
