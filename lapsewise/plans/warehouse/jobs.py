"""Jobs that build the warehouse from its raw tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from lapsewise.ml.inputs import DEFAULT_SPLIT, TimeSplit
from lapsewise.operators.expectations import (
    INPUT_TESTS,
    MODEL_TESTS,
    count_failures,
    list_failures,
)
from lapsewise.operators.exposure import REVENUE_EXPOSURE_COLUMN, RENEWAL_VALUE_COLUMN
from lapsewise.operators.summaries import count_rows, union_all
from lapsewise.plans.ingest.jobs import transaction_file_load
from lapsewise.plans.metrics.jobs import approved_views
from lapsewise.plans.scoring.jobs import initialize_score_table, load_live_model
from lapsewise.plans.tables import TableResolver
from lapsewise.plans.training.jobs import retrain_and_rescore
from lapsewise.scoring.score_table import SCORE_TABLE, stage_all_scores
from lapsewise.scoring.scorer import SCORE_COLUMNS
from lapsewise.session import parallel_map, materialize, run_concurrently
from lapsewise.sources.schemas import SNAPSHOT_KEY, TRANSACTION_COLUMNS
from lapsewise.sources.warehouse import StagedChange, Warehouse

log = logging.getLogger(__name__)

# Models materialized as tables. Staging models, such as distinct_transactions, remain views.
MODELS = (
    "customer_dimension",
    "transaction_fact",
    "activity_fact",
    "membership_spells",
    "snapshot_labels",
    "feature_table",
    "monthly_metrics",
    "cohort_retention",
    "cohort_heatmap",
    "retention_curve",
    "risk_exposure",
)

# Optional table. Once stored, it is rebuilt together with the logs so that it never becomes stale.
DAILY_SUMS_TABLE = "activity_days"

SOURCE_TABLES = ("members", "payment_transactions", "user_logs")

REFRESH_REPORT_COLUMNS = (
    *SNAPSHOT_KEY,
    "spell_id",
    "churn",
    "label_censored",
    "prior_renewal_count",
    "total_secs_30d",
    *SCORE_COLUMNS,
    RENEWAL_VALUE_COLUMN,
    REVENUE_EXPOSURE_COLUMN,
)


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    daily_sums: bool = False,
) -> DataFrame:
    """Build, test and store all models, and return the row and member counts for each.

    Tables are published atomically at the end, so readers never see a partial build. Test failures are
    logged and stored, but neither stop the build nor remove rows. Exposure uses the target's score table
    if it exists, and falls back to the source's.

    With ``daily_sums``, also store the logs aggregated by account and day. This costs one extra write, but
    saves every later feature, sequence and refresh job one of its two shuffles of the largest table.
    """
    tables = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)
    if SCORE_TABLE in warehouse.tables():
        tables.use(SCORE_TABLE, warehouse.read(SCORE_TABLE))
    with _stage_models(
        tables, warehouse, _get_models_to_store(warehouse, daily_sums)
    ) as changes:
        test_results, model_sizes = run_concurrently(
            spark,
            lambda: _run_model_tests(tables),
            lambda: _compute_model_sizes(tables),
        )
    warehouse.publish(
        *changes, warehouse.stage("warehouse_tests", test_results), source=source
    )
    _log_test_failures(test_results)
    return model_sizes


def warehouse_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load new transaction files from ``source`` into the warehouse and rescore with its live model.

    If the target has not been built, build it from ``source`` first. Each file is loaded once. Models downstream of
    transactions, the scores and the resulting exposure are then published atomically, so the job is safe to retry.
    """
    warehouse = Warehouse(spark, target)
    if not warehouse.tables().keys() >= set(MODELS):
        warehouse_build(spark, source, warehouse.root)
        initialize_score_table(TableResolver(spark, source), warehouse)
    tables = TableResolver(spark, warehouse.root)
    model = load_live_model(tables)
    ingested_transactions = transaction_file_load(spark, source, warehouse.root)
    # A day's effective transaction is the same whether or not that day's superseded rows are still present.
    combined_transactions = union_all(
        [warehouse.read("transaction_fact"), ingested_transactions]
    )
    tables.use(
        "payment_transactions", combined_transactions.select(*TRANSACTION_COLUMNS)
    )

    with _stage_models(
        tables,
        warehouse,
        set(MODELS) - {"customer_dimension", "activity_fact", "risk_exposure"},
    ) as changes:
        staged_scores = stage_all_scores(warehouse, tables["feature_table"], model)
    tables.use(SCORE_TABLE, warehouse.preview(staged_scores))
    with _stage_models(tables, warehouse, ["risk_exposure"]) as exposure_changes:
        test_results = _run_model_tests(tables)
    warehouse.publish(
        *changes,
        staged_scores,
        *exposure_changes,
        warehouse.stage("warehouse_tests", test_results),
    )
    _log_test_failures(test_results)
    approved_views(spark, warehouse.root)
    return warehouse.read("risk_exposure").select(*REFRESH_REPORT_COLUMNS)


def warehouse_bootstrap(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Bootstrap an empty warehouse: load inputs, build features, train and score, then build exposure and views.

    Exposure depends on scores, which depend on features, so it is built last. A failed stage aborts the
    run. Each stage fully overwrites its tables, so a rerun completes the work without duplicating rows.
    """
    inputs = TableResolver(spark, source)
    warehouse = Warehouse(spark, target)

    def build_models(models: Collection[str]) -> None:
        with _stage_models(
            TableResolver(spark, warehouse.root), warehouse, models
        ) as changes:
            log.info("building %s", ", ".join(models))
        warehouse.publish(*changes)

    staged_inputs = parallel_map(
        spark, lambda table: warehouse.stage(table, inputs[table]), SOURCE_TABLES
    )
    warehouse.publish(*staged_inputs, source=source)
    build_models(
        [model for model in _get_models_to_store(warehouse) if model != "risk_exposure"]
    )
    retrain_and_rescore(spark, warehouse.root, warehouse.root, split)
    build_models(["risk_exposure"])
    approved_views(spark, warehouse.root)

    datasets = {
        table: warehouse.read(table)
        for table in (*SOURCE_TABLES, "feature_table", "risk_exposure")
    }
    datasets["scores"] = warehouse.read(SCORE_TABLE)
    datasets["with_exposure"] = datasets["risk_exposure"].filter(
        isnotnull(REVENUE_EXPOSURE_COLUMN)
    )
    return count_rows(datasets, "item")


def warehouse_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run the grain, not-null, accepted-value, relationship and leakage tests, and count their failures."""
    tables = TableResolver(spark, source)
    with tables.sharing(*MODEL_TESTS.keys() & MODELS):
        return _run_model_tests(tables)


def warehouse_test_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows or values that fail each warehouse test, serialized as JSON."""
    tables = TableResolver(spark, source)
    with tables.sharing(*MODEL_TESTS.keys() & MODELS):
        return union_all(
            list_failures(model, tests, tables) for model, tests in MODEL_TESTS.items()
        )


def source_tests(spark: SparkSession, source: str) -> DataFrame:
    """Check the input tables against the not-null and unique key constraints that the pipeline relies on."""
    tables = TableResolver(spark, source)
    return union_all(
        count_failures(table, tests, tables) for table, tests in INPUT_TESTS.items()
    )


def _get_models_to_store(
    warehouse: Warehouse, daily_sums: bool = False
) -> tuple[str, ...]:
    return (
        (*MODELS, DAILY_SUMS_TABLE)
        if daily_sums or DAILY_SUMS_TABLE in warehouse.tables()
        else MODELS
    )


@contextmanager
def _stage_models(
    tables: TableResolver, warehouse: Warehouse, models: Collection[str]
) -> Iterator[list[StagedChange]]:
    """Stage models in the background, each from its upstream models' files. The yielded list is complete on exit."""
    changes = []

    def stage_model(model: str, df: DataFrame) -> DataFrame:
        change = warehouse.stage(model, df)
        changes.append(change)
        return warehouse.preview(change)

    with tables.computing(models, stage_model):
        yield changes


def _run_model_tests(tables: TableResolver) -> DataFrame:
    """Test each model as soon as it is ready."""

    def run_tests(model: str) -> DataFrame:
        return materialize(count_failures(model, MODEL_TESTS[model], tables))

    return union_all(
        parallel_map(tables.spark, run_tests, MODEL_TESTS, len(MODEL_TESTS))
    )


def _log_test_failures(test_results: DataFrame) -> None:
    for failure in test_results.filter("NOT passed").collect():
        log.warning(
            "test %s on %s found %d failures",
            failure.test,
            failure.model,
            failure.n_failures,
        )


def _compute_model_sizes(tables: TableResolver) -> DataFrame:
    """Count each model's rows and distinct members as soon as it is ready."""

    def compute_size(model: str) -> DataFrame:
        df = tables[model]
        member_count_expr = (
            "count(DISTINCT msno)" if "msno" in df.columns else "bigint(NULL)"
        )
        return materialize(
            df.selectExpr(
                f"'{model}' AS model",
                "count(*) AS n_rows",
                f"{member_count_expr} AS n_members",
            )
        )

    return union_all(parallel_map(tables.spark, compute_size, MODELS, len(MODELS)))
