"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from lapsewise.plans.tables import TableResolver
from lapsewise.session import build_session
from lapsewise.sources.schemas import SCHEMAS
from lapsewise.sources.warehouse import Warehouse
from tests.awkward_rows import make_edge_case_rows
from tests.support import get_data_folder, make_source, read_table


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def source(spark, tmp_path_factory) -> str:
    """The smallest shared dataset, with edge-case rows appended to its tables."""
    folder = tmp_path_factory.mktemp("source")
    make_source(
        folder,
        **{table: read_table(get_data_folder("sf0.001"), table) for table in SCHEMAS},
    )
    return make_source(folder, **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory) -> str:
    """A source with no customer data: only saved models, feature labels and metric calls are populated."""
    static_tables = ("saved_models", "feature_labels", "metric_calls")
    tables = {
        table: (
            read_table(get_data_folder("sf0.001"), table)
            if table in static_tables
            else []
        )
        for table in SCHEMAS
    }
    return make_source(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def feature_store(spark, tmp_path_factory) -> str:
    """A warehouse with the feature and activity tables of a dataset that has enough churners for training."""
    tables = TableResolver(spark, get_data_folder("sf0.01"))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("features")))
    warehouse.publish(
        *(
            warehouse.stage(name, tables[name])
            for name in ("feature_table", "activity_fact")
        )
    )
    return warehouse.root


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
