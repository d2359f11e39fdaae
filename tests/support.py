"""Test helpers for building small input tables and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.sources.schemas import SCHEMAS, get_schema_ddl

Rows = Iterable[Mapping[str, Any]]


def get_data_folder(name: str) -> str:
    """Return the path to a shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_purchase(
    msno: str, transaction_date: str, expire_date: str | None, **changes: Any
) -> dict[str, Any]:
    """Build a default monthly purchase row, overriding fields with ``changes``."""
    return {
        "msno": msno,
        "payment_method_id": 10,
        "payment_plan_days": 30,
        "plan_list_price": 100,
        "actual_amount_paid": 100,
        "is_auto_renew": 1,
        "transaction_date": transaction_date,
        "membership_expire_date": expire_date,
        "is_cancel": 0,
        **changes,
    }


def listening(
    msno: str, on: str, seconds: float | None = 100, **changes: Any
) -> dict[str, Any]:
    """Build a default ``user_logs`` row, overriding fields with ``changes``."""
    play_counts = {
        "num_25": 1,
        "num_50": 1,
        "num_75": 1,
        "num_985": 1,
        "num_100": 6,
        "num_unq": 8,
    }
    return {
        "msno": msno,
        "log_date": on,
        **play_counts,
        "total_secs": seconds,
        **changes,
    }


def member(
    msno: str, registered: str | None = "2015-01-01", **changes: Any
) -> dict[str, Any]:
    """Build a default ``members`` row, overriding fields with ``changes``."""
    defaults = {"city": 1, "bd": 30, "gender": "female", "registered_via": 3}
    return {"msno": msno, **defaults, "registration_init_time": registered, **changes}


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table for an input table name or DDL schema. Dates may be ISO strings; missing values are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(get_schema_ddl(schema) if schema in SCHEMAS else schema)
    )

    def cast_value(value: Any, data_type: pa.DataType) -> Any:
        if isinstance(value, str) and pa.types.is_date(data_type):
            return day(value)
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    return pa.Table.from_pylist(
        [
            {f.name: cast_value(row.get(f.name), f.type) for f in arrow_schema}
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        get_schema_ddl(schema) if schema in SCHEMAS else schema,
    )


def add_file(folder: Path, table: str, rows: Rows | pa.Table) -> None:
    """Add one Parquet file to an input table."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir())):04d}.parquet")


def make_source(folder: Path, **tables: Rows | pa.Table) -> str:
    """Write a folder of input tables and return its path."""
    for table, rows in tables.items():
        add_file(folder, table, rows)
    return str(folder)


def read_table(source: str, table: str) -> pa.Table:
    return pq.read_table(f"{source}/{table}.parquet")


def run_sql(sql: str, source: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``source``. Tables passed in ``overrides`` take precedence."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            if table in overrides:
                conn.register(table, overrides[table])
            elif path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sort_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    if sort_columns:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_columns])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        is_single_precision = "float" in str(actual[name].type)
        for row_index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(
                actual_value, expected_value, 1e-6 if is_single_precision else 1e-9
            ), f"{name} is {actual_value}, expected {expected_value}, in {actual.select(sort_columns).slice(row_index, 1).to_pylist()}"


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return actual == expected or (
            len(actual) == len(expected)
            and all(_is_close(a, b, tolerance) for a, b in zip(actual, expected))
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
