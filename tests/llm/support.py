"""Test helpers for small synthetic corpora and the edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from lapsewise.plans.plain_sql import build_plain_sql
from tests.support import make_arrow_table, make_df, make_source, read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vo", "ne", "dé", "ish", "or", "ba"]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, n: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(seed: int, n_words: int = 60) -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    words = generate_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\x00 nul \x1c\x85\xa0\u2028\u3000 spaces",
    "ÉCOLE École 😀 İstanbul ΣΑΣ e\u0301 漢字",
    "it's <|endoftext|>'re",
    "x" * 3000,
    prose(-1, 90_000),
]

Row = tuple[int | None, str | None]


def with_edge_case_rows(texts: Iterable[str | None]) -> list[Row]:
    """Assign IDs to ``texts`` and the edge-case texts, then add a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, prose(-2)), (None, prose(-3))]


def _rows_to_dicts(table: str, rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(re.findall(r"(\w+) ", SCHEMAS[table]), row)) for row in rows]


def make_table_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the table's schema; ``rows`` fill the leading columns and the rest are null."""
    return make_df(spark, SCHEMAS[table], _rows_to_dicts(table, rows))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write tables to ``folder``, padding rows with nulls as ``make_table_df`` does."""
    return make_source(
        folder,
        **{
            name: make_arrow_table(SCHEMAS[name], _rows_to_dicts(name, rows))
            for name, rows in tables.items()
        },
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' own, using maps as they cannot be compared or hashed."""
    common_names = (
        "key",
        "n",
        "size",
        "count",
        "found",
        "words",
        "label",
        "features",
        "dotted.name",
    )
    return df.withColumns(
        dict.fromkeys((*common_names, *extra_names), create_map(lit("own"), lit(1)))
    )


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def summarize_spans(spans: list[tuple[str, int, int]], kinds: list[str]) -> tuple:
    """Return the span count for each kind, followed by a SHA-256 digest of the sorted spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
    )


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the leading columns match the expected rows, ignoring row order but counting duplicates."""
    expected = Counter(expected)
    n_columns = len(next(iter(expected), ()))
    assert Counter(tuple(row[:n_columns]) for row in actual.collect()) == expected


def run_plain_sql(query_name: str, source: str, *tables: str) -> pa.Table:
    """Run the plain SQL version of a query in DuckDB."""
    with duckdb.connect() as conn:
        for table in tables:
            conn.register(table, read_table(source, table))
        return pa.table(conn.sql(build_plain_sql(query_name)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
