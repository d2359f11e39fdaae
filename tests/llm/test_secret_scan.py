"""Tests for secret patterns against Python's ``re``, and the Markov model on unseen samples. All credentials are fake."""

from __future__ import annotations

import random
import re
import string
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, size

from lapsewise.llm import queries
from lapsewise.llm.columns import prefix_sums
from lapsewise.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from tests.llm.support import (
    assert_rows,
    write_corpus,
    get_physical_plan,
    summarize_spans,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import get_data_folder

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_training_samples(
            queries.read_table(spark, get_data_folder("sf0.001"), "documents")
        )
    )


def test_report_matches_reference_regexes_without_udfs_or_shuffles(spark, tmp_path):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "MADEUP00",
        "0a1b2c3d4e5f",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1000)]
    rows = with_edge_case_rows(
        ["token: token: abcdefg", f"é{'ab' * 12} " * 20_000, *texts]
    )

    def build_expected_row(doc_id, text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        return doc_id, *summarize_spans(spans, list(PATTERNS))

    expected = [build_expected_row(*row) for row in rows]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    report = queries.secret_scan(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(report, expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report))


def test_markov_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        string.hexdigits.upper(),
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    terms = [
        "get",
        "user",
        "account",
        "balance",
        "string",
        "reader",
        "manager",
        "internal",
        "session",
        "handler",
    ]
    names = [rng.sample(terms, 4) for _ in range(100)]
    identifiers = [
        variant
        for name in names
        for variant in ("_".join(name), "".join(map(str.title, name)), "/".join(name))
    ]

    def compute_flag_rate(tokens):
        scanned_df = find_secrets(
            make_table_df(spark, "documents", enumerate(tokens)), model
        )
        return scanned_df.where(size("spans") > 0).count() / len(tokens)

    assert compute_flag_rate(keys) >= 0.95
    assert compute_flag_rate(identifiers) <= 0.01


def test_random_spans_are_deduplicated_and_other_columns_are_preserved(spark, model):
    key = "q7ZxR2vK9mWb4TnY8cLd3JhF"
    docs = with_conflicting_columns(
        make_table_df(spark, "documents", [(1, f"😀 {key} token={key}")]),
        "spans",
        "pair",
    )
    (row,) = find_secrets(docs, model).collect()
    assert row.spans == [("random", 2, 26), ("assign", 27, 57)] and row.pair == {
        "own": 1
    }
    assert generate_training_samples(docs).columns == ["sample", "is_random"]


def test_training_ignores_null_samples_and_labels(spark):
    samples = spark.createDataFrame(
        [(None, True), ("abc", None)], "sample string, is_random boolean"
    )
    assert not any(train_randomness_model(samples).log_ratios)


def test_prefix_sums_across_array_lengths(spark):
    arrays_df = spark.createDataFrame(
        [(list(range(3, 3 + n)),) for n in range(70)], "numbers array<int>"
    )
    for numbers, totals in arrays_df.select(
        "numbers", prefix_sums(col("numbers"))
    ).collect():
        assert totals == list(accumulate(numbers))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_rows(queries.secret_scan(spark, write_corpus(tmp_path, documents=[])), [])
