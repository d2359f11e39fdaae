"""Tests for URL rules on hand-written cases, and the tree model on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from lapsewise.llm import queries
from lapsewise.llm.url_filter import UrlRule, entropy, classify_urls, train_url_model
from tests.llm.support import (
    assert_rows,
    write_corpus,
    generate_words,
    make_table_df,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"

CASES = [
    (
        "https://Blog.EXAMPLE.org/en/12?x=/es/#top",
        "blog.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("x://É.com/de/a\nb://c", "É.com", "/de/a\nb://c", "com/de/", "block"),
    ("://com/fr/" + "é" * 100_000, "com", "/fr/" + "é" * 100_000, "com/fr/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, tmp_path):
    pages = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    report = queries.url_verdicts(
        spark,
        write_corpus(tmp_path, pages=[(page_id, case[0]) for page_id, case in pages]),
    )
    assert_rows(report, [(page_id, *case[1:4]) for page_id, case in pages])
    for row in report.filter("page_id IS NOT NULL").collect():
        assert row.verdict == (
            CASES[row.page_id][4]
            or ("block" if row.block_probability > 0.5 else "allow")
        )


def test_classifies_held_out_urls_by_lexical_features_and_suffix(spark):
    rng = random.Random(11)

    def make_labelled_url(seed):
        host, folder, page = generate_words(seed, 3)
        return [
            (f"https://{host}.example/{folder}/{page}.html", False),
            (f"http://www.{host}.test/{folder}?page={seed % 9}", False),
            (f"https://{host}.invalid/{folder}/{page}.html", True),
            (f"http://{rng.getrandbits(60):x}.test/{folder}?a=1&b=2&c={seed}", True),
        ][seed % 4]

    train_rows = [
        *map(make_labelled_url, range(600)),
        (None, True),
        ("https://a.test/", None),
    ]
    model = train_url_model(
        spark.createDataFrame(train_rows, LABELLED_URL_SCHEMA),
        max_examples=400,
        n_trees=5,
    )
    held_out_df = spark.createDataFrame(
        list(map(make_labelled_url, range(600, 1000))), LABELLED_URL_SCHEMA
    )
    pages = with_conflicting_columns(
        held_out_df,
        "page",
        "score",
        "suffix",
        "probability",
        "verdict",
        "block_probability",
    )
    predictions = classify_urls(pages, [], model).collect()
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions)
        >= 0.98 * 400
    )
    assert all(
        row.page == row.features == row["dotted.name"] == {"own": 1}
        for row in predictions
    )


def test_single_class_model_predicts_that_class_and_rule_order_breaks_ties(spark):
    model = train_url_model(
        spark.createDataFrame([("http://a.test/", True)], LABELLED_URL_SCHEMA)
    )
    rules = [UrlRule("allow", "b.test", "/"), UrlRule("block", "test", "/xy")]
    classified_df = classify_urls(
        make_table_df(spark, "pages", [(1, "http://b.test/xy"), (2, "http://c.test/")]),
        rules,
        model,
    )
    assert_rows(
        classified_df.select("page_id", "verdict"), [(1, "allow"), (2, "block")]
    )


def test_entropy(spark):
    actual = (
        spark.range(1)
        .select(*(entropy(lit(text)) for text in ("", "aaa", "a😀a😀", "aabc")))
        .first()
    )
    assert list(actual) == pytest.approx([0, 0, 1, 1.5])


def test_empty_pages_table_returns_no_rows(spark, tmp_path):
    assert_rows(queries.url_verdicts(spark, write_corpus(tmp_path, pages=[])), [])
