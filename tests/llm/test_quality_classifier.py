"""Tests for the quality classifier on held-out labels, and for the effect of site-level priors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewise.llm import queries
from lapsewise.llm.quality_classifier import (
    DocumentClassifier,
    drop_low_quality,
    score_quality,
    train_classifier,
)
from tests.llm.support import (
    assert_rows,
    write_corpus,
    prose,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import get_data_folder


@pytest.fixture
def site():
    return col("source"), col("lang")


@pytest.fixture
def by_length():
    """Return a classifier that gives an n-word text odds of 10 / n of being thin content."""
    weights = np.zeros((15, 1))
    weights[:2, 0] = np.log(10), -1
    return DocumentClassifier({"thin": np.zeros(0, np.int64)}, weights, (0.5,))


def test_predicts_held_out_labels(spark, site):
    docs, labels = (
        queries.read_table(spark, get_data_folder("sf0.1"), table)
        for table in ("documents", "labels")
    )
    classifier = train_classifier(docs, labels.where("doc_id % 4 > 0"))
    scored_df = score_quality(docs, classifier, *site).join(
        labels.where("doc_id % 4 = 0").toDF("doc_id", "good", "rude"), "doc_id"
    )
    rows = scored_df.toPandas()
    assert rows[(rows.good == 1) & (rows.rude == 0)].kept.mean() >= 0.99
    assert rows[rows.good == 0].kept.mean() <= 0.03
    assert rows[rows.rude == 1].kept.mean() <= 0.03


def test_site_prior_shifts_borderline_scores_more_for_larger_sites(
    spark, by_length, site
):
    def make_pages(host, path, n_words, count):
        return [("word " * n_words, path, host)] * count

    host_paths = [
        ("poor", "a"),
        ("tiny", "a"),
        ("new", "a"),
        ("rich", "a"),
        ("mixed", "poor"),
        ("mixed", "rich"),
    ]
    background = (
        make_pages("poor", "a", 1, 200)
        + make_pages("poor", "b", 1, 200)
        + make_pages("tiny", "a", 1, 1)
    )
    background += make_pages("rich", "a", 100, 200) + make_pages("rich", "b", 100, 200)
    background += make_pages("mixed", "poor", 1, 100) + make_pages(
        "mixed", "rich", 100, 100
    )
    borderline = [
        row
        for host, path in [*host_paths, ("poor", "new")]
        for row in make_pages(host, path, 10, 1)
    ]
    docs = make_table_df(
        spark,
        "documents",
        [(doc_id, *row) for doc_id, row in enumerate(borderline + background)],
    )
    poor, tiny, new, rich, poor_path, rich_path, new_path = sorted(
        score_quality(docs, by_length, *site).collect()
    )[:7]

    assert all(row.thin_text == pytest.approx(0.5) for row in (poor, tiny, new, rich))
    assert poor.thin > 0.85 > tiny.thin > new.thin + 0.02 and new.thin == pytest.approx(
        0.5, abs=0.01
    )
    assert poor_path.thin > 0.8 and rich_path.thin < 0.2 and new_path.thin > 0.8
    assert rich.kept and not poor.kept


def test_similar_sites_share_pooled_prior_and_threshold_is_inclusive(
    spark, by_length, site
):
    docs = make_table_df(
        spark,
        "documents",
        [(n, "word " * (1, 100)[n % 2], None, f"host{n % 7}") for n in range(100)],
    )
    scores = score_quality(docs, by_length, *site).collect()
    assert all(row.thin_prior == pytest.approx(0.5) for row in scores)
    assert (
        score_quality(docs, by_length, *site, max_probability=1.0)
        .where("NOT kept")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_labels(spark, site):
    low_quality_texts = [
        prose(seed).upper().replace(" ", "!! ") for seed in range(40, 60)
    ]
    rows = with_edge_case_rows([*map(prose, range(40)), *low_quality_texts])
    labels = [(n, int(n < 40), 0) for n in range(0, 60, 2)] + [
        (0, 1, 0),
        (3, None, None),
        (None, 0, 1),
        (999, 0, 1),
    ]
    docs = with_conflicting_columns(
        make_table_df(spark, "documents", rows),
        "kept",
        "toxic",
        "quality",
        "host",
        "faults",
    )
    classifier = train_classifier(
        docs, with_conflicting_columns(make_table_df(spark, "labels", labels), "text")
    )
    assert score_quality(docs, classifier, *site).count() == len(rows)

    filtered_df = drop_low_quality(docs, classifier, *site)
    texts = [row.text for row in filtered_df.collect()]
    assert filtered_df.columns == docs.columns and texts.count(prose(0)) == 2
    assert {*map(prose, range(-3, 40)), prose(-1, 90_000)} - {prose(-1)} <= set(texts)
    assert not {*low_quality_texts, None, ""} & set(texts)


def test_empty_labels_keep_non_blank_texts_and_empty_corpus_returns_no_rows(
    spark, tmp_path
):
    source = write_corpus(tmp_path / "a", documents=[(1, "!!!"), (2, " ")], labels=[])
    assert_rows(queries.quality_scores(spark, source), [(1, True), (2, False)])
    assert_rows(
        queries.quality_scores(
            spark, write_corpus(tmp_path / "b", documents=[], labels=[(1, 1, 0)])
        ),
        [],
    )
