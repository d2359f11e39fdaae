"""Tests for the prefix-filtered decontamination join, using a brute-force n-gram lookup as the reference."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lapsewise.llm import decontamination, queries
from lapsewise.llm.decontamination import (
    ContaminationRule,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    run_plain_sql,
    write_corpus,
    prose,
    sha256,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from tests.support import assert_same_rows, get_data_folder

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return "".join(rng.choice(["a ", "A, ", "é-", "é\n"]) for _ in range(n_words))


BENCHMARK_ITEMS = [(n, generate_text(-n, n)) for n in range(6, 20)] + [
    (2, "One"),
    (30, "é a É"),
    (None, "it s"),
    (31, None),
    (32, "?!"),
]
BENCHMARK_ITEMS += [(100, EDGE_CASE_TEXTS[-1][-200:]), (100, "nul"), BENCHMARK_ITEMS[0]]


def test_report_handles_edge_case_rows_and_benchmark_items(
    spark, tmp_path, like_a_cluster
):
    rows = with_edge_case_rows(
        [
            "one" + " x" * 19,
            "one" + " x" * 20,
            "é a É",
            *(generate_text(seed, seed % 60) for seed in range(300)),
        ]
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(matched_ids),
            sha256(",".join(sorted(map(str, matched_ids)))),
            contaminated,
        )
        for doc_id, n_words, hit_positions, matched_ids, contaminated in brute_force_contamination(
            rows, BENCHMARK_ITEMS
        )
    ]
    assert [row[-1] for row in expected[:3]] == [True, False, True]
    assert_rows(
        queries.benchmark_contamination(
            spark, write_corpus(tmp_path, documents=rows, benchmark=BENCHMARK_ITEMS)
        ),
        expected,
    )


@pytest.mark.parametrize(("shingle", "bitmap_bits"), [(1, 26), (20, 26), (4, 6)])
def test_overlap_is_independent_of_shingle_size_and_bitmap_saturation(
    spark, monkeypatch, shingle, bitmap_bits
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    rows = [(seed, generate_text(seed, seed)) for seed in range(60)]
    overlap_df = compute_benchmark_overlap(
        make_table_df(spark, "documents", rows),
        make_table_df(spark, "benchmark", BENCHMARK_ITEMS),
        ContaminationRule(shingle=shingle),
    )
    assert sorted(map(tuple, overlap_df.collect())) == list(
        brute_force_contamination(rows, BENCHMARK_ITEMS)
    )


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, prose(1)),
        (1, prose(2)),
        (None, prose(1)),
        (None, prose(3)),
        (2, None),
        (3, prose(4)),
        (3, prose(4)),
    ]
    docs = with_conflicting_columns(
        make_table_df(spark, "documents", rows), "contaminated", "item_id"
    )
    clean_df = drop_contaminated(
        docs,
        with_conflicting_columns(
            make_table_df(spark, "benchmark", [(1, prose(1, 20))]), "doc_id"
        ),
    )
    assert clean_df.columns == docs.columns
    assert_rows(clean_df, [row for row in rows if row[1] != prose(1)])


def test_report_matches_plain_sql(spark):
    source = get_data_folder("sf0.01")
    expected = run_plain_sql(
        "benchmark_contamination", source, "documents", "benchmark"
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, source), expected)


def test_empty_corpus_or_benchmark(spark, tmp_path):
    assert_rows(
        queries.benchmark_contamination(
            spark, write_corpus(tmp_path / "a", documents=[], benchmark=BENCHMARK_ITEMS)
        ),
        [],
    )
    source = write_corpus(tmp_path / "b", documents=[(1, "two words")], benchmark=[])
    assert_rows(
        queries.benchmark_contamination(spark, source),
        [(1, 2, 0, 0, sha256(""), False)],
    )
