"""Tests for MinHash near-duplicate clustering, using an all-pairs comparison as the reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.llm import near_duplicates, queries
from lapsewise.llm.components import connected_components
from lapsewise.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    run_plain_sql,
    write_corpus,
    generate_words,
    prose,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from tests.support import assert_same_rows, get_data_folder


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[src], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows):
    def build_shingles(words):
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, build_shingles(tokenize(text))) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    component_ids = find_connected_components(dict(shingle_sets), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def generate_near_duplicate_texts():
    """Generate copies near the similarity threshold, a chain of overlapping texts, and short texts sharing a footer."""
    rng, texts = random.Random(9), []
    for seed in range(4):
        original = generate_words(seed, 100)
        for _ in range(40):
            edit_positions = rng.sample(range(0, 100, 7), rng.randint(1, 4))
            texts.append(
                " ".join(
                    f"{word}{rng.randrange(2)}" if i in edit_positions else word
                    for i, word in enumerate(original)
                )
            )
    texts += [numbered_words(5 * step, 5 * step + 50) for step in range(40)]
    texts += [f"{prose(100 + seed, seed % 25)} {prose(99, 50)}" for seed in range(100)]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, tmp_path, like_a_cluster):
    boundary_texts = [numbered_words(1000, 1000 + n) for n in (34, 44)] + [
        numbered_words(2000, 2000 + n) for n in (34, 45)
    ]
    extra_edge_cases = [
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        EDGE_CASE_TEXTS[-1] + " more",
        None,
        "",
    ]
    rows = with_edge_case_rows(
        [*generate_near_duplicate_texts(), *boundary_texts, *extra_edge_cases]
    )
    assert_rows(
        queries.near_duplicate_components(
            spark, write_corpus(tmp_path, documents=rows)
        ),
        brute_force_near_duplicates(rows),
    )


def test_finds_all_duplicates_when_texts_share_one_bucket(spark, monkeypatch):
    def assign_single_bucket(distinct_df):
        return distinct_df.selectExpr(
            "set_key", "doc_id", "min(set_key) OVER () AS pivot"
        )

    monkeypatch.setattr(near_duplicates, "_bucket_members", assign_single_bucket)
    rows = list(
        enumerate(
            [
                *generate_near_duplicate_texts(),
                numbered_words(1000, 1034),
                numbered_words(1000, 1044),
            ]
        )
    )
    assert_rows(
        cluster_near_duplicates(make_table_df(spark, "documents", rows)),
        brute_force_near_duplicates(rows),
    )


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    words = generate_words(1, 150)
    edited_texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    ]
    shared_footer_texts = [
        f"{numbered_words(20 * n, 20 * n + 12)} {prose(2)}" for n in range(1500)
    ]
    pair_counts = []
    original_confirm = near_duplicates._confirm
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_confirm(pairs, *args),
    )
    clusters_df = cluster_near_duplicates(
        make_table_df(
            spark,
            "documents",
            enumerate([*edited_texts, *shared_footer_texts, *[prose(3)] * 1500]),
        )
    )
    assert clusters_df.filter("kept").count() == 1 + 1500 + 1
    assert sum(pair_counts) < 3000 * MinHash().bands


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        numbered_words(1000 * pair, 1000 * pair + n)
        for pair in range(500)
        for n in (64, 84)
    ]
    signatures = MinHash().sketch(pa.array(texts)).field("signature")
    minhashes = signatures.flatten().to_numpy().view(np.uint16).reshape(500, 2, -1)
    n_matches = (minhashes[:, 0] == minhashes[:, 1]).sum(axis=1)
    assert n_matches.mean() == pytest.approx(
        160 * 0.75, abs=1
    ) and n_matches.std() == pytest.approx(30**0.5, rel=0.15)
    assert n_matches.min() > MinHash().least_agreement() > 80


def test_connected_components_on_long_path_and_random_edges(spark):
    rng = random.Random(10)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)),
    ]
    components_df = connected_components(
        spark.createDataFrame(
            [*edges, *edges[:5], (500, 500), (501, None)], "a long, b long"
        )
    )
    assert_rows(
        components_df,
        [
            pair
            for pair in find_connected_components(range(-100, 400), edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1).upper()[:-1]),
        (3, prose(1)),
        (4, None),
        (5, None),
        (None, prose(1)),
    ]
    docs = with_conflicting_columns(
        make_table_df(spark, "documents", rows),
        "kept",
        "row",
        "set_key",
        "component_id",
    )
    docs = docs.select(
        "text", *(f"`{name}`" for name in docs.columns if name != "text")
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [
            (doc_id,)
            for doc_id, _, _, is_kept in set(brute_force_near_duplicates(rows))
            if is_kept
        ],
    )


def test_report_matches_plain_sql(spark):
    source = get_data_folder("sf0.01")
    assert_same_rows(
        queries.near_duplicate_components(spark, source),
        run_plain_sql("near_duplicate_components", source, "documents"),
    )


def test_empty_corpus(spark, tmp_path):
    assert_rows(
        queries.near_duplicate_components(spark, write_corpus(tmp_path, documents=[])),
        [],
    )
