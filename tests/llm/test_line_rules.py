"""Tests for line-level cleaning and its quality metrics, using pure-Python counts as the reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lapsewise.llm import queries
from lapsewise.llm.line_rules import LineRules, clean_lines
from tests.llm.support import (
    assert_rows,
    write_corpus,
    get_physical_plan,
    prose,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_line_stats(text, width=8):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def generate_repetitive_texts(n):
    rng = random.Random(2)
    return [
        "".join(rng.choices(["a ", "a\n", "A\t", "#😀\r\n"], [9, 3, 2, 1], k=size % 70))
        for size in range(n)
    ]


def test_metrics_match_reference_without_python_udfs_or_shuffle(spark, tmp_path):
    rows = with_edge_case_rows(
        [prose(1), "again and " * 60_000, *generate_repetitive_texts(300)]
    )
    report = queries.line_quality(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(
        report,
        [(doc_id, *compute_expected_line_stats(text or "")) for doc_id, text in rows],
    )
    assert report.where("base_failed AND kept").isEmpty()
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report))


@pytest.mark.parametrize("width", [1, 3, 13])
def test_counts_repeated_words_with_custom_window_width(spark, width):
    cleaned_df = clean_lines(
        make_table_df(spark, "documents", enumerate(generate_repetitive_texts(70))),
        LineRules(repeat_window=width),
    )
    assert all(
        row.n_repeat_words == compute_expected_line_stats(row.text, width)[4]
        for row in cleaned_df.collect()
    )


def test_removes_only_lines_that_fail_rules(spark):
    violations = {
        "Home | News | About us | Shop": "navigation",
        " - Sign in - ": "navigation",
        "© 2020 Made Up Ltd. All Rights Reserved.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win*** big$$$ today.": "punctuation",
    }
    valid_lines = [
        prose(1),
        "",
        "She said: “Come home.”",
        prose(2, 30)[:-1],
        f"{prose(3, 30)} The site uses cookies.",
    ]
    text = "\n".join([*valid_lines[:2], *violations, *valid_lines[2:]])
    docs = with_conflicting_columns(
        make_table_df(spark, "documents", [(1, text)]),
        "kept",
        "n_words",
        "lines",
        "lost_share",
    )
    (row,) = clean_lines(docs).collect()
    assert (row.cleaned_text, row.line_faults, row.kept) == (
        "\n".join(valid_lines),
        list(violations.values()),
        True,
    )
    assert row.lost_share == pytest.approx(
        len("".join(violations)) / len(text.replace("\n", ""))
    )
    assert row.words == row.lines == {"own": 1}


def test_keeps_document_when_at_most_half_is_removed(spark):
    line = prose(1, 30)
    docs = make_table_df(
        spark,
        "documents",
        [(extra, f"{line}\n{'x' * (len(line) + extra)}") for extra in (0, 1)]
        + [(2, None)],
    )
    assert_rows(
        clean_lines(docs).select("doc_id", "kept", "cleaned_text"),
        [(0, True, line), (1, False, line), (2, False, "")],
    )


def test_empty_corpus(spark, tmp_path):
    assert_rows(queries.line_quality(spark, write_corpus(tmp_path, documents=[])), [])
