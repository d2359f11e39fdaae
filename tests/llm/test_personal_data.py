"""Tests for anchor-based PII detection, using regexes as the reference. All addresses and numbers are fictitious."""

from __future__ import annotations

import random
import re

import pytest

from lapsewise.llm import queries
from lapsewise.llm.personal_data import (
    Scanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    assert_rows,
    write_corpus,
    summarize_spans,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(number):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_fuzz_texts(n):
    rng = random.Random(1)
    parts = [
        "@",
        "a",
        "b.c",
        ".",
        "..",
        "-",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "0",
        "25",
        "256",
        "1.2",
        ".3.4",
        "😀",
        "٣",
        "\n",
    ]
    parts += ["4111 1111", "1111-1111", "555 0100", "x@example.org"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(n)]


def test_scanner_matches_reference_regexes():
    scanner, kinds_seen = Scanner(), set()
    for text in generate_fuzz_texts(20_000):
        expected = find_expected_pii_spans(text)
        assert {span for span in scanner.spans(text) if span[0] in PATTERNS} == set(
            expected
        ), text
        kinds_seen.update(kind for kind, _, _ in expected)
    assert kinds_seen == PATTERNS.keys()


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("write to jo [at] example [dot] org.", "write to [MASKED_EMAIL]."),
        ("mailto:jo%40example.org", "mailto:[MASKED_EMAIL]"),
        ("from 2001:db8::8a2e:370:7334: hello", "from [IPV6]: hello"),
        ("see ftp://jo:hunter2@localhost/files", "see ftp://[LOGIN]@localhost/files"),
        ("at 221B Made Up Street, then left", "at [STREET], then left"),
        (
            "Phone: (555) 010-0199, tel:5550100199",
            "Phone: [LOCAL_PHONE], tel:[LOCAL_PHONE]",
        ),
        ("IBAN GB82 WEST 1234 5698 7654 32 please", "IBAN [IBAN] please"),
        ("my SSN is 078-05-1120", "my SSN is [NATIONAL_ID]"),
        ("Account no. 0012-3456", "Account no. [ACCOUNT]"),
        ("10.0.0.1@example.org and +4222 2222 2222 2", "[EMAIL] and [PHONE]"),
    ],
)
def test_redacts_contextual_pii_and_merges_overlapping_spans(text, redacted):
    assert Scanner().redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "std::vector, a[1::2] and 12:30:45",
        "IBAN GB82 WEST 1234 5698 7654 33, SSN 000-12-3456",
        "the hotel 5550100199 has an account of 12 guests on Main Street",
        "4111 1111 1111 1112 at 1.2.3.256, https://example.org/@home",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert Scanner().spans(text) == []


def test_report_handles_edge_case_rows_and_breaks_ties_by_kind(spark, tmp_path):
    rows = with_edge_case_rows(
        [
            "😀 10.0.0.1@example.org",
            "1 " * 300_000 + "x jo@example.org",
            *generate_fuzz_texts(300),
        ]
    )

    def build_expected_row(doc_id, text):
        spans = find_expected_pii_spans(text)
        return doc_id, *summarize_spans(spans, list(PATTERNS))

    report = queries.personal_data(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(report, [build_expected_row(*row) for row in rows])
    assert report.filter("doc_id = 0").first()["spans"] == "email:2:22,ip:2:10"


def test_preserves_other_columns_and_null_text(spark):
    docs = with_conflicting_columns(
        make_table_df(spark, "documents", [(1, "jo@example.org!"), (2, None)]), "spans"
    )
    assert [(row.text, row.spans) for row in redact_personal_data(docs).collect()] == [
        ("[EMAIL]!", {"own": 1}),
        (None, {"own": 1}),
    ]
    pii_df = find_personal_data(docs)
    assert pii_df.columns == docs.columns and [
        row.spans for row in pii_df.collect()
    ] == [[("email", 0, 14)], []]


def test_empty_corpus(spark, tmp_path):
    assert_rows(queries.personal_data(spark, write_corpus(tmp_path, documents=[])), [])
