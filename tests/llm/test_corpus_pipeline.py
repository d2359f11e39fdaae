"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lapsewise.llm import queries
from lapsewise.llm.frames import materialize
from tests.llm.support import write_corpus, prose, with_conflicting_columns

CLEAN_DOCS = [
    *((doc_id, prose(doc_id)) for doc_id in range(40)),
    (40, prose(40, 90_000)),
    (None, prose(41)),
]
LOW_QUALITY_DOCS = [
    (doc_id, prose(doc_id).replace(" ", "### ")) for doc_id in range(50, 70)
] + [(70, None), (71, "")]
DUPLICATE_DOCS = [CLEAN_DOCS[0], (80, prose(1)), (81, f"{prose(2)} More.")]
CONTAMINATED_DOCS = [(90, f"{prose(90)}\n{prose(91, 20)}")]
PII_DOC = (95, f"{prose(95)} Ask jo@example.org now.")
LABELS = [(doc_id, int(doc_id < 50), 0) for doc_id in range(0, 70, 2)]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        PII_DOC,
    ]
    source = write_corpus(
        tmp_path, documents=rows, labels=LABELS, benchmark=[(1, prose(91, 20))]
    )
    docs = with_conflicting_columns(
        queries.read_table(spark, source, "documents"), "kept", "spans", "contaminated"
    )
    input_columns = docs.columns
    redacted_doc = (95, PII_DOC[1].replace("jo@example.org", "[EMAIL]"))
    expected_by_stage = [
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, PII_DOC],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, PII_DOC],
        [*CLEAN_DOCS, PII_DOC],
        [*CLEAN_DOCS, redacted_doc],
        [*CLEAN_DOCS, redacted_doc],
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, source))
        assert sorted(
            map(tuple, docs.select("doc_id", "text").collect()), key=str
        ) == sorted(expected, key=str), name

    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    for row in docs.collect():
        assert (row.token_ids, row.n_chars, row.kept) == (
            tokenizer.encode(row.text).ids,
            len(row.text),
            {"own": 1},
        )


@pytest.mark.parametrize("documents", [[], [(None, None)]])
def test_returns_no_rows_without_valid_documents(spark, tmp_path, documents):
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=documents, labels=[], benchmark=[])
    )
    assert result.isEmpty() and "token_ids" in result.columns
