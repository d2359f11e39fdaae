"""Tests that the compiled transducers match the ``tokenizers`` library."""

from __future__ import annotations

import random
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lapsewise.llm import queries
from lapsewise.llm.token_counts import CompiledTokenizer, count_tokens
from lapsewise.llm.transducers import MergeTransducer, SplitTransducer, Symbol
from tests.llm.support import (
    assert_rows,
    write_corpus,
    prose,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def compiled(tokenizer_file):
    return CompiledTokenizer(tokenizer_file)


def assert_same_counts(compiled, library, texts):
    expected = [
        len(encoding)
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert compiled.count(pa.array(texts)).tolist() == expected


def test_counts_match_for_contractions_whitespace_and_special_tokens(compiled, library):
    rng = random.Random(5)
    parts = [
        *"'stmdrvelaé1²!= \n\t\x00\x1c\x85\xa0\u3000中😀",
        "'re",
        "'ll",
        "  ",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    assert_same_counts(
        compiled,
        library,
        ["".join(rng.choices(parts, k=n % 30)) for n in range(20_000)],
    )


def test_counts_match_for_full_vocabulary_with_state_cache_eviction(
    compiled, library, monkeypatch
):
    monkeypatch.setattr(MergeTransducer, "MAX_STATES", 2000)
    ids = random.Random(6).sample(range(compiled.n_ids), compiled.n_ids)
    texts = [library.decode(ids[start : start + 4]) for start in range(0, len(ids), 4)]
    for batch in (texts, [text.replace(" ", "") for text in texts[:3000]]):
        assert_same_counts(compiled, library, batch)


def test_state_maps_compose_for_pretokens_spanning_many_chunks(compiled, library):
    letters = "".join(random.Random(7).choices("abcdefgh", k=20_000))
    runs = [
        prefix + unit * n
        for prefix in ("", " ", "b")
        for unit in ("a", "=", " ", "\n", "0", "漢字")
        for n in (64, 65, 1001)
    ]
    assert_same_counts(compiled, library, [letters, *runs])


def test_character_classes_match_library_for_all_code_points(library):
    symbols = SplitTransducer().symbols.clip(max=Symbol.LETTER).tolist()
    code_points = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    for symbol in (Symbol.SPACE, Symbol.OTHER, Symbol.DIGIT, Symbol.LETTER):
        run = "".join(
            chr(code_point)
            for code_point in code_points
            if symbols[code_point] == symbol
        )
        assert len(library.pre_tokenizer.pre_tokenize_str(run)) == 1


def test_subword_ids_decode_to_original_text(compiled, library):
    texts = [prose(1), "", "x" * 1000 + " <|endoftext|>", "😀\n"]
    ids, offsets = compiled.subword_ids(pa.array(texts))
    assert [
        library.decode(ids[start:end].tolist())
        for start, end in zip(offsets, offsets[1:])
    ] == texts
    assert ids[: offsets[1]].tolist() == library.encode(texts[0]).ids


def test_report_handles_edge_case_rows_and_token_limit_boundary(
    spark, tmp_path, library
):
    rows = with_edge_case_rows([" a" * 1024, " a" * 1025])

    def build_expected_row(doc_id, text):
        n_tokens = len(library.encode(text or "", add_special_tokens=False))
        return doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024

    assert_rows(
        queries.token_counts(spark, write_corpus(tmp_path, documents=rows)),
        [build_expected_row(*row) for row in rows],
    )


def test_handles_conflicting_columns_and_empty_input(spark, tokenizer_file):
    docs = with_conflicting_columns(
        make_table_df(spark, "documents", [(1, "Hello world")]), "n_tokens"
    )
    assert [
        (row.n_tokens, row.key) for row in count_tokens(docs, tokenizer_file).collect()
    ] == [(2, {"own": 1})]
    assert_rows(count_tokens(make_table_df(spark, "documents", []), tokenizer_file), [])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        CompiledTokenizer(queries.tokenizer_file(queries.WORD_TOKENIZER))
