"""Tests for chunked BPE encoding, using the tokenizers library as the reference."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from lapsewise.llm import chunked_bpe, queries
from lapsewise.llm.chunked_bpe import (
    TokenizerCodec,
    split_content_defined_chunks,
    decode_documents,
    encode_documents,
    encode_shared_chunks,
)
from lapsewise.llm.frames import share
from tests.llm.support import (
    assert_rows,
    write_corpus,
    prose,
    sha256,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
)

SHARED_PASSAGE = prose(0, 1200)
OVERLAPPING_TEXTS = [
    f"{prose(seed, seed)} {SHARED_PASSAGE} {prose(-seed)}" for seed in range(1, 9)
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage_chunks, *chunks_per_text = split_content_defined_chunks(
        pa.array([SHARED_PASSAGE, *OVERLAPPING_TEXTS])
    )
    assert len(passage_chunks) > 8
    for chunks, text in zip(chunks_per_text, OVERLAPPING_TEXTS):
        assert "".join(chunk.decode() for chunk in chunks) == text and set(
            passage_chunks[2:-1]
        ) <= set(chunks)


def test_encoding_matches_reference_for_arbitrary_chunk_boundaries(
    tokenizer_file, library, monkeypatch
):
    monkeypatch.setattr(chunked_bpe, "CUT_BITS", 2)
    monkeypatch.setattr(chunked_bpe, "MIN_CHUNK_BYTES", 1)
    rng = random.Random(8)
    parts = [
        *"'stlΣİé1!  \n\t\x0b\x00\x1c\x85\xa0\u0301\u1100\u1161😀",
        "'re",
        "The",
        "ing",
        "<|endoftext|>",
        "<|START",
    ]
    texts = ["".join(rng.choices(parts, k=n % 60)) for n in range(5000)]
    expected = [
        encoding.ids
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert (
        TokenizerCodec(tokenizer_file).encode(pa.array(texts), {}).to_pylist()
        == expected
    )


def test_repeated_chunks_are_cached_and_not_reencoded(
    spark, tokenizer_file, monkeypatch
):
    docs = make_table_df(spark, "documents", enumerate(OVERLAPPING_TEXTS)).repartition(
        4
    )
    codec = TokenizerCodec(tokenizer_file)
    chunk_cache = encode_shared_chunks(docs, share(spark, codec), limit=1000)
    counts = Counter(
        chunk
        for chunks in split_content_defined_chunks(pa.array(OVERLAPPING_TEXTS))
        for chunk in chunks
    )
    repeated_chunks = {
        chunk
        for chunk, n in counts.items()
        if n > 1 and len(chunk) <= chunked_bpe.MAX_SHARED_CHUNK_BYTES
    }
    assert (
        chunk_cache.keys() == set(map(xxhash.xxh3_128_digest, repeated_chunks)) != set()
    )

    encoder_inputs = set()
    original_encode = codec.encode_alone
    monkeypatch.setattr(
        codec,
        "encode_alone",
        lambda text: encoder_inputs.add(text) or original_encode(text),
    )
    codec.encode(pa.array(OVERLAPPING_TEXTS), chunk_cache)
    assert encoder_inputs and not encoder_inputs & repeated_chunks


def test_report_matches_reference_on_edge_case_rows(spark, tmp_path, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )

    rows = with_edge_case_rows(OVERLAPPING_TEXTS)
    assert_rows(
        queries.bpe_round_trip(spark, write_corpus(tmp_path, documents=rows)),
        [build_expected_row(*row) for row in rows],
    )


def test_small_chunk_cache_preserves_token_ids_and_other_columns(
    spark, tokenizer_file, library
):
    docs = with_conflicting_columns(
        make_table_df(spark, "documents", enumerate(OVERLAPPING_TEXTS)),
        "token_ids",
        "decoded",
        "chunk",
    )
    for row in encode_documents(docs, tokenizer_file, max_shared_chunks=2).collect():
        assert row.token_ids == library.encode(
            row.text
        ).ids and row.decoded == row.chunk == {"own": 1}


def test_decodes_stored_token_ids(spark, tokenizer_file, library):
    ids = library.encode("Hi <|endoftext|>").ids
    encoded_df = spark.createDataFrame(
        [(1, ids), (2, None), (3, [None, -1, 10**6, ids[0]])],
        "id int, token_ids array<int>",
    )
    decoded_df = decode_documents(encoded_df, tokenizer_file).select("id", "decoded")
    assert_rows(decoded_df, [(1, "hi</w> <|endoftext|>"), (2, ""), (3, "hi</w>")])


def test_empty_corpus(spark, tmp_path):
    assert_rows(queries.bpe_round_trip(spark, write_corpus(tmp_path, documents=[])), [])


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TokenizerCodec(queries.tokenizer_file(queries.BYTE_TOKENIZER))
