"""BPE encoding that caches the token ids of text shared between documents.

A rolling hash splits texts into content-defined chunks, so a passage gets the same boundaries wherever it appears.
Spark counts chunks across the corpus and encodes the repeated ones once. Each document is then assembled from its
chunks' ids. A boundary may fall inside a word, so the text around it is re-encoded, expanding until both sides match.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc
from tokenizers import Tokenizer

from lapsewise.llm.arrays import (
    list_array,
    mix64,
    counts_to_offsets,
    struct_array,
    encode_utf8,
)
from lapsewise.llm.frames import count_values, share, make_text_udf, text_slices

HASH_WINDOW = 16
CUT_BITS = 8
MIN_CHUNK_BYTES = 32
MAX_SHARED_CHUNK_BYTES = 1024
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 64

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_ROLLING_BASE = 0x01000193
_FIRST_WORD = re.compile(rb"\S*")


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    max_shared_chunks: int = 100_000,
) -> DataFrame:
    """Add ``token_ids`` and, with ``decode``, the text ``decoded`` from them. Null or empty text produces no ids.

    Both match the tokenizers library's output without added tokens, truncation or padding. The tokenizer must drop
    whitespace between words. Tasks cache the ``max_shared_chunks`` most frequent repeated chunks (at most 1 KB each)
    and encode the rest locally, so the limit affects performance but never the result.
    """
    spark = docs.sparkSession
    codec = share(spark, TokenizerCodec(tokenizer_file))
    chunk_cache = share(spark, encode_shared_chunks(docs, codec, max_shared_chunks))

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts, chunk_cache.value)
        return (
            struct_array(token_ids=ids, decoded=codec.value.decode(ids))
            if decode
            else ids
        )

    return_type = (
        "struct<token_ids array<int>, decoded string>" if decode else "array<int>"
    )
    encoded_docs = docs.withColumn(
        "token_ids", make_text_udf(spark, encode, return_type)("text")
    )
    if decode:
        return encoded_docs.withColumns(
            {name: col("token_ids")[name] for name in ("token_ids", "decoded")}
        )
    return encoded_docs


def decode_documents(encoded_docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the text ``decoded`` from ``token_ids``, including special tokens. Null and unknown ids are skipped."""
    codec = share(encoded_docs.sparkSession, TokenizerCodec(tokenizer_file))

    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    valid_ids = coalesce(
        F.filter("token_ids", lambda token_id: token_id >= 0), F.array()
    )
    return encoded_docs.withColumn("decoded", arrow_udf(decode, "string")(valid_ids))


def encode_shared_chunks(
    docs: DataFrame, codec: Broadcast, limit: int
) -> dict[bytes, bytes]:
    """Return the packed ids of the most frequent repeated chunks, keyed by 128-bit digest. Each is encoded once."""

    def hash_chunks(texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, _iter_shareable_chunks(texts)), np.uint64
        )

    top_counts = (
        count_values(docs, hash_chunks, "key")
        .filter("n > 1")
        .orderBy(desc("n"), "key")
        .limit(limit)
    )
    top_keys = share(
        docs.sparkSession, top_counts.toArrow()["key"].to_numpy().view(np.uint64)
    )

    def iter_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remaining_keys = set(top_keys.value.tolist())
        for batch in batches:
            chunks = (
                chunk
                for rows in text_slices(batch["text"])
                for chunk in _iter_shareable_chunks(batch["text"][rows])
            )
            matched_chunks = {
                key: chunk
                for chunk in chunks
                if (key := xxhash.xxh3_64_intdigest(chunk)) in remaining_keys
            }
            remaining_keys.difference_update(matched_chunks)
            yield pa.record_batch(
                [pa.array(matched_chunks.values(), pa.binary())], ["chunk"]
            )

    def encode(chunks: pa.Array) -> pa.Array:
        chunks = chunks.to_pylist()
        digests = map(xxhash.xxh3_128_digest, chunks)
        ids = map(codec.value.encode_alone, chunks)
        return struct_array(
            digest=pa.array(digests, pa.binary()), ids=pa.array(ids, pa.binary())
        )

    encode_udf = make_text_udf(
        docs.sparkSession, encode, "struct<digest binary, ids binary>"
    )
    chunks = (
        docs.select("text")
        .mapInArrow(iter_first_occurrences, "chunk binary")
        .distinct()
    )
    entries = (
        chunks.select(encode_udf("chunk").alias("entry")).select("entry.*").toArrow()
    )
    return dict(zip(entries["digest"].to_pylist(), entries["ids"].to_pylist()))


def split_content_defined_chunks(texts: pa.Array) -> list[list[bytes]]:
    """Split texts at character boundaries chosen by a rolling hash, skipping any too near the previous candidate."""
    rows = encode_utf8(texts)
    buffer = b"".join(rows)
    text_offsets = counts_to_offsets([len(row) for row in rows])
    data = np.frombuffer(buffer, np.uint8)
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < HASH_WINDOW:
        hashes[window_size:] += hashes[:-window_size] * np.uint32(
            pow(_ROLLING_BASE, window_size, 1 << 32)
        )
        window_size *= 2
    cut_points = np.flatnonzero(hashes < 1 << (32 - CUT_BITS))
    relative_offsets = (
        cut_points
        - text_offsets[np.searchsorted(text_offsets, cut_points, side="right") - 1]
    )
    cut_points = cut_points[
        (relative_offsets >= MIN_CHUNK_BYTES) & (data[cut_points] & 0xC0 != 0x80)
    ]
    boundaries = np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= MIN_CHUNK_BYTES], text_offsets
    )
    chunks = [
        buffer[start:end]
        for start, end in zip(boundaries.tolist(), boundaries[1:].tolist())
    ]
    first_chunk_indices = np.searchsorted(boundaries, text_offsets).tolist()
    return [
        chunks[start:end]
        for start, end in zip(first_chunk_indices, first_chunk_indices[1:])
    ]


def _iter_shareable_chunks(texts: pa.Array) -> Iterator[bytes]:
    return (
        chunk
        for chunks in split_content_defined_chunks(texts)
        for chunk in chunks
        if len(chunk) <= MAX_SHARED_CHUNK_BYTES
    )


class TokenizerCodec:
    """A tokenizer serialized as its JSON definition. Ids are packed as bytes for fast concatenation and comparison."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = self._load()
        self._packing = "H" if max(tokenizer.get_vocab().values()) < 1 << 16 else "I"
        cache = _WordTokenCache(tokenizer, self._packing)
        if any(
            cache[f"It's{space}9!".encode()] != cache[b"It's"] + cache[b"9!"]
            for space in string.whitespace
        ):
            raise ValueError("the tokenizer must drop white space between words")

    def encode_alone(self, text: bytes) -> bytes:
        """Encode a text fragment without its surrounding context."""
        return b"".join(map(self._words.__getitem__, text.split()))

    def encode(self, texts: pa.Array, chunk_cache: Mapping[bytes, bytes]) -> pa.Array:
        """Return the token ids of each text, reusing those in ``chunk_cache``."""
        packed_rows = [
            self._assemble(chunks, chunk_cache)
            for chunks in split_content_defined_chunks(texts)
        ]
        ids = np.frombuffer(b"".join(packed_rows), self._packing)
        return list_array(
            counts_to_offsets([len(row) for row in packed_rows]) // ids.itemsize,
            ids.astype(np.int32),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        tokenizer = self._words.tokenizer
        flat_ids = ids.flatten()
        if tokenizer.decoder is not None or (pc.max(flat_ids).as_py() or 0) >= len(
            self._spellings
        ):
            return pa.array(
                [
                    tokenizer.decode(row, skip_special_tokens=False)
                    for row in ids.to_pylist()
                ],
                pa.string(),
            )
        return pc.binary_join(
            list_array(
                counts_to_offsets(ids.value_lengths().to_numpy()),
                self._spellings.take(flat_ids),
            ),
            " ",
        )

    def _assemble(
        self, chunks: list[bytes], chunk_cache: Mapping[bytes, bytes]
    ) -> bytes:
        """Concatenate chunk ids, re-encoding each boundary up to a chunk whose ids match its first and last words."""
        parts, pending_text = [], []
        for chunk in chunks:
            head = _FIRST_WORD.match(chunk)[0]
            if len(head) < len(chunk):
                tail = b"" if chunk[-1:].isspace() else chunk.rsplit(None, 1)[-1]
                ids = chunk_cache.get(
                    xxhash.xxh3_128_digest(chunk)
                ) or self.encode_alone(chunk)
                head_ids = self._words[head]
                tail_ids = self._words[tail]
                if ids.startswith(head_ids) and ids.endswith(tail_ids):
                    parts += [
                        self.encode_alone(b"".join([*pending_text, head])),
                        ids[len(head_ids) : len(ids) - len(tail_ids)],
                    ]
                    pending_text, chunk = [], tail
            pending_text.append(chunk)
        return b"".join([*parts, self.encode_alone(b"".join(pending_text))])

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> _WordTokenCache:
        return _WordTokenCache(self._load(), self._packing)

    @cached_property
    def _spellings(self) -> pa.Array:
        tokenizer = self._words.tokenizer
        return pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
        )


class _WordTokenCache(dict):
    """A bounded cache of packed token ids by word. Encodes on a miss and is cleared when full."""

    def __init__(self, tokenizer: Tokenizer, typecode: str):
        self.tokenizer = tokenizer
        self._packing = typecode

    def __missing__(self, word: bytes) -> bytes:
        ids = array(
            self._packing,
            self.tokenizer.encode(word.decode(), add_special_tokens=False).ids,
        ).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids
