"""Batches of text as NumPy arrays: bytes, words and their hashes, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def build_byte_mask(allowed_bytes: bytes) -> bytes:
    """Return a ``bytes.translate`` table that maps ``allowed_bytes`` to 1 and all other bytes to 0."""
    return bytes(byte in allowed_bytes for byte in range(256))


NON_WHITESPACE_MASK = bytes(
    byte not in string.whitespace.encode() for byte in range(256)
)
ALPHANUMERIC_MASK = build_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

# The multipliers of the SplitMix64 generator and its finalizer.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of ``data`` to 64 bits in 8-byte blocks. Requires 7 bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_blocks = (lengths[long_spans] - 1) >> 3
        span_ids, block_indices = expand_run_indices(n_tail_blocks)
        span_ids = long_spans[span_ids]
        offsets = 8 * (block_indices + 1)
        tail_blocks = (
            blocks[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail_blocks) + offsets.astype(np.uint64)),
            counts_to_offsets(n_tail_blocks)[:-1],
        )
    return mix64(hashes)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, with A-Z lower-cased. Text i has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_mask: bytes = NON_WHITESPACE_MASK) -> WordBatch:
        """Split texts into maximal runs of bytes in ``byte_mask``, a ``build_byte_mask`` table that excludes spaces."""
        rows = encode_utf8(texts)
        data = b" ".join([b"", *rows, b" " * 8]).lower()
        is_word_byte = np.frombuffer(data.translate(byte_mask), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        offsets = np.searchsorted(
            starts, counts_to_offsets([len(row) + 1 for row in rows])
        )
        return cls(data, starts, ends, hash_spans(data, starts, ends - starts), offsets)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the ``width``-word shingle at each word, truncated at the end of its text, and flag full-width ones."""
        words_remaining = np.repeat(self.offsets[1:], self.counts()) - np.arange(
            len(self.hashes)
        )
        hashes = self.hashes.copy()
        for distance in range(1, width):
            extended_hashes = hashes[:-distance] * _GOLDEN + self.hashes[distance:]
            np.copyto(
                hashes[:-distance],
                extended_hashes,
                where=words_remaining[:-distance] > distance,
            )
        return hashes, words_remaining >= width
