"""Compute exact token counts, without materializing tokens, using a tokenizer compiled to finite-state transducers."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from lapsewise.llm.arrays import expand_run_indices, counts_to_offsets
from lapsewise.llm.columns import text_or_empty
from lapsewise.llm.frames import share, make_text_udf
from lapsewise.llm.transducers import MergeTransducer, SplitTransducer, Symbol

CHUNK_BYTES = 64


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``; both are 0 for a null or empty text.

    Counts match the tokenizers library for byte-level BPE with no special tokens added. A special token in the text
    counts as one token. The file is read on the driver, and other tokenizer types raise ``ValueError``.
    """
    tokenizer = share(docs.sparkSession, CompiledTokenizer(tokenizer_file))
    count_udf = make_text_udf(
        docs.sparkSession, lambda texts: pa.array(tokenizer.value.count(texts)), "long"
    )
    return docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": count_udf("text"),
        }
    )


class CompiledTokenizer:
    """A tokenizer file compiled into split and merge transducers that process batches of texts."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        model = config["model"]
        char_to_byte = _byte_level_char_map()

        def to_bytes(token: str) -> bytes:
            return token.translate(char_to_byte).encode("latin-1", "replace")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        vocabulary = {
            to_bytes(token): token_id for token, token_id in model["vocab"].items()
        }
        self._merger = MergeTransducer(
            vocabulary, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )
        self._splitter = SplitTransducer()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.n_ids = int(self._merger.ids.max()) + 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments = [self._specials.split(text or "") for text in texts.to_pylist()]
        data, starts, lengths, piece_offsets = self._pieces(
            [segment for parts in segments for segment in parts]
        )
        token_offsets = counts_to_offsets(self._count_pieces(data, starts, lengths))
        segment_offsets = counts_to_offsets([len(parts) for parts in segments])
        return (
            np.diff(token_offsets[piece_offsets[segment_offsets]])
            + np.diff(segment_offsets)
            - 1
        )

    def subword_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them.

        The encoding is lossless. It differs from the original tokenizer only in that special tokens are treated as
        ordinary text, and pieces longer than ``CHUNK_BYTES`` are encoded in chunks.
        """
        merger = self._merger
        data, starts, lengths, piece_offsets = self._pieces(
            [text or "" for text in texts.to_pylist()]
        )
        text_starts = np.append(starts, len(data))[piece_offsets]
        starts, lengths, _ = _split_into_chunks(starts, lengths)
        state_trace = np.empty(len(data), np.int32)
        is_token_end = np.zeros(len(data), np.bool_)
        merger.run(
            data, starts, lengths, np.full(len(starts), merger.START), state_trace
        )
        # Backtrack: the state at a token's last byte identifies the token, whose length gives the previous token's end.
        ends = starts + lengths - 1
        token_lengths = merger.last_lengths()
        while len(ends):
            is_token_end[ends] = True
            ends -= token_lengths.take(state_trace.take(ends))
            active = np.flatnonzero(ends >= starts)
            starts = starts.take(active)
            ends = ends.take(active)
        positions = np.flatnonzero(is_token_end)
        return merger.ids.take(
            merger.last_token.take(state_trace.take(positions))
        ), np.searchsorted(positions, text_starts)

    def _pieces(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize texts. Return the UTF-8 bytes, each piece's start and length, and each text's piece offset."""
        self._merger.prepare()
        joined = "\n".join(["", *texts, ""])
        symbols = self._splitter.symbols.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        )
        text_boundaries = counts_to_offsets([len(text) + 1 for text in texts])
        symbols[text_boundaries] = Symbol.BREAK
        char_offsets = self._splitter.piece_starts(symbols)
        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80).take(char_offsets)
        is_text = symbols.take(char_offsets[:-1]) != Symbol.BREAK
        piece_offsets = np.searchsorted(char_offsets, text_boundaries) - np.arange(
            len(text_boundaries)
        )
        return (
            data,
            byte_offsets[:-1][is_text],
            np.diff(byte_offsets)[is_text],
            piece_offsets,
        )

    def _count_pieces(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count each piece's tokens by composing the state transition maps of its chunks.

        Each map takes a chunk's start state to its end state and emitted token count. Entries are needed only for the
        previous chunk's possible end states, which are few because the state depends only on recent input.
        """
        merger = self._merger
        starts, lengths, chunk_offsets = _split_into_chunks(starts, lengths)
        is_last = np.zeros(len(starts), np.bool_)
        is_last[chunk_offsets[1:] - 1] = True
        chunks = np.arange(len(starts))
        states = np.full(len(starts), merger.START)
        entry_indices: dict[tuple[int, int], int] = {}
        token_counts = [np.zeros(0, np.int64)]
        successors = [np.zeros(0, np.int64)]
        while len(chunks):
            states, counts = merger.run(data, starts[chunks], lengths[chunks], states)
            token_counts.append(counts + is_last[chunks] * merger.pending.take(states))
            successors.append(np.full(len(chunks), -1))
            worklist = []
            for index in np.flatnonzero(~is_last[chunks]).tolist():
                entry = int(chunks[index]) + 1, int(states[index])
                if entry not in entry_indices:
                    entry_indices[entry] = len(starts) + len(entry_indices)
                    worklist.append(entry)
                successors[-1][index] = entry_indices[entry]
            chunks, states = np.array(worklist, np.int64).reshape(-1, 2).T
        return _parallel_suffix_scan(
            np.concatenate(token_counts), np.concatenate(successors)
        )[chunk_offsets[:-1]]


def _split_into_chunks(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split long pieces into chunks. Return the chunks' starts and lengths, and each piece's chunk offset."""
    if lengths.max(initial=0) <= CHUNK_BYTES:
        return starts, lengths, np.arange(len(starts) + 1)
    counts = -(-lengths // CHUNK_BYTES)
    pieces, chunk_indices = expand_run_indices(counts)
    byte_offsets = chunk_indices * CHUNK_BYTES
    return (
        starts[pieces] + byte_offsets,
        np.minimum(lengths[pieces] - byte_offsets, CHUNK_BYTES),
        counts_to_offsets(counts),
    )


def _parallel_suffix_scan(
    token_counts: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    """Compute suffix sums of token counts in place by pointer jumping: each pass doubles the chunks an entry covers."""
    active = np.flatnonzero(successors >= 0)
    while len(active):
        token_counts[active] += token_counts[successors[active]]
        successors[active] = successors[successors[active]]
        active = active[successors[active] >= 0]
    return token_counts


def _byte_level_char_map() -> dict[int, int]:
    """Map code points from U+0100 upwards to the unprintable bytes they represent in byte-level vocabularies."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 256))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError("only a plain byte-level BPE tokenizer can be compiled")
