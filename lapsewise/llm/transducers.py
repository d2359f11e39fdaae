"""A byte-level BPE tokenizer compiled into two deterministic finite-state transducers.

``SplitTransducer`` splits text into pre-tokens (pieces), matching the tokenizer's split pattern. ``MergeTransducer``
consumes the bytes of a piece and emits the number of tokens finalized by each transition. Neither backtracks, so both
can be vectorized across all chunks of a batch.
"""

from __future__ import annotations

import sys
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from enum import IntEnum

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# BREAK separates texts. The letters in the contractions 's 't 'm 'd 're 've 'll have dedicated symbols.
Symbol = IntEnum(
    "Symbol", "BREAK BLANK SPACE APOSTROPHE OTHER DIGIT LETTER STMD RV E L", start=0
)
State = IntEnum(
    "State",
    "START BLANK SPACE OTHERS DIGITS LETTERS APOSTROPHE AWAITS_E AWAITS_L",
    start=0,
)
CUT_HERE, CUT_BEFORE_PREVIOUS = 1, 2


def _split_step(state: State, symbol: Symbol) -> tuple[State, int]:
    """Return the next state and the piece boundary flags after consuming ``symbol``."""
    new_piece_state = {
        Symbol.BREAK: State.START,
        Symbol.BLANK: State.BLANK,
        Symbol.SPACE: State.SPACE,
        Symbol.APOSTROPHE: State.APOSTROPHE,
        Symbol.OTHER: State.OTHERS,
        Symbol.DIGIT: State.DIGITS,
    }.get(symbol, State.LETTERS)
    run_state = State.OTHERS if new_piece_state == State.APOSTROPHE else new_piece_state
    if symbol == Symbol.BREAK or state == State.START:
        return new_piece_state, CUT_HERE
    if state in (State.BLANK, State.SPACE):
        if run_state in (State.BLANK, State.SPACE):
            return run_state, 0
        # Split off the last character of a whitespace run: a space joins the next piece, any other is its own piece.
        return (
            (run_state, CUT_BEFORE_PREVIOUS)
            if state == State.BLANK
            else (new_piece_state, CUT_BEFORE_PREVIOUS | CUT_HERE)
        )
    contractions = {
        (State.APOSTROPHE, Symbol.STMD): State.START,
        (State.APOSTROPHE, Symbol.RV): State.AWAITS_E,
        (State.APOSTROPHE, Symbol.L): State.AWAITS_L,
        (State.AWAITS_E, Symbol.E): State.START,
        (State.AWAITS_L, Symbol.L): State.START,
    }
    if (state, symbol) in contractions:
        return contractions[state, symbol], 0
    if state in (State.AWAITS_E, State.AWAITS_L):
        next_state, cut_flags = _split_step(State.LETTERS, symbol)
        return next_state, cut_flags | CUT_BEFORE_PREVIOUS
    return (
        (run_state, 0)
        if run_state == (State.OTHERS if state == State.APOSTROPHE else state)
        else (new_piece_state, CUT_HERE)
    )


def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to symbol."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    table = np.full(len(all_chars), Symbol.OTHER, np.uint8)
    for symbol, pattern in (
        (Symbol.SPACE, r"\p{White_Space}+"),
        (Symbol.DIGIT, r"\p{N}+"),
        (Symbol.LETTER, r"\p{L}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = symbol
    # Unicode versions differ between libraries, so defer to the tokenizer for recently added characters.
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for symbol, example in ((Symbol.DIGIT, "0"), (Symbol.LETTER, "a")):
        for character in map(chr, np.flatnonzero(table == symbol).tolist()):
            if (
                unicodedata.category(character) == "Cn"
                and len(pre_tokenize(example + character)) > 1
            ):
                table[ord(character)] = Symbol.OTHER
    letter_symbols = {
        "stmd": Symbol.STMD,
        "rv": Symbol.RV,
        "e": Symbol.E,
        "l": Symbol.L,
    }
    for characters, symbol in {
        " ": Symbol.BLANK,
        "'": Symbol.APOSTROPHE,
        **letter_symbols,
    }.items():
        table[[ord(character) for character in characters]] = symbol
    return table


class SplitTransducer:
    """Finite-state transducer for the pre-tokenizer's split pattern.

    Each chunk of text defines a transition map from input state to output state. There are only a few dozen distinct
    maps, so they are indexed and composed by table lookup. A prefix scan then computes the state at every character.
    """

    def __init__(self):
        self.symbols = _build_symbol_table()
        transitions = [
            [_split_step(state, symbol) for state in State] for symbol in Symbol
        ]
        symbol_maps = [
            tuple(int(next_state) for next_state, _ in row) for row in transitions
        ]
        maps = list(dict.fromkeys(symbol_maps))
        for first in maps:
            maps += {
                tuple(second[state] for state in first) for second in symbol_maps
            }.difference(maps)
        self._map_of_symbol = np.array(
            [maps.index(state_map) for state_map in symbol_maps], np.uint16
        )
        self._composed = np.array(
            [[maps.index(tuple(b[state] for state in a)) for b in maps] for a in maps],
            np.uint16,
        )
        self._cuts = np.array(
            [
                [row[prefix_map[State.START]][1] for row in transitions]
                for prefix_map in maps
            ],
            np.uint8,
        )

    def piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return each piece's start offset. ``symbols`` must start and end with BREAK, which forms its own piece."""
        prefix_maps = self._scan(self._map_of_symbol.take(symbols))
        cut_flags = self._cuts.take(
            prefix_maps[:-1] * np.uint16(len(Symbol)) + symbols[1:]
        )
        is_start = np.concatenate([[True], (cut_flags & CUT_HERE).view(np.bool_)])
        is_start[:-1] |= cut_flags >= CUT_BEFORE_PREVIOUS
        return np.flatnonzero(is_start)

    def _scan(self, maps: np.ndarray) -> np.ndarray:
        """Run an in-place prefix scan: compose adjacent maps, scan the pairs recursively, then fill even indices."""
        if len(maps) > 1:
            maps[1::2] = self._scan(self._compose(maps[:-1:2], maps[1::2]))
            maps[2::2] = self._compose(maps[1:-1:2], maps[2::2])
        return maps

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * np.uint16(len(self._composed)) + second)


class MergeTransducer:
    """Finite-state transducer for the BPE merges, built by subset construction.

    A token sequence matches the BPE output if and only if no merge applies across any two adjacent tokens. A state
    holds the candidate tokenizations of the bytes consumed so far. Each candidate tracks the current token prefix, its
    allowed completions (a bitmask over the sorted vocabulary), and the number of completed tokens not yet emitted.

    The state space is finite but large, so transitions are compiled lazily. Each transition table entry is
    ``256 * state + tokens emitted``, or 0 if not yet compiled.
    """

    START = 0
    MAX_STATES = 1 << 17

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        tokens = [
            *(bytes([byte]) for byte in range(256)),
            *(left + right for left, right in merges),
        ]
        ranks = {token: index for index, token in enumerate(tokens)}
        is_ordered = all(
            max(ranks.get(a, len(tokens)), ranks.get(b, len(tokens))) < ranks[a + b]
            for a, b in merges
        )
        if len(ranks) < len(tokens) or not is_ordered or max(map(len, tokens)) > 255:
            raise ValueError(
                "each token must come from one merge of earlier tokens, and have at most 255 bytes"
            )
        self._tokens = sorted(tokens)
        self.ids = np.array([vocabulary[token] for token in self._tokens], np.int32)
        self._lengths = np.array([len(token) for token in self._tokens])
        indices = {token: index for index, token in enumerate(self._tokens)}
        # Process merges in reverse. extensions[t] is a bitmask of tokens with t as their left end via those merges.
        extensions = [1] * len(tokens)
        self._last_merge = {}
        self._merges_across = defaultdict(list)
        for rank, (left, right) in reversed(list(enumerate(merges))):
            extensions[indices[left]] |= extensions[indices[left + right]] << (
                indices[left + right] - indices[left]
            )
            self._merges_across[indices[left], right[0]].append(
                (rank, indices[right], extensions[indices[right]])
            )
            self._last_merge[indices[left + right]] = rank, indices[right]
        self._states: list[tuple] = []

    def prepare(self) -> None:
        """Initialize the state cache, or reset it above ``MAX_STATES`` to bound memory. Call before each batch."""
        if not 0 < len(self._states) <= self.MAX_STATES:
            self._states, self._numbers = [()], {(): self.START}
            self._table = np.zeros(256 * 2 * self.MAX_STATES, np.int32)
            self.last_token, self.pending = np.zeros((2, 2 * self.MAX_STATES), np.int32)

    def run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
        state_trace: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process chunks of under 256 bytes in lockstep and return their final states and emitted token counts.

        If a chunk ends a piece, ``pending[state]`` tokens remain. ``state_trace`` records the state after each byte.
        """
        longest_first = np.argsort(~lengths.astype(np.uint8), kind="stable")
        positions = starts[longest_first]
        row_offsets = states[longest_first].astype(np.int64) << 8
        n_emitted = np.zeros(len(starts), np.int32)
        for n_active in len(starts) - np.cumsum(np.bincount(lengths))[:-1]:
            active_positions = positions[:n_active]
            entries = self._entries(
                row_offsets[:n_active] + data.take(active_positions)
            )
            n_emitted[:n_active] += entries & 255
            row_offsets[:n_active] = entries & ~255
            if state_trace is not None:
                state_trace[active_positions] = entries >> 8
            active_positions += 1
        results = np.empty((2, len(starts)), np.int64)
        results[0][longest_first], results[1][longest_first] = (
            row_offsets >> 8,
            n_emitted,
        )
        return results[0], results[1]

    def last_lengths(self) -> np.ndarray:
        """Return the byte length of ``last_token`` for each compiled state."""
        return self._lengths.take(self.last_token[: len(self._states)])

    def _entries(self, indices: np.ndarray) -> np.ndarray:
        entries = self._table.take(indices)
        if not entries.all():
            cache_misses = np.flatnonzero(entries == 0)
            for index in set(indices[cache_misses].tolist()):
                entry = self._compile(*divmod(index, 256))
                self._table[index] = entry
            entries[cache_misses] = self._table.take(indices[cache_misses])
        return entries

    def _compile(self, state: int, byte: int) -> int:
        symbol = bytes([byte])
        base_index = bisect_left(self._tokens, symbol)
        candidates = []
        for prefix, low, allowed_mask, n_completed in (
            *self._states[state],
            (
                b"",
                base_index,
                ~self._ruled_out(state, byte, base_index),
                int(self.pending[state]),
            ),
        ):
            prefix += symbol
            start = bisect_left(self._tokens, prefix, low)
            end = bisect_left(self._tokens, prefix + b"\xff" * 255, start)
            if allowed_mask := (allowed_mask >> (start - low)) & (
                (1 << (end - start)) - 1
            ):
                candidates.append((prefix, start, allowed_mask, n_completed))
        n_emitted = min(candidate[3] for candidate in candidates)
        return (
            256
            * self._number(
                tuple(
                    (*candidate[:3], candidate[3] - n_emitted)
                    for candidate in candidates
                )
            )
            + n_emitted
        )

    def _ruled_out(self, state: int, byte: int, base_index: int) -> int:
        """Return a bitmask of tokens starting with ``byte`` whose left end merges with the last token's right end."""
        mask = 0
        token = int(self.last_token[state]) if state != self.START else None
        rank_limit = len(self._tokens)
        while token is not None:
            for rank, right, extension_mask in self._merges_across.get(
                (token, byte), ()
            ):
                if rank < rank_limit:
                    mask |= extension_mask << (right - base_index)
            rank_limit, token = self._last_merge.get(token, (0, None))
        return mask

    def _number(self, candidates: tuple) -> int:
        state_id = self._numbers.setdefault(candidates, len(self._states))
        if state_id == len(self._states):
            if state_id == len(self.pending):
                self._table, self.last_token, self.pending = (
                    np.pad(values, (0, len(values)))
                    for values in (self._table, self.last_token, self.pending)
                )
            self._states.append(candidates)
            # Exactly one candidate is a complete tokenization of the bytes consumed so far.
            ((self.last_token[state_id], self.pending[state_id]),) = (
                (low, n_completed + 1)
                for prefix, low, allowed_mask, n_completed in candidates
                if allowed_mask & 1 and self._tokens[low] == prefix
            )
        return state_id
