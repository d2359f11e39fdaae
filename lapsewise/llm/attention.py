"""A small causal self-attention network over a fixed vocabulary, with batched forward and backward passes.

Each position attends to itself and to earlier ones, with a learned relative position bias. The next symbol is predicted
by a two-level hierarchical softmax (group, then member), which needs 2 * sqrt(n) logits instead of n.
"""

from __future__ import annotations

import math
from collections.abc import Hashable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# With hidden units between -1 and 1, weights within this limit keep every exponential finite in single precision.
WEIGHT_LIMIT = 4.0
SCORE_LIMIT = 30.0
# Batches are processed in chunks of this many positions so that the arrays fit in the CPU cache.
ROWS_PER_CHUNK = 1664
# Positions whose targets share a group are stacked in tiles, so that one batched matmul covers all groups.
TRAINING_TILE, SCORING_TILE = 32, 128
# exp2 is twice as fast as exp.
LOG2_E = math.log2(math.e)


class Weights(NamedTuple):
    """Views into one flat vector. ``query`` is the product of the usual query and key matrices."""

    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    groups: np.ndarray
    members: np.ndarray


class Tiles(NamedTuple):
    """Positions tiled by target group. ``slots`` maps each position to its row; the other rows are zero padding."""

    groups: np.ndarray
    hidden: np.ndarray
    members: np.ndarray
    slots: np.ndarray


class Workspace:
    """Named, cache-line-aligned buffers that are reused across batches. Not thread-safe."""

    CACHE_LINE = 64

    def __init__(self):
        self._buffers: dict[Hashable, np.ndarray] = {}

    def array(
        self, name: Hashable, shape: tuple[int, ...], dtype: np.dtype
    ) -> np.ndarray:
        """Return an uninitialized array. It may share memory with the previous array returned for ``name``."""
        n_bytes = math.prod(shape) * dtype.itemsize
        if name not in self._buffers or len(self._buffers[name]) < n_bytes:
            raw = np.empty(n_bytes + self.CACHE_LINE, np.uint8)
            self._buffers[name] = raw[-raw.ctypes.data % self.CACHE_LINE :]
        return np.ndarray(shape, dtype, self._buffers[name])


@dataclass(frozen=True)
class AttentionNetwork:
    """The network architecture: context length, hidden size and branching factor of the hierarchical softmax."""

    context: int = 16
    width: int = 16
    branches: int = 32

    @property
    def n_symbols(self) -> int:
        """Return the vocabulary size."""
        return self.branches**2

    def views(self, flat: np.ndarray) -> Weights:
        """Split a flat vector of weights or gradients into named views."""
        shapes = self._shapes()
        return Weights(
            *map(
                np.reshape,
                np.split(flat, np.cumsum([np.prod(shape) for shape in shapes])),
                shapes,
            )
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights whose predictions approximate the unigram distribution."""
        size = sum(np.prod(shape) for shape in self._shapes())
        flat = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        weights = self.views(flat)
        freqs_by_group = frequencies.reshape(self.branches, self.branches).T
        weights.distance[:] = -np.log1p(np.arange(self.context))
        for matrix, freqs in (
            (weights.groups, freqs_by_group.sum(axis=1)),
            (weights.members, freqs_by_group),
        ):
            log_ratios = np.log(freqs / freqs.max(axis=-1, keepdims=True))
            matrix[..., 0] = np.maximum(log_ratios + WEIGHT_LIMIT, -WEIGHT_LIMIT)
        return flat

    def log_probabilities(
        self,
        weights: Weights,
        windows: np.ndarray,
        positions: np.ndarray,
        targets: np.ndarray,
        prefix_len: int = 0,
    ) -> np.ndarray:
        """Return the natural log probability that each target follows its position in the flattened ``windows``.

        The first ``prefix_len`` symbols of each window are context only and are not counted in ``positions``.
        """
        hidden, padded = self._hidden(
            len(windows), self.context - prefix_len, weights.value.dtype
        )
        query = weights.query / self.width
        distance_factors = self._nearness(weights)[prefix_len:]
        for chunk in _chunk_slices(hidden):
            self._attend(
                weights, query, distance_factors, windows[chunk], hidden[chunk]
            )
        members = targets // self.branches
        tiles = self._tiles(
            padded, positions, targets - members * self.branches, members, SCORING_TILE
        )
        group_proj = _to_log2_projection(weights.groups)
        member_proj = _to_log2_projection(weights.members)
        log_probs = np.zeros(tiles.members.shape, hidden.dtype)
        groups = tiles.groups[:, None]
        for chunk in _chunk_slices(tiles.hidden):
            for proj, labels in (
                (group_proj, groups),
                (member_proj.take(tiles.groups[chunk], axis=0), tiles.members),
            ):
                exp_logits, totals, label_indices = self._odds(
                    tiles.hidden[chunk], proj, labels[chunk]
                )
                log_probs[chunk] += np.log(exp_logits.take(label_indices)) - np.log(
                    totals
                )
        return log_probs.take(tiles.slots).astype(float)

    def gradient(
        self, weights: Weights, windows: np.ndarray, targets: np.ndarray, grads: Weights
    ) -> None:
        """Write the gradient of the summed negative log-likelihood of ``targets`` (one per position) to ``grads``."""
        for grad in grads:
            grad.fill(0)
        hidden, padded = self._hidden(*windows.shape, weights.value.dtype)
        query = weights.query / self.width
        distance_factors = self._nearness(weights)
        chunks = _chunk_slices(hidden)
        windows, members = windows.astype(np.intp), targets // self.branches
        groups = targets - members * self.branches
        saved_activations = [
            self._attend(
                weights,
                query,
                distance_factors,
                windows[chunk],
                hidden[chunk],
                chunk.start,
            )
            for chunk in chunks
        ]

        tiles = self._tiles(
            padded,
            np.arange(targets.size),
            groups.ravel(),
            members.ravel(),
            TRAINING_TILE,
        )
        member_proj = _to_log2_projection(weights.members)
        group_one_hot = np.eye(self.branches, dtype=hidden.dtype)[:, tiles.groups]
        for chunk in _chunk_slices(tiles.hidden):
            tile_groups = tiles.groups[chunk]
            rows = tiles.hidden[chunk]
            d_logits = self._errors(
                rows, member_proj.take(tile_groups, axis=0), tiles.members[chunk]
            )
            tile_grads = (d_logits.swapaxes(1, 2) @ rows).reshape(len(tile_groups), -1)
            group_slice = slice(tile_groups[0], tile_groups[-1] + 1)
            grads.members[group_slice] += (
                group_one_hot[group_slice, chunk] @ tile_grads
            ).reshape(-1, self.branches, self.width)
            # These activations are no longer needed, so overwrite them with their gradient.
            np.matmul(d_logits, weights.members.take(tile_groups, axis=0), out=rows)

        group_proj = _to_log2_projection(weights.groups)
        slots = tiles.slots.reshape(targets.shape)
        for chunk, activations in zip(chunks, saved_activations):
            rows = _flatten_to_rows(hidden[chunk])
            d_hidden, scratch = self._space.array(
                "backward", (2, *rows.shape), rows.dtype
            )
            d_logits = self._errors(rows, group_proj, groups[chunk].ravel())
            grads.groups[:] += d_logits.T @ rows
            np.matmul(d_logits, weights.groups, out=d_hidden)
            d_hidden += _flatten_to_rows(tiles.hidden).take(
                slots[chunk].ravel(), axis=0, out=scratch, mode="clip"
            )
            d_hidden *= np.subtract(
                1, np.multiply(rows, rows, out=scratch), out=scratch
            )
            self._attend_backward(
                weights, query, windows[chunk], activations, d_hidden, scratch, grads
            )

    def _attend(
        self,
        weights: Weights,
        query: np.ndarray,
        distance_factors: np.ndarray,
        windows: np.ndarray,
        hidden: np.ndarray,
        buffer_key: int = 0,
    ) -> tuple[np.ndarray, ...]:
        """Fill ``hidden`` for the last positions of each window and return the activations for the backward pass."""
        get_buffer, dtype, (n_windows, n_queries, _) = (
            self._space.array,
            hidden.dtype,
            hidden.shape,
        )
        inputs, keys = get_buffer(
            ("inputs", buffer_key), (2, n_windows, self.context, self.width), dtype
        )
        queries, context_vectors = get_buffer(
            ("queries", buffer_key), (2, *hidden.shape), dtype
        )
        attention = get_buffer(
            ("attention", buffer_key), (n_windows, n_queries, self.context), dtype
        )
        weights.embedding.take(windows, axis=0, out=inputs, mode="clip")
        keys = keys.reshape(n_windows, self.width, self.context)
        keys[:], query_inputs = inputs.swapaxes(1, 2), inputs
        if n_queries < self.context:
            hidden[:], query_inputs = inputs[:, -n_queries:], hidden
        # Unless ``query`` is scaled down, content-based attention saturates before the position bias is learned.
        np.matmul(_flatten_to_rows(query_inputs), query, out=_flatten_to_rows(queries))
        np.matmul(queries, keys, out=attention)
        np.exp(attention.clip(-SCORE_LIMIT, SCORE_LIMIT, out=attention), out=attention)
        attention *= distance_factors
        attention /= self._row_sums(attention)
        np.matmul(attention, inputs, out=context_vectors)
        hidden = _flatten_to_rows(hidden)
        values = np.matmul(
            _flatten_to_rows(context_vectors),
            weights.value,
            out=get_buffer("passing", hidden.shape, dtype),
        )
        values += _flatten_to_rows(query_inputs)
        # Fix the first unit at 1 so that it acts as the bias term of each prediction.
        np.tanh(values, out=hidden)[:, 0] = 1
        return inputs, keys, queries, attention, context_vectors

    def _attend_backward(
        self,
        weights: Weights,
        query: np.ndarray,
        windows: np.ndarray,
        activations: tuple[np.ndarray, ...],
        d_inputs: np.ndarray,
        scratch: np.ndarray,
        grads: Weights,
    ) -> None:
        """Accumulate the attention and embedding gradients. ``d_inputs`` initially holds the pre-tanh gradient."""
        inputs, keys, queries, attention, context_vectors = activations
        grads.value[:] += _flatten_to_rows(context_vectors).T @ d_inputs
        d_context = np.matmul(
            d_inputs, weights.value.T.copy(), out=_flatten_to_rows(context_vectors)
        ).reshape(context_vectors.shape)
        d_scores = np.matmul(
            d_context,
            keys,
            out=self._space.array("d_scores", attention.shape, attention.dtype),
        )
        d_inputs += _flatten_to_rows(
            np.matmul(
                attention.swapaxes(1, 2), d_context, out=scratch.reshape(inputs.shape)
            )
        )
        d_scores *= attention
        d_scores -= np.multiply(attention, self._row_sums(d_scores), out=attention)
        d_pair_bias = np.ones(len(windows), d_scores.dtype) @ d_scores.reshape(
            len(windows), -1
        )
        grads.distance[:] += np.bincount(self._distances.ravel(), d_pair_bias)[
            : self.context
        ]
        d_inputs += _flatten_to_rows(
            np.matmul(
                d_scores.swapaxes(1, 2), queries, out=scratch.reshape(inputs.shape)
            )
        )
        d_queries = _flatten_to_rows(np.matmul(d_scores, inputs, out=queries))
        grads.query[:] += _flatten_to_rows(inputs).T @ d_queries / self.width
        d_inputs += np.matmul(d_queries, query.T.copy(), out=scratch)
        self._add_rows(grads.embedding, windows, d_inputs)

    def _hidden(
        self, n_windows: int, n_queries: int, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two views of the hidden state buffer: by window and position, and as rows with a trailing zero row."""
        padded = self._space.array(
            "hidden", (n_windows * n_queries + 1, self.width), dtype
        )
        padded[-1] = 0
        return padded[:-1].reshape(n_windows, n_queries, self.width), padded

    def _tiles(
        self,
        padded: np.ndarray,
        positions: np.ndarray,
        groups: np.ndarray,
        members: np.ndarray,
        tile_rows: int,
    ) -> Tiles:
        order = groups.astype(np.uint8).argsort(kind="stable")
        counts = np.bincount(groups, minlength=self.branches)
        padding = -counts % tile_rows
        slots = np.empty_like(order)
        slots[order] = np.arange(len(order)) + (padding.cumsum() - padding).repeat(
            counts
        )
        tile_groups = np.arange(self.branches).repeat((counts + padding) // tile_rows)
        shape = len(tile_groups), tile_rows
        source_indices = np.full(shape, len(padded) - 1)
        labels = np.zeros(shape, members.dtype)
        source_indices.ravel()[slots], labels.ravel()[slots] = positions, members
        stacked = self._space.array("tiles", (*shape, self.width), padded.dtype)
        return Tiles(
            tile_groups,
            padded.take(source_indices, axis=0, out=stacked, mode="clip"),
            labels,
            slots,
        )

    def _odds(
        self, hidden: np.ndarray, proj: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return one softmax level's exponentiated logits, their row sums, and the flat indices of ``labels``."""
        batch_shape = hidden.shape[:-1]
        scores = np.matmul(
            hidden,
            proj,
            out=self._space.array(
                "passing", (*batch_shape, self.branches), hidden.dtype
            ),
        )
        totals = _flatten_to_rows(np.exp2(scores, out=scores)) @ self._ones[0]
        return (
            scores,
            totals.reshape(batch_shape),
            self._first_cells[: len(totals)].reshape(batch_shape) + labels,
        )

    def _errors(
        self, hidden: np.ndarray, proj: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return one softmax level's logit gradient: the probabilities minus the one-hot labels."""
        d_logits, totals, label_indices = self._odds(hidden, proj, labels)
        d_logits *= np.reciprocal(totals)[..., None]
        d_logits.ravel()[label_indices.ravel()] -= 1
        return d_logits

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each row's sum across the row. For short rows, a matmul is faster than a NumPy reduction."""
        sums = self._space.array("passing", values.shape, values.dtype)
        np.matmul(_flatten_to_rows(values), self._ones[1], out=_flatten_to_rows(sums))
        return sums

    def _add_rows(
        self, table: np.ndarray, symbols: np.ndarray, rows: np.ndarray
    ) -> None:
        """Scatter-add rows by symbol. NumPy scatters per element, so float pairs are packed as complex numbers."""
        packed_dtype = (
            table.dtype if self.width % 2 else np.result_type(table.dtype, np.complex64)
        )
        flat_indices = self._embedding_cells.take(symbols, axis=0).ravel()
        np.add.at(
            table.ravel().view(packed_dtype),
            flat_indices,
            rows.ravel().view(packed_dtype),
        )

    def _nearness(self, weights: Weights) -> np.ndarray:
        """Return the exponentiated relative position bias for each pair of positions, with the causal mask applied."""
        return np.append(np.exp(weights.distance), weights.distance.dtype.type(0)).take(
            self._distances
        )

    @cached_property
    def _space(self) -> Workspace:
        return Workspace()

    @cached_property
    def _ones(self) -> tuple[np.ndarray, np.ndarray]:
        """Arrays of ones for summing over softmax classes and over window positions with a matmul."""
        return np.ones(self.branches, np.float32), np.ones(
            (self.context, self.context), np.float32
        )

    @cached_property
    def _distances(self) -> np.ndarray:
        """The distance from each query position back to each key position; ``context`` marks future positions."""
        distances = np.subtract.outer(np.arange(self.context), np.arange(self.context))
        return np.where(distances < 0, self.context, distances)

    @cached_property
    def _first_cells(self) -> np.ndarray:
        """The flat start offset of each position's logits, sized for the largest possible chunk."""
        return np.arange(max(ROWS_PER_CHUNK, self.context)) * self.branches

    @cached_property
    def _embedding_cells(self) -> np.ndarray:
        elements_per_symbol = self.width if self.width % 2 else self.width // 2
        return np.arange(self.n_symbols * elements_per_symbol).reshape(
            -1, elements_per_symbol
        )

    def _shapes(self) -> list[tuple[int, ...]]:
        square_shape = (self.width, self.width)
        output_shape = (self.branches, self.width)
        return [
            (self.n_symbols, self.width),
            square_shape,
            square_shape,
            (self.context,),
            output_shape,
            (self.branches, *output_shape),
        ]


def train_with_adam(
    network: AttentionNetwork,
    initial_params: np.ndarray,
    batches: list[np.ndarray],
    lr: float,
) -> np.ndarray:
    """Run one Adam step per batch with linear learning rate decay. Each window has an extra, final target symbol."""
    workspace = Workspace()
    params, gradient, first_moment, second_moment = (
        workspace.array(name, initial_params.shape, initial_params.dtype)
        for name in range(4)
    )
    params[:], first_moment[:], second_moment[:] = initial_params, 0, 0
    weights = network.views(params)
    grads = network.views(gradient)
    for step, windows in enumerate(batches, 1):
        network.gradient(weights, windows[:, :-1], windows[:, 1:], grads)
        # A small epsilon keeps the moment estimates of unused weights out of the slow subnormal range.
        gradient += 1e-12
        # These are 10 and 100 times Adam's usual moment estimates; the scaling cancels in the update.
        first_moment *= 0.9
        first_moment += gradient
        second_moment *= 0.99
        second_moment += np.multiply(gradient, gradient, out=gradient)
        update = np.divide(
            first_moment,
            np.add(np.sqrt(second_moment, out=gradient), 1e-3, out=gradient),
            out=gradient,
        )
        update *= (
            lr
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        params -= update
        params.clip(-WEIGHT_LIMIT, WEIGHT_LIMIT, out=params)
    return params


def _chunk_slices(batch: np.ndarray) -> list[slice]:
    """Return slices that split a batch of windows or tiles into chunks of about ``ROWS_PER_CHUNK`` positions."""
    step = max(ROWS_PER_CHUNK // batch.shape[1], 1)
    return [slice(start, start + step) for start in range(0, len(batch), step)]


def _flatten_to_rows(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _to_log2_projection(output_weights: np.ndarray) -> np.ndarray:
    """Convert (classes, units) weight matrices to projections from hidden states to base-2 logits."""
    return np.multiply(output_weights.swapaxes(-1, -2), LOG2_E, order="C")
