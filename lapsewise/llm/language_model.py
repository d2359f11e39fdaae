"""Score texts with a causal self-attention model trained on the subword ids of the corpus itself.

Training covers every training token and uses parameter averaging. Texts are hash-partitioned into shards, each task
runs gradient descent on its shard from the same weights, and Spark averages the results. The first round has one shard
and each later round four times as many, so the number of rounds is logarithmic in the corpus size, and replicas are
only averaged after a warm start.

Frequent subwords get their own network symbol. Rare ones share symbols and split their probability by count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from lapsewise.llm.arrays import expand_run_indices, counts_to_offsets
from lapsewise.llm.attention import AttentionNetwork, train_with_adam
from lapsewise.llm.frames import row_key, share, materialize, make_text_udf
from lapsewise.llm.token_counts import CompiledTokenizer
from lapsewise.llm.word_counts import unigram_scores

ROUND_GROWTH_FACTOR = 4
WINDOWS_PER_STEP = 256
WINDOWS_PER_BATCH = 2048
PACKED_ID_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. A corpus too small for ``min_steps`` is repeated for multiple epochs."""

    network: AttentionNetwork = AttentionNetwork()
    overlap: int = 4
    tokens_per_shard: int = 2_000_000
    min_steps: int = 300
    first_rate: float = 0.03
    later_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, plus each subword id's symbol and log probability given that symbol. The last id is EOS."""

    network: AttentionNetwork
    overlap: int
    weights: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray

    def stream(self, packed_ids: list[bytes]) -> np.ndarray:
        """Concatenate the ids of the given texts, with the EOS id before, between and after them."""
        eos = np.array(len(self.symbols) - 1, PACKED_ID_DTYPE).tobytes()
        return np.frombuffer(eos.join([b"", *packed_ids, b""]), PACKED_ID_DTYPE)

    def scores(self, packed_ids: pa.Array) -> pa.Array:
        """Return each text's log10 probability, including its EOS token.

        A text's windows overlap, and positions shared with the previous window serve only as context. Each token is
        scored exactly once and never attends to another text.
        """
        network = self.network
        texts = packed_ids.to_pylist()
        ids = self.stream(texts)
        counts = np.array(
            [len(text) // PACKED_ID_DTYPE.itemsize + 1 for text in texts], np.int64
        )
        offsets = counts_to_offsets(counts)
        stride = network.context - self.overlap
        text_indices, window_indices = expand_run_indices(
            np.maximum(-((self.overlap - counts) // stride), 1)
        )
        starts = offsets[text_indices] + window_indices * stride
        is_in_text = (
            np.arange(network.context) < (offsets[text_indices + 1] - starts)[:, None]
        )
        symbols = np.pad(self.symbols.take(ids), (0, network.context))
        windows = sliding_window_view(symbols, network.context + 1)[starts]
        weights = network.views(self.weights)

        text_log_probs = np.add.reduceat(self.log_shares.take(ids[1:]), offsets[:-1])
        for window_rows, n_skipped in (
            (np.flatnonzero(window_indices == 0), 0),
            (np.flatnonzero(window_indices), self.overlap),
        ):
            for batch_start in range(0, len(window_rows), WINDOWS_PER_BATCH):
                rows = window_rows[batch_start : batch_start + WINDOWS_PER_BATCH]
                batch = windows.take(rows, axis=0)
                positions = np.flatnonzero(is_in_text.take(rows, axis=0)[:, n_skipped:])
                targets = batch[:, n_skipped + 1 :].take(positions)
                log_probs = network.log_probabilities(
                    weights, batch[:, :-1], positions, targets, n_skipped
                )
                np.add.at(
                    text_log_probs,
                    text_indices.take(rows).take(
                        positions // (network.context - n_skipped)
                    ),
                    log_probs,
                )
        return pa.array(text_log_probs / math.log(10))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_file: str,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Returns ``doc_id``, ``held_out``, the columns of ``unigram_scores``, ``score`` (log10 probability), ``n_subwords``
    (including EOS) and ``perplexity``. A null or empty text is scored as a single EOS token. Duplicate rows are each
    counted and returned, but the network trains on only one of them. With no training rows, the network stays
    untrained. Other input columns are dropped.
    """
    held_out = coalesce(held_out, lit(False))
    encoded, vocab_size = _encode(
        docs.select(row_key().alias("key"), held_out.alias("held_out"), "text"),
        tokenizer_file,
    )
    broadcast_model = share(
        docs.sparkSession, _train(encoded.filter("NOT held_out"), vocab_size, training)
    )
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda packed_ids: broadcast_model.value.scores(packed_ids),
        "double",
    )
    scored = encoded.select(
        "key", "held_out", score_udf("ids").alias("score"), "n_subwords"
    )
    baseline = unigram_scores(docs, docs.filter(~held_out))
    perplexity = F.pow(10, -col("score") / col("n_subwords")).alias("perplexity")
    return scored.join(materialize(baseline), "key").select(
        "key.doc_id",
        "held_out",
        *baseline.columns[1:],
        "score",
        "n_subwords",
        perplexity,
    )


def _encode(docs: DataFrame, tokenizer_file: str) -> tuple[DataFrame, int]:
    """Tokenize each text into packed ``ids``. Return the materialized result and the vocabulary size including EOS."""
    tokenizer = CompiledTokenizer(tokenizer_file)
    if tokenizer.n_ids > np.iinfo(PACKED_ID_DTYPE).max:
        raise ValueError(
            f"the tokenizer may have at most {np.iinfo(PACKED_ID_DTYPE).max} ids"
        )
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.Array) -> pa.Array:
        ids, offsets = broadcast_tokenizer.value.subword_ids(batch)
        buffers = (offsets * PACKED_ID_DTYPE.itemsize).astype(np.int32), ids.astype(
            PACKED_ID_DTYPE
        )
        return pa.Array.from_buffers(
            pa.binary(), len(batch), [None, *map(pa.py_buffer, buffers)]
        )

    encoded = docs.withColumn(
        "ids", make_text_udf(docs.sparkSession, encode_batch, "binary")("text")
    ).drop("text")
    n_subwords = expr(f"length(ids) div {PACKED_ID_DTYPE.itemsize} + 1")
    return (
        materialize(encoded.withColumn("n_subwords", n_subwords)),
        tokenizer.n_ids + 1,
    )


def _train(
    encoded: DataFrame, vocab_size: int, training: TrainingConfig
) -> LanguageModel:
    counts = _count_subwords(encoded, vocab_size)
    model = _init_model(counts, training)
    n_shards = -(-int(counts.sum()) // training.tokens_per_shard)
    key_hash = xxhash64("key")
    sharded = encoded.select(
        pmod(key_hash, lit(max(n_shards, 1))).alias("shard"),
        key_hash.alias("draw"),
        "ids",
    )
    first_shard, round_size = 0, 1
    while first_shard < n_shards:
        shards = sharded.filter(
            col("shard").between(first_shard, first_shard + round_size - 1)
        )
        partitioned = shards.repartitionById(
            min(round_size, n_shards - first_shard),
            (col("shard") - first_shard).cast("int"),
        )
        learning_rate = training.later_rate if first_shard else training.first_rate
        model = replace(
            model,
            weights=_train_and_average_weights(
                partitioned, model, learning_rate, training
            ),
        )
        first_shard = first_shard + round_size
        round_size = round_size * ROUND_GROWTH_FACTOR
    return model


def _count_subwords(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                np.frombuffer(b"".join(batch["ids"].to_pylist()), PACKED_ID_DTYPE),
                minlength=vocab_size,
            )
            counts[-1] += len(batch)
        yield pa.record_batch([np.flatnonzero(counts), counts[counts > 0]], ["id", "n"])

    ids, totals = (
        encoded.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
        .columns
    )
    return np.bincount(ids.to_numpy(), totals.to_numpy(), vocab_size)


def _init_model(counts: np.ndarray, training: TrainingConfig) -> LanguageModel:
    """Initialize a model. The most frequent subwords get 3/4 of the symbols; the others share the rest round-robin."""
    network = training.network
    smoothed_counts = counts + 0.5
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    n_dedicated = network.n_symbols * 3 // 4
    symbols = np.where(
        ranks < n_dedicated,
        ranks,
        n_dedicated + (ranks - n_dedicated) % (network.n_symbols - n_dedicated),
    ).astype(np.uint16)
    frequencies = np.bincount(symbols, smoothed_counts, network.n_symbols).clip(0.5)
    weights = network.initial_weights(frequencies, training.seed)
    return LanguageModel(
        network,
        training.overlap,
        weights,
        symbols,
        np.log(smoothed_counts / frequencies[symbols]),
    )


def _train_and_average_weights(
    shards: DataFrame,
    model: LanguageModel,
    learning_rate: float,
    training: TrainingConfig,
) -> np.ndarray:
    """Train on each partition and return the average of the trained weights, weighted by token count."""
    context_length = model.network.context

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_hash = {
            row["draw"]: row["ids"] for batch in batches for row in batch.to_pylist()
        }
        if not ids_by_hash:
            return
        symbols = model.symbols.take(
            model.stream([ids_by_hash[key_hash] for key_hash in sorted(ids_by_hash)])
        )
        n_windows = -(-len(symbols) // context_length)
        windows = sliding_window_view(
            np.resize(symbols, n_windows * context_length + 1), context_length + 1
        )[::context_length]
        permute = np.random.default_rng(training.seed).permutation
        minibatches = []
        while len(minibatches) < max(training.min_steps, 1):
            minibatches += np.array_split(
                windows[permute(n_windows)], -(-n_windows // WINDOWS_PER_STEP)
            )
        trained_weights = train_with_adam(
            model.network, model.weights, minibatches, learning_rate
        )
        columns = (
            np.arange(len(trained_weights)),
            trained_weights,
            np.full(len(trained_weights), float(len(symbols))),
        )
        yield pa.record_batch(list(columns), ["index", "weight", "n"])

    shard_weights = shards.mapInArrow(
        train_partition, "index long, weight float, n double"
    )
    indices, means = (
        shard_weights.groupBy("index")
        .agg(expr("sum(weight * n) / sum(n)"))
        .toArrow()
        .columns
    )
    weights = model.weights.copy()
    weights[indices.to_numpy()] = means.to_numpy()
    return weights
