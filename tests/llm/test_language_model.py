"""Tests for the attention model and unigram baseline, using reference implementations and held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lapsewise.llm import attention, language_model, queries
from lapsewise.llm.attention import AttentionNetwork, train_with_adam
from lapsewise.llm.language_model import (
    PACKED_ID_DTYPE,
    TrainingConfig,
    score_documents,
)
from lapsewise.llm.word_counts import unigram_scores
from tests.llm.support import (
    assert_rows,
    write_corpus,
    prose,
    make_table_df,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from tests.support import assert_same_rows

TINY_NETWORK = AttentionNetwork(context=6, width=5, branches=4)


@pytest.fixture
def model():
    """An untrained model with a 40-token vocabulary and weights large enough for the context to matter."""
    rng = np.random.default_rng(12)
    model = language_model._init_model(
        rng.integers(0, 50, 40).astype(float), TrainingConfig(TINY_NETWORK, overlap=2)
    )
    model.weights[:] = rng.normal(0, 0.7, len(model.weights))
    return model


def log_probability(model, context, target):
    """Compute the log probability of ``target`` in an unbatched forward pass, attending from the last context token."""
    weights = TINY_NETWORK.views(model.weights.astype(float))
    inputs = weights.embedding[model.symbols[context]]

    def softmax(scores):
        return np.exp(scores) / np.exp(scores).sum()

    attention_weights = softmax(
        inputs @ (inputs[-1] @ weights.query) / TINY_NETWORK.width
        + weights.distance[: len(context)][::-1]
    )
    hidden = np.tanh(inputs[-1] + attention_weights @ inputs @ weights.value)
    hidden[0] = 1
    member, group = divmod(model.symbols[target], TINY_NETWORK.branches)
    probability = (
        softmax(weights.groups @ hidden)[group]
        * softmax(weights.members[group] @ hidden)[member]
    )
    return math.log(probability) + model.log_shares[target]


def compute_expected_token_stats(rows, is_training):
    def tokenize_with_eos(text):
        return [*tokenize(text), None]

    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize_with_eos(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    return pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "n_tokens": len(tokenize_with_eos(text)),
                "n_known": sum(token in counts for token in tokenize_with_eos(text)),
                "train_tokens": counts.total(),
                "base_score": sum(
                    math.log10((counts[token] + 1) / smoothed_total)
                    for token in tokenize_with_eos(text)
                ),
            }
            for doc_id, text in rows
        ]
    )


def test_token_probabilities_sum_to_one(model):
    assert sum(
        math.exp(log_probability(model, [39, 3, 7], target)) for target in range(40)
    ) == pytest.approx(1)


def test_scores_each_token_once_from_preceding_tokens_in_same_document(
    model, monkeypatch
):
    monkeypatch.setattr(language_model, "WINDOWS_PER_BATCH", 7)
    texts = [random.Random(n).choices(range(39), k=n) for n in range(30)]
    scores = model.scores(
        pa.array([np.array(text, PACKED_ID_DTYPE).tobytes() for text in texts])
    ).to_pylist()
    for text, score in zip(texts, scores):
        ids = [39, *text, 39]
        log_probs = [
            log_probability(model, ids[max(i - 2, 0) // 4 * 4 : i + 1], ids[i + 1])
            for i in range(len(text) + 1)
        ]
        assert score == pytest.approx(sum(log_probs) / math.log(10), rel=1e-5)


def test_scores_are_independent_of_batching_and_previous_calls(model):
    texts = [
        np.array(random.Random(n).choices(range(39), k=n), PACKED_ID_DTYPE).tobytes()
        for n in (3, 20_000, 0, 700)
    ]
    unbatched_scores = [
        model.scores(pa.array([text], pa.binary()))[0].as_py() for text in texts
    ]
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        unbatched_scores, rel=1e-6
    )


def test_training_matches_reference_adam_updates(model):
    batches = list(
        np.random.default_rng(15).integers(
            0, TINY_NETWORK.n_symbols, (5, 9, TINY_NETWORK.context + 1)
        )
    )
    weights, (gradient, first_moment, second_moment) = model.weights.astype(
        float
    ), np.zeros((3, len(model.weights)))
    trained_weights = train_with_adam(TINY_NETWORK, weights, batches, 0.03)
    for step, windows in enumerate(batches, 1):
        TINY_NETWORK.gradient(
            TINY_NETWORK.views(weights),
            windows[:, :-1],
            windows[:, 1:],
            TINY_NETWORK.views(gradient),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = (
            0.03 * (1 - (step - 1) / 5) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
    assert trained_weights == pytest.approx(weights, abs=1e-8)


@pytest.mark.parametrize("n_windows", [9, 700])
@pytest.mark.parametrize(
    "network", [TINY_NETWORK, AttentionNetwork(context=6, width=4, branches=5)]
)
def test_gradient_matches_finite_differences(network, n_windows):
    rng = np.random.default_rng(13)
    weights = rng.normal(
        0, 0.7, len(network.initial_weights(np.ones(network.n_symbols), 0))
    )
    windows, targets = rng.integers(
        0, network.n_symbols, (2, n_windows, network.context)
    )

    def loss(params):
        return -network.log_probabilities(
            network.views(params), windows, np.arange(targets.size), targets.ravel()
        ).sum()

    gradient = np.ones_like(weights)
    network.gradient(network.views(weights), windows, targets, network.views(gradient))
    for delta in 1e-6 * rng.normal(size=(30, len(weights))):
        assert gradient @ delta == pytest.approx(
            (loss(weights + delta) - loss(weights - delta)) / 2, rel=1e-5
        )


def test_shard_averaging_learns_copy_task_regardless_of_partitioning(spark):
    rng = random.Random(14)
    animals = ["cat", "dog", "cow", "pig", "fox", "hen", "rat", "bee"]

    def generate_text(repeat_word):
        first_words = rng.choices(animals, k=30)
        return "".join(
            f" {word} and the {word if repeat_word else rng.choice(animals)}."
            for word in first_words
        )

    docs = make_table_df(
        spark,
        "documents",
        [(doc_id, generate_text(doc_id >= 10)) for doc_id in range(300)],
    )
    config = TrainingConfig(tokens_per_shard=12_000)
    tokenizer_path = queries.tokenizer_file(queries.BYTE_TOKENIZER)
    scores, repartitioned_scores = (
        score_documents(df, col("doc_id") < 20, tokenizer_path, config)
        .orderBy("doc_id")
        .toPandas()
        for df in (
            docs.coalesce(1),
            with_conflicting_columns(docs, "ids", "score", "held_out").repartition(5),
        )
    )
    # The best bigram perplexity is 8 ** (2 / 5) = 2.3; attending to the repeated word lowers it to 1.5.
    assert scores.perplexity[10:20].max() < 2.1 and scores.perplexity[:10].min() > 2.3
    assert repartitioned_scores.score.tolist() == pytest.approx(
        scores.score.tolist(), rel=1e-4
    )


def test_report_handles_edge_case_rows(spark, tmp_path):
    def is_training(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = with_edge_case_rows([f"{prose(seed)} Unique{seed}" for seed in range(40)])
    report = queries.language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    ).toArrow()
    expected = compute_expected_token_stats(rows, is_training)
    assert_same_rows(report.select(expected.column_names), expected)
    assert all(
        row["held_out"] != is_training(row["doc_id"]) and -math.inf < row["score"] < 0
        for row in report.to_pylist()
    )


@pytest.mark.parametrize("n_common_words", [0, 30])
def test_unigram_scores_look_up_rare_word_counts_via_join(spark, n_common_words):
    rows = [(seed, prose(seed, seed)) for seed in range(60)]
    docs = make_table_df(spark, "documents", rows)
    scores = unigram_scores(docs, docs.where("doc_id % 2 = 0"), n_common_words)
    assert_same_rows(
        scores.select("key.doc_id", *scores.columns[1:]),
        compute_expected_token_stats(rows, lambda doc_id: doc_id % 2 == 0),
    )


def test_empty_training_set_or_corpus(spark, tmp_path):
    docs = make_table_df(spark, "documents", [(1, "two words")])
    (row,) = score_documents(
        docs, lit(True), queries.tokenizer_file(queries.BYTE_TOKENIZER)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.perplexity == pytest.approx(
        50_257, rel=0.5
    )
    assert_rows(
        queries.language_model_scores(spark, write_corpus(tmp_path, documents=[])), []
    )
