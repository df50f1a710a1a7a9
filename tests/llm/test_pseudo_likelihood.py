"""Tests for window network numerics and pseudo-likelihood scoring of unseen and edge-case documents."""

import math
import pickle
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clicktraits.llm import queries, vector_sums, window_network
from clicktraits.llm.batches import split_words
from clicktraits.llm.pseudo_likelihood import (
    LanguageModelSettings,
    score_pseudo_likelihood,
    train_language_model,
)
from clicktraits.llm.window_network import WindowNetwork
from tests.comparing import rows_of, run_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

COUNTS = np.array([90.0, 40, 9, 7, 5, 3, 2, 1, 1])
NETWORK = WindowNetwork.for_counts(COUNTS, classes=3, radius=2, width=3, hidden=4)
SMALL_SETTINGS = LanguageModelSettings(
    buckets=251, classes=4, rounds=2, shard_tokens=12_000, batch_size=32
)


def generate_cyclic_words(seed: int) -> list[str]:
    """Generate a repeating cycle of twelve words, so each word is predictable from its neighbours."""
    return [f"w{(seed + step) % 12}" for step in range(300 + seed)]


def encode_token_stream(model, text: str) -> np.ndarray:
    words = split_words(pa.array([text]), punctuation=True)[0].to_pylist()
    padding = [model.network.edge] * 2
    return np.array(
        [
            *padding,
            *(model.ids[zlib.crc32(word) % len(model.ids)] for word in words),
            *padding,
        ]
    )


@pytest.fixture(scope="module")
def parameters() -> np.ndarray:
    return (
        np.random.default_rng(0)
        .normal(size=len(NETWORK.initial_parameters(COUNTS, 0)))
        .astype(np.float32)
    )


@pytest.fixture(scope="module")
def cycles(spark):
    return documents(
        spark, [(seed, " ".join(generate_cyclic_words(seed))) for seed in range(150)]
    )


@pytest.fixture(scope="module")
def model(cycles):
    return train_language_model(cycles, SMALL_SETTINGS)


def test_masked_token_distribution_depends_only_on_left_and_right_context(parameters):
    def predict_distribution(left: list[int], right: list[int]) -> np.ndarray:
        stream = np.array(
            [[*left, token, *right] for token in range(len(COUNTS))], np.uint16
        )
        positions = np.arange(len(COUNTS)) * stream.shape[1] + len(left)
        return np.exp(NETWORK.log_probabilities(parameters, stream.ravel(), positions))

    baseline = predict_distribution([0, 1, 2], [3, 4, 0])
    assert baseline.sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(predict_distribution([8, 1, 2], [3, 4, 8]), baseline)
    assert not np.allclose(predict_distribution([0, 5, 2], [3, 4, 0]), baseline)
    assert not np.allclose(predict_distribution([0, 1, 2], [3, 5, 0]), baseline)


def test_untrained_network_predicts_unigram_frequencies():
    stream = np.array([9, 9, *range(9), 9, 9], np.uint16)
    log_probs = NETWORK.log_probabilities(
        NETWORK.initial_parameters(COUNTS, 0), stream, np.arange(2, 11)
    )
    np.testing.assert_allclose(np.exp(log_probs), COUNTS / COUNTS.sum(), rtol=1e-5)


def test_gradient_matches_finite_differences(parameters):
    stream = np.array([9, 9, 4, 0, 8, 8, 1, 2, 0, 9, 9], np.uint16)
    positions = np.arange(2, 9)

    def loss(params: np.ndarray) -> float:
        return -NETWORK.log_probabilities(params, stream, positions).sum()

    deltas = 1e-3 * np.eye(len(parameters), dtype=np.float32)
    numeric_grad = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-3 for delta in deltas
    ]
    np.testing.assert_allclose(
        NETWORK.gradient(parameters, stream, positions), numeric_grad, atol=0.02
    )


@pytest.mark.parametrize("shift", [-300, 300])
def test_large_logit_shift_preserves_probabilities_and_gradients(parameters, shift):
    stream = np.array([9, 9, *range(9), 9, 9], np.uint16)
    positions = np.arange(2, 11)
    shifted = parameters.copy()
    NETWORK.layers(shifted)[2][:, -1] += shift
    for func in NETWORK.log_probabilities, NETWORK.gradient:
        np.testing.assert_allclose(
            func(shifted, stream, positions),
            func(parameters, stream, positions),
            atol=2e-3,
        )


def test_hierarchical_softmax_gives_exact_probabilities_gradients_and_updates(
    monkeypatch,
):
    monkeypatch.setattr(window_network, "_WIDEST_SOFTMAX", 2)
    network = WindowNetwork((0, 2, 9), radius=2, width=3, hidden=4)
    assert network.depths == [0, 2]
    stream = np.array([[9, 1, token, 8, 3] for token in range(9)], np.uint32).ravel()
    positions = np.arange(2, len(stream), 5)
    initial_params = network.initial_parameters(COUNTS, 0)

    def log_probs(params: np.ndarray) -> np.ndarray:
        return network.log_probabilities(params, stream, positions)

    np.testing.assert_allclose(
        np.exp(log_probs(initial_params)), COUNTS / COUNTS.sum(), rtol=1e-5
    )
    params = np.random.default_rng(0).normal(size=len(initial_params))
    assert np.exp(log_probs(params)).sum() == pytest.approx(1)
    numeric_grad = [
        (log_probs(params - h) - log_probs(params + h)).sum() / 2e-6
        for h in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(
        network.gradient(params, stream, positions), numeric_grad, atol=1e-5
    )

    batches = [positions, positions[:2], positions[5:]]
    expected = params
    squared_grad_sum = window_network._STEP_FLOOR
    for batch in batches:
        grad = network.gradient(expected, stream, batch)
        squared_grad_sum = squared_grad_sum + grad**2
        expected = expected - 0.1 * grad / np.sqrt(squared_grad_sum)
    np.testing.assert_allclose(network.descend(params, stream, batches, 0.1), expected)


def test_word_probability_within_bucket_is_proportional_to_count(spark, both_plans):
    corpus = documents(spark, [(1, "the " * 40 + "often " * 8 + "once")])
    docs = documents(spark, enumerate(["the often", "the once", "the never"]))
    settings = replace(SMALL_SETTINGS, buckets=1, slots_per_bucket=1, rounds=1)
    scores = score_pseudo_likelihood(docs, train_language_model(corpus, settings))
    frequent, rare, unseen = (row.log_likelihood for row in sorted(scores.collect()))
    assert (frequent - rare, rare - unseen) == pytest.approx(
        (math.log(8), math.log(2)), abs=1e-5
    )


def test_larger_vocabulary_grows_count_table_but_not_model(spark):
    def measure_model_bytes(vocab_size: int) -> int:
        text = " ".join(f"w{index:05}" for index in range(vocab_size))
        model = train_language_model(
            documents(spark, [(1, text)] * 3),
            replace(SMALL_SETTINGS, rounds=1, batch_size=4096),
        )
        assert model.counts.where("count = 3").count() == vocab_size
        return len(pickle.dumps(replace(model, counts=None)))

    assert measure_model_bytes(70_000) < 1.01 * measure_model_bytes(20_000)


def test_scores_match_per_token_reference(spark):
    texts = [
        " ".join(random.Random(seed).choices([f"w{n}" for n in range(3000)], k=900))
        for seed in range(4)
    ]
    model = train_language_model(
        documents(spark, enumerate(texts[:3])),
        replace(SMALL_SETTINGS, buckets=1009, rounds=1),
    )
    embeddings, hidden_weights, class_outputs, outputs = model.network.layers(
        model.parameters.astype(float)
    )
    counts = Counter(re.findall(rb"\w+", " ".join(texts[:3]).encode()))
    starts = model.network.class_starts
    bucket_counts = Counter(zlib.crc32(word) % 1009 for word in counts.elements())

    def reference_prob(word: bytes, window: np.ndarray) -> float:
        hidden = np.append(
            np.maximum(embeddings[np.delete(window, 2)].ravel() @ hidden_weights, 0), 1
        )
        class_id = sum(start <= window[2] for start in starts) - 1
        span = 2 ** model.network.depths[class_id]
        stop = starts[class_id + 1]
        low = window[2] - (window[2] - starts[class_id]) % span
        prob = (
            math.exp(class_outputs[class_id] @ hidden)
            / np.exp(class_outputs @ hidden).sum()
        )
        prob *= (
            math.exp(outputs[low] @ hidden)
            / np.exp(outputs[starts[class_id] : stop : span] @ hidden).sum()
        )
        while span := span // 2:
            right_prob = (
                1 / (1 + math.exp(-outputs[low + span] @ hidden))
                if low + span < stop
                else 0
            )
            prob, low = (
                (prob * right_prob, low + span)
                if window[2] >= low + span
                else (prob * (1 - right_prob), low)
            )
        return (
            prob
            * (counts[word] or 0.5)
            / (bucket_counts[zlib.crc32(word) % 1009] + 0.5)
        )

    assert max(model.network.depths) > 0
    for doc_id, _, total, _ in score_pseudo_likelihood(
        documents(spark, enumerate(texts)), model
    ).collect():
        stream, words = encode_token_stream(model, texts[doc_id]), enumerate(
            texts[doc_id].encode().split()
        )
        assert total == pytest.approx(
            sum(math.log(reference_prob(word, stream[i : i + 5])) for i, word in words)
        )


def test_every_position_is_a_training_target(spark):
    text = " ".join(generate_cyclic_words(0))
    settings = replace(SMALL_SETTINGS, rounds=1, batch_size=512)
    model = train_language_model(documents(spark, [(1, text)]), settings)
    initial_params = model.network.initial_parameters(
        np.sort(model.sizes)[::-1], settings.seed
    )
    stream = encode_token_stream(model, text)
    expected = model.network.descend(
        initial_params, stream, [np.arange(2, 302)], settings.learning_rate
    )
    np.testing.assert_allclose(model.parameters, expected, atol=1e-3)


def test_unseen_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_cyclic_words(200)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    perplexity = dict(
        score_pseudo_likelihood(documents(spark, rows), model)
        .select("doc_id", "perplexity")
        .collect()
    )
    assert perplexity[1] < 2 and perplexity[2] > 12


def test_model_is_independent_of_partitioning_and_aggregation_layout(
    cycles, model, monkeypatch
):
    monkeypatch.setattr(vector_sums, "_SUMMED_TOGETHER", 2)
    monkeypatch.setattr(vector_sums, "_BLOCK_BYTES", 4000)
    retrained = train_language_model(cycles.repartition(5), SMALL_SETTINGS)
    np.testing.assert_allclose(retrained.parameters, model.parameters, atol=1e-4)


def test_edge_case_document_scores_equal_sum_of_token_scores(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    model = train_language_model(
        docs, replace(SMALL_SETTINGS, rounds=1, batch_size=512)
    )
    scores = sorted(
        rows_of(score_pseudo_likelihood(docs, model)), key=lambda row: repr(row[:2])
    )
    words = {
        text: split_words(pa.array([text or ""]), punctuation=True)[0].to_pylist()
        for _, text in EDGE_CASE_DOCUMENTS
    }
    counts = Counter(word for _, text in EDGE_CASE_DOCUMENTS for word in words[text])
    expected = []
    bucket_counts = Counter(
        zlib.crc32(word) % SMALL_SETTINGS.buckets for word in counts.elements()
    )
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        stream = encode_token_stream(model, text or "")
        positions = np.arange(2, len(stream) - 2)
        log_prob = (
            model.network.log_probabilities(model.parameters, stream, positions).sum()
            if len(positions)
            else 0
        )
        word_probs = (
            counts[w] / (bucket_counts[zlib.crc32(w) % SMALL_SETTINGS.buckets] + 0.5)
            for w in words[text]
        )
        total = log_prob + sum(map(math.log, word_probs))
        expected.append((doc_id, len(positions), total))
    expected.sort(key=lambda row: repr(row[:2]))
    assert [row[:3] for row in scores] == [pytest.approx(row) for row in expected]
    assert [row[3] for row in scores] == pytest.approx(
        [math.exp(-pll / n) if n else None for _, n, pll, _ in scores]
    )
    assert {row[:2] for row in scores} >= {
        (11, 0),
        (12, 0),
        (13, 0),
        (14, 2),
        (15, 40_000 + 4_445),
        (16, 1),
    }


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    assert score_pseudo_likelihood(
        empty_df, train_language_model(empty_df, replace(SMALL_SETTINGS, rounds=1))
    ).isEmpty()


def test_query_scores_every_document(spark, tiny_dir):
    scores = queries.document_perplexities(spark, tiny_dir).toPandas()
    assert sorted(zip(scores["doc_id"])) == run_sql(
        tiny_dir, "SELECT doc_id FROM documents ORDER BY doc_id"
    )
    assert (
        np.isfinite(scores["perplexity"]).all() and (scores["log_likelihood"] < 0).all()
    )
