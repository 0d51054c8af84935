"""Test window network correctness and pseudo-likelihood scores on held-out sentences."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm.kernels.vocabulary import N_SYMBOLS
from factorloom.llm.kernels.window_network import WindowNetwork
from factorloom.llm.pseudo_likelihood import fit_masked_model, score_documents
from factorloom.llm.queries import document_likelihoods
from tests.llm.texts import BLANK_TEXTS, make_documents_df, run_corpus_sql
from tests.support import simulate_executor_loss, rows_of


def make_sequential_text(seed, n_words):
    """Generate consecutively numbered words, so each is predictable from either neighbor."""
    return " ".join(f"w{(7 * seed + i) % 50}" for i in range(n_words))


def collect_scores(spark, model, texts):
    scores_df = score_documents(make_documents_df(spark, texts), model)
    return scores_df.orderBy("doc_id").drop("doc_id").collect()


@pytest.fixture(scope="module")
def model(spark):
    texts = [*(make_sequential_text(seed, 200) for seed in range(400)), *BLANK_TEXTS]
    return fit_masked_model(make_documents_df(spark, texts).repartition(4), epochs=2)


@pytest.fixture
def network():
    n_weights = len(WindowNetwork.untrained(np.ones(N_SYMBOLS), 0).weights)
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, n_weights))


def test_symbol_probabilities_sum_to_one(network):
    contexts = np.tile([5, 900, 4000, N_SYMBOLS], (N_SYMBOLS, 1))
    probabilities = np.exp(network.log_probabilities(contexts, np.arange(N_SYMBOLS)))
    assert probabilities.sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(30, size=(50, 4)), rng.integers(N_SYMBOLS, size=50)
    gradient = WindowNetwork(np.zeros_like(network.weights))
    network.log_probabilities(*windows, gradient)
    for delta in rng.normal(0, 1e-6, (3, len(network.weights))):
        before, after = (
            WindowNetwork(network.weights + step).log_probabilities(*windows).sum()
            for step in (-delta, delta)
        )
        assert before - after == pytest.approx(2 * gradient.weights @ delta, rel=1e-4)


def test_score_is_sum_of_masked_word_log_probabilities(spark, model):
    text = "w3 w4 W5 unseen w7"
    symbols, log_shares, *_ = model.masked.vocabulary.encode(pa.array([text]))
    network = WindowNetwork(model.masked.weights)
    padded = np.pad(symbols, 2, constant_values=N_SYMBOLS)
    log_probs = [
        network.log_probabilities(np.delete(window, 2)[None], window[2:3])[0]
        for window in np.lib.stride_tricks.sliding_window_view(padded, 5)
    ]
    log_likelihood = sum(log_probs) + log_shares.sum()
    actual = collect_scores(spark, model, ["w1 w2", text, "w8 w9"])[1]
    assert actual == pytest.approx(
        (5, log_likelihood, np.exp(-log_likelihood / 5)), rel=1e-4
    )


def test_shuffling_words_increases_perplexity(spark, model):
    words = make_sequential_text(3, 40).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, 40))]
    ordered, shuffled = collect_scores(spark, model, texts)
    assert ordered.perplexity < 2 and shuffled.perplexity > 50


@pytest.mark.parametrize("side", [slice(0, 2), slice(2, 4)], ids=["left", "right"])
def test_prediction_uses_left_and_right_context(model, side):
    symbols = model.masked.vocabulary.encode(pa.array(["w1 w2 w4 w5 w3 w30"]))[0]
    contexts = np.tile(symbols[:4], (2, 1))
    contexts[1, side] = symbols[5]
    losses = -WindowNetwork(model.masked.weights).log_probabilities(
        contexts, symbols[[4, 4]]
    )
    assert losses[1] > 5 * losses[0] > 0


def test_scores_blank_long_and_duplicate_texts(spark, model):
    scores = collect_scores(
        spark, model, [*BLANK_TEXTS, make_sequential_text(0, 300_000), "w1 w2", "w1 w2"]
    )
    assert scores[:3] == [(0, 0.0, None)] * 3 and scores[4] == pytest.approx(
        scores[5], rel=1e-4
    )
    assert scores[3].n_tokens == 300_000 and scores[3].perplexity < 2


def test_empty_corpus_produces_uniform_model(spark):
    model = fit_masked_model(make_documents_df(spark, []))
    first, second = collect_scores(spark, model, ["any words", "at all"])
    assert (
        first == pytest.approx(second, rel=1e-4)
        and collect_scores(spark, model, []) == []
    )


def test_out_of_vocabulary_words_have_higher_perplexity(spark):
    texts = ["common " * 50, " ".join(f"{i}rare" for i in range(200))]
    model = fit_masked_model(make_documents_df(spark, texts), epochs=0, listed_words=10)
    common, rare = collect_scores(spark, model, ["common", "7rare"])
    assert rare.perplexity / common.perplexity == pytest.approx(50, rel=0.01)


def test_preserves_word_counts_with_small_vocabulary(spark, layout):
    counts = {f"word{i}": 1 + i for i in range(40)}
    texts = [f"{word} " * count for word, count in counts.items()]
    model = fit_masked_model(make_documents_df(spark, texts), epochs=0, listed_words=5)
    unseen, *seen = collect_scores(spark, model, ["unseen", *texts])
    perplexity_ratios = [unseen.perplexity / score.perplexity for score in seen]
    assert perplexity_ratios == pytest.approx(list(counts.values()), rel=0.01)


def test_duplicate_and_null_id_rows_score_consistently_after_executor_loss(spark):
    documents_df = make_documents_df(spark, ["a a a b b c c d"])
    model = fit_masked_model(documents_df, epochs=0, listed_words=1)
    null_id_df = documents_df.withColumn("doc_id", documents_df.doc_id + None)
    scores_df = score_documents(
        documents_df.union(documents_df).union(null_id_df), model
    )
    simulate_executor_loss(spark)
    [(_, *expected)] = rows_of(score_documents(documents_df, model))
    assert rows_of(scores_df) == [
        pytest.approx((doc_id, *expected)) for doc_id in (None, 0, 0)
    ]


def test_query_scores_all_tokens_and_beats_unigram_baseline(spark, sample_dir):
    [(n_tokens, unigram_log_likelihood)] = (
        run_corpus_sql(
            sample_dir,
            r"""
        WITH words AS (SELECT unnest(regexp_extract_all(lower(text), '\S+')) AS word FROM documents)
        SELECT sum(n)::DOUBLE, sum(n * ln(n)) - sum(n) * ln(sum(n))
        FROM (SELECT count(*) AS n FROM words GROUP BY word)
        """,
        )
        .to_pandas()
        .to_numpy()
    )
    scores_pdf = document_likelihoods(spark, sample_dir).toPandas()
    assert scores_pdf.n_tokens.sum() == n_tokens
    assert scores_pdf.log_likelihood.sum() > unigram_log_likelihood + 0.5 * n_tokens
