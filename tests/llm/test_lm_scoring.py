"""Tests for GRU likelihoods and gradients, corpus counts, and trained model quality."""

from itertools import product
from math import isfinite, log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlab.llm import Training, gru, queries, score_documents
from basketlab.llm.gru import END_SYMBOL, Gru
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import compute_unigram_scores
from tests.llm.corpus import (
    LANGUAGES,
    generate_edge_case_documents,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
MODEL_SHAPE = (2, 3, 4)


@pytest.fixture
def model():
    return Gru(
        *MODEL_SHAPE, np.random.default_rng(0).normal(size=Gru(*MODEL_SHAPE).flat.size)
    )


def compute_log_likelihoods(model, *texts):
    symbols = np.concatenate([[*text, END_SYMBOL] for text in texts]).astype(np.uint16)
    return model.log_likelihoods(symbols, np.array([len(text) + 1 for text in texts]))


def compute_stepwise_log_likelihood(model, text):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(MODEL_SHAPE[2]), 0
    for input_symbol, target_symbol in zip([END_SYMBOL, *text], [*text, END_SYMBOL]):
        input_proj = (
            model.embedding[input_symbol] @ model.from_input + model.gate_bias[:, 0]
        )
        state_proj = state @ model.from_state
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * state_proj[2]
        )
        class_id, member_id = divmod(target_symbol, MODEL_SHAPE[1])
        total += log_softmax(model.to_class @ state + model.class_bias[:, 0])[class_id]
        logits = model.to_member[class_id] @ state + model.member_bias[class_id, :, 0]
        total += log_softmax(logits)[member_id]
    return total


def test_hidden_state_carries_across_scoring_windows(model, monkeypatch):
    monkeypatch.setattr(gru, "SCORING_WINDOW", 7)
    texts = [np.random.default_rng(n).integers(1, 6, n) for n in (5, 0, 60, 1, 23)]
    expected = [compute_stepwise_log_likelihood(model, text) for text in texts]
    assert compute_log_likelihoods(model, *texts) == pytest.approx(expected)


def test_backpropagation_matches_finite_differences(model):
    texts = [[1, 4], [5, 2, 2], [3, 3, 1, 5, 4, 2]]
    targets = np.array(
        [[1, 4, END_SYMBOL, 5, 2, 2, END_SYMBOL], [*texts[2], END_SYMBOL]]
    ).T
    gradient, _ = model.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((2, MODEL_SHAPE[2]))
    )

    def compute_loss(params):
        return (
            -compute_log_likelihoods(Gru(*MODEL_SHAPE, params), *texts).sum()
            / targets.size
        )

    steps = np.eye(len(gradient)) * 1e-6
    numerical_gradient = [
        (compute_loss(model.flat + step) - compute_loss(model.flat - step)) / 2e-6
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_counts_match_brute_force(spark, docs, folder):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % 7 == 2

    scores_df = queries.language_model_scores(spark, folder)
    expected = [
        (*row, is_held_out(row[0])) for row in compute_unigram_scores(docs, is_held_out)
    ]
    assert_rows_equal(scores_df.select(*SCORE_COLUMNS, "held_out"), expected)


def test_model_beats_unigrams_on_held_out_texts_and_uses_word_order(spark):
    docs = [
        (n, generate_text(n, 300, lang)) for n, lang in enumerate([*LANGUAGES] * 100)
    ]
    docs.append((-1, " ".join(sorted(docs[0][1].split(), key=len))))
    scores_df = score_documents(
        create_documents_df(spark, docs), F.col("doc_id") < 30, block_bytes=40_000
    )
    assert_rows_equal(
        scores_df.select(*SCORE_COLUMNS),
        compute_unigram_scores(docs, lambda doc_id: doc_id < 30),
    )
    reordered, original, *others = sorted(scores_df.where("held_out").collect())
    assert all(
        row["score"] > row["base_score"] + 0.3 * row["n_tokens"] for row in others
    )
    assert reordered["score"] < original["score"] - 30


def test_words_sharing_a_symbol_split_its_probability_by_count(spark):
    words = ["".join(letters) for letters in product("ab", repeat=4)]
    train_docs = [
        (0, " ".join(word for n, word in enumerate(words) for _ in range(n + 1)))
    ]
    held_out_docs = list(enumerate(["aaaa", "aaab", "aaa_unseen"], 1))
    config = Training(classes=2, class_size=4, turns=1)
    scores_df = score_documents(
        create_documents_df(spark, train_docs + held_out_docs),
        F.col("doc_id") > 0,
        config,
    )
    seen_once, seen_twice, unseen = (
        row["score"] for row in sorted(scores_df.where("held_out").collect())
    )
    assert (seen_once - unseen, seen_twice - unseen) == pytest.approx(
        (log10(2), log10(3)), abs=1e-5
    )


@pytest.mark.parametrize("all_held_out", [False, True])
def test_scores_edge_case_rows_with_or_without_training_data(spark, all_held_out):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, generate_edge_case_documents())
    )
    scores_df = score_documents(docs_df, F.lit(all_held_out), Training(turns=1))
    expected = compute_unigram_scores(
        generate_edge_case_documents(), lambda _: all_held_out
    )
    assert_rows_equal(scores_df.select(*SCORE_COLUMNS), expected)
    assert all(
        isfinite(row["score"]) and row["score"] < 0 for row in scores_df.collect()
    )
