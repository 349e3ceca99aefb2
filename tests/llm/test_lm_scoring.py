"""Test the attention model against a per-token reference, and the unigram model against SQL."""

from __future__ import annotations

import math
import random
import zlib
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import jobs, lm_scoring
from starcast.llm.attention import Architecture, AttentionModel, ForwardPass
from starcast.llm.word_counts import (
    UNIGRAM_SCORES_SQL,
    count_words,
    score_with_unigrams,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_rows_by_id,
    write_corpus_tables,
    create_documents_df,
    generate_text,
)

SMALL_ARCHITECTURE = Architecture(
    stride=4, width=6, hidden=8, n_classes=5, n_embeddings=16
)
VOCAB_SIZE = 30


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    untrained = AttentionModel.untrained(
        rng.integers(0, 50, VOCAB_SIZE), SMALL_ARCHITECTURE, seed=0
    )
    return replace(untrained, parameters=rng.normal(0, 0.5, len(untrained.parameters)))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 300)) for _ in range(250)]
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "MIXED Case É\x0bx\x1cy",
                *texts,
                generate_text(rng, 30_000),
            ]
        )
    )


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def run_unigram_scores_sql(corpus):
    rows = [{"doc_id": n, "text": text, "held_out": held_out(n)} for n, text in corpus]
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(rows))
        return connection.sql(UNIGRAM_SCORES_SQL).fetchall()


def reference_token_scores(model, ids):
    weights = SMALL_ARCHITECTURE.unflatten(model.parameters)
    lexicon = model.lexicon
    stride = SMALL_ARCHITECTURE.stride
    inputs = [0] * (stride + 1) + lexicon.rows[ids].tolist()
    for position, token in enumerate(ids):
        context = weights.embedding[
            inputs[position - position % stride : position + stride + 1]
        ]
        scores = (
            context @ (context[-1] @ weights.query_key)
            + weights.distance_bias[: len(context)][::-1]
        )
        attention_output = np.exp(scores) @ context / np.exp(scores).sum()
        hidden = np.maximum(
            attention_output @ weights.value + context[-1] @ weights.residual, 0
        )
        logits = hidden @ weights.output + weights.class_bias
        class_log_prob = logits[lexicon.classes[token]] - np.log(np.exp(logits).sum())
        yield class_log_prob + lexicon.log_shares[token]


def test_batched_scoring_matches_causal_per_token_reference(model):
    rng = np.random.default_rng(3)
    sequences = [
        rng.integers(0, VOCAB_SIZE, length) for length in (1, 4, 3, 8, 5, 1001, 2)
    ]
    batched = model.token_log_probabilities(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert batched == pytest.approx(
        [p for ids in sequences for p in reference_token_scores(model, ids)]
    )


def test_next_token_probabilities_sum_to_one(model):
    sequences = np.array([[7, 3, 3, 9, 1, token] for token in range(VOCAB_SIZE)])
    scores = model.token_log_probabilities(
        sequences.ravel(), np.full(VOCAB_SIZE, 6)
    ).reshape(sequences.shape)
    assert np.exp(scores[:, -1]).sum() == pytest.approx(1)
    assert np.ptp(scores[:, :-1], axis=0) == pytest.approx(0)


def test_scoring_matches_training_forward_pass_without_calling_it(model, monkeypatch):
    ids = np.array([7, 3, 3, 9])
    lexicon = model.lexicon
    context = np.array([[0] * 5 + lexicon.rows[ids[:-1]].tolist()])
    forward = ForwardPass(SMALL_ARCHITECTURE.unflatten(model.parameters), context)
    expected = forward.log_probabilities(lexicon.classes[ids]) + lexicon.log_shares[ids]
    monkeypatch.setattr("starcast.llm.attention.ForwardPass", None)
    assert model.token_log_probabilities(ids, np.array([4])) == pytest.approx(
        expected, abs=1e-12
    )


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(4)
    context = rng.integers(0, 16, (3, 8))
    classes = rng.integers(0, 5, 12)
    loss_mask = (rng.random(12) < 0.8).astype(float)

    def loss(parameters):
        forward = ForwardPass(SMALL_ARCHITECTURE.unflatten(parameters), context)
        return -forward.log_probabilities(classes) @ loss_mask

    steps = 1e-6 * np.eye(len(model.parameters))
    numerical_gradient = [
        (loss(model.parameters + step) - loss(model.parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = ForwardPass(
        SMALL_ARCHITECTURE.unflatten(model.parameters), context
    ).gradient(classes, loss_mask)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_unigram_scores_are_independent_of_broadcast_size(
    spark_at_scale, corpus, broadcast_words
):
    rows = [*corpus, corpus[20], (21, corpus[22][1])]
    docs = create_documents_df(spark_at_scale, [*rows, (None, "no id")])
    scores = score_with_unigrams(
        docs, count_words(docs.where(~lm_scoring.is_held_out())), broadcast_words
    )
    per_row_scores = [
        (row.doc_id, *row[3:]) for row in scores.collect() for _ in range(row.n_rows)
    ]
    assert_same_rows(per_row_scores, run_unigram_scores_sql(rows))


def test_rows_with_duplicate_ids_are_scored_separately(spark, plain_ids, tmp_path):
    texts = ["one two three", "one two three", "four", None]
    data_dir = write_corpus_tables(
        tmp_path, documents=create_documents_df(spark, [(1, text) for text in texts])
    )
    scores = jobs.language_model_scores(spark, data_dir).collect()
    assert_same_rows(
        [(r[0], *r[2:6]) for r in scores],
        run_unigram_scores_sql([(1, t) for t in texts]),
    )
    expected_counts = [
        (len((text or "").split()) + 1, len(plain_ids(text))) for text in texts
    ]
    assert sorted((row.n_tokens, row.n_subwords) for row in scores) == sorted(
        expected_counts
    )


def test_job_scores_all_documents_and_beats_unigram_baseline(
    spark, corpus, plain_ids, tmp_path
):
    data_dir = write_corpus_tables(
        tmp_path, documents=create_documents_df(spark, [*corpus, (None, "no id")])
    )
    scores = index_rows_by_id(jobs.language_model_scores(spark, data_dir))
    assert_same_rows(
        [(row[0], *row[2:6]) for row in scores.values()], run_unigram_scores_sql(corpus)
    )
    for doc_id, text in corpus:
        row = scores[doc_id]
        assert (row.held_out, row.n_subwords) == (
            held_out(doc_id),
            len(plain_ids(text)),
        )
        assert row.score < 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_subwords))

    train_tokens = np.concatenate(
        [plain_ids(text) for n, text in corpus if not held_out(n)]
    )
    frequencies = (np.bincount(train_tokens, minlength=50_257) + 0.1) / (
        len(train_tokens) + 5025.7
    )
    held_out_docs = [(n, text) for n, text in corpus if held_out(n)]
    unigram_baseline = sum(
        np.log10(frequencies[plain_ids(text)]).sum() for _, text in held_out_docs
    )
    assert sum(scores[n].score for n, _ in held_out_docs) > 0.96 * unigram_baseline


def test_training_is_independent_of_partitioning(
    spark, spark_at_scale, subwords, corpus
):
    def fit_parameters(session, rows):
        tokenized = lm_scoring.tokenize_documents(
            create_documents_df(session, rows), subwords
        )
        return lm_scoring.train_language_model(
            tokenized, subwords, SMALL_ARCHITECTURE
        ).parameters

    rows = [*corpus[:40], corpus[30]]
    assert fit_parameters(spark, rows) == pytest.approx(
        fit_parameters(spark_at_scale, rows[::-1]), abs=1e-4
    )


@pytest.mark.parametrize("n_docs", [0, 1], ids=["no rows", "held out only"])
def test_token_distribution_is_uniform_without_training_documents(
    spark, tmp_path, n_docs
):
    doc_id = next(filter(held_out, range(100)))
    data_dir = write_corpus_tables(
        tmp_path, documents=create_documents_df(spark, [(doc_id, "the")] * n_docs)
    )
    expected = (doc_id, True, 2, 0, 0, 0.0, -2 * math.log10(50_257), 2, 50_257.0)
    assert_same_rows(
        jobs.language_model_scores(spark, data_dir), [expected] * n_docs, 1e-5
    )
