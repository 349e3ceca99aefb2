"""Tests for the quality and toxicity classifiers. All insults and junk text are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import jobs, quality, toxicity
from starcast.llm.linear import SampleBounds, draw_sample, link_gradient, sigmoid
from starcast.llm.tables import read_corpus_table
from starcast.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_rows_by_id,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

INSULTS_BY_GRADE = {
    1: ["silly", "daft"],
    2: ["idiot", "moron"],
    3: ["vermin", "subhuman"],
}


def generate_labeled_texts(seed, count):
    rng = random.Random(seed)
    for n in range(count):
        grade = n % 4
        insult = f"«{rng.choice(INSULTS_BY_GRADE[grade]).upper()}»" if grade else ""
        yield grade, f"{generate_text(rng, rng.randint(3, 60))} {insult} {generate_text(rng, rng.randint(3, 60))}"


@pytest.fixture(scope="module")
def severity_model(spark):
    grades, texts = zip(*generate_labeled_texts(1, 600))
    invalid_labels = [(None, 3), (0, None), (4, -1), (8, 99), (10**9, 2)]
    labels = create_literal_df(
        spark, [*enumerate(grades), (1, 1), *invalid_labels], "doc_id long, grade int"
    )
    return toxicity.fit_severity(
        create_documents_df(spark, enumerate(texts)), with_clashing_columns(labels)
    )


def test_link_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=6)
    thresholds = np.array([-1, 0.3, 2])
    targets = rng.random((6, 4))

    def loss(cutpoints):
        probabilities = -np.diff(
            sigmoid(margins[:, None] - cutpoints), prepend=1, append=0
        )
        return -(targets * np.log(probabilities)).sum(axis=1)

    numerical_gradient = [
        (loss(thresholds - step) - loss(thresholds + step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert link_gradient(margins, thresholds, targets).T == pytest.approx(
        np.array(numerical_gradient), abs=1e-6
    )


def test_severity_model_predicts_held_out_grades(spark, severity_model):
    grades, texts = zip(*generate_labeled_texts(2, 200))
    scores = index_rows_by_id(
        toxicity.score_severity(
            create_documents_df(spark, enumerate(texts)), severity_model
        )
    )
    assert np.all(np.diff(severity_model.thresholds) > 0)
    assert np.mean([scores[n].grade == grade for n, grade in enumerate(grades)]) > 0.97
    assert (
        np.mean([abs(scores[n].expected_severity - g) for n, g in enumerate(grades)])
        < 0.15
    )
    assert all(row.toxic == (row.grade > 0) for row in scores.values())


def test_toxicity_handles_edge_case_rows(spark, severity_model):
    filler = "the of and " * 100_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, filler),
        (21, filler + "vermin"),
        (None, "x"),
        (22, "a b"),
    ]
    docs = create_documents_df(spark, [*rows, rows[-1]])
    scores = toxicity.score_severity(docs, severity_model).collect()
    non_toxic_ids = [*range(len(EDGE_CASE_TEXTS)), 20, 22, 22]
    assert [row.doc_id for row in scores if row.toxic] == [21]
    assert sorted(row.doc_id for row in scores if not row.toxic) == non_toxic_ids
    filtered_df = toxicity.drop_toxic(docs, severity_model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == non_toxic_ids


def test_model_fit_on_binary_flags_predicts_increasing_severity(spark):
    rng = random.Random(3)
    insults = [word for words in INSULTS_BY_GRADE.values() for word in words]

    def make_text(n_insults):
        return " ".join([generate_text(rng, 40), *rng.sample(insults, n_insults)])

    counts = [rng.choice([0, 0, 0, 1, 3, 5]) for _ in range(500)]
    flags = create_literal_df(
        spark, [(n, c > 0) for n, c in enumerate(counts)], "doc_id long, toxic boolean"
    )
    model = toxicity.fit_severity_from_flags(
        create_documents_df(spark, enumerate(map(make_text, counts))), flags
    )
    scores = index_rows_by_id(
        toxicity.score_severity(
            create_documents_df(spark, [(n, make_text(n)) for n in range(7)]), model
        )
    )
    assert [scores[n].grade for n in (0, 1, 3, 6)] == [0, 1, 2, 3]


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs = create_documents_df(spark, [(1, "idiot")])
    empty_docs = create_documents_df(spark, [])
    model = toxicity.fit_severity_from_flags(
        docs, create_literal_df(spark, [], "doc_id long, toxic int")
    )
    assert toxicity.score_severity(docs, model).collect() == [(1, 0.0, 0, 0.0, False)]
    assert toxicity.score_severity(empty_docs, model).isEmpty()
    assert toxicity.drop_toxic(empty_docs, model).isEmpty()


def test_sample_is_bounded_stratified_and_deduplicated(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 1, 'copy', concat('a', id, ' b', id)) AS text",
        "double(id % 30 = 0) AS label",
    )
    labels = docs.select("doc_id", "label")
    sample = draw_sample(docs, labels, toxicity.word_counts, SampleBounds(max_rows=150))
    assert 100 < sample.matrix.n_rows <= 150 and sample.labels.sum() > 50
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(1 / 30)
    assert np.sum(np.bincount(sample.matrix.rows) == 1) == 1
    capped_sample = draw_sample(
        docs, labels, toxicity.word_counts, SampleBounds(150, max_entries=41)
    )
    assert 40 <= len(capped_sample.matrix.values) <= 41


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(4)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < [0.9, 0.5, 0.7, 0.8, 0.3]
    positive_prior, estimated_accuracies = quality.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert positive_prior == pytest.approx(0.7, abs=0.02)
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)


def test_quality_signals_match_hand_computed_values():
    signals = quality.compute_quality_signals(
        ["", "the CAT!! the CAT!! 12 12 a$b end."]
    )
    assert signals.n_words.tolist() == [0, 8]
    expected = {
        "plain_share": 3,
        "symbol_share": 1,
        "letterless_share": 2,
        "shouted_share": 2,
        "echo_share": 1,
        "fresh_pair_share": 7,
        "fresh_stop_share": 2,
    }
    assert {name: getattr(signals, name)[1] * 8 for name in expected} == expected


def test_quality_predictions_match_unseen_labels(spark, medium_data):
    labels = read_corpus_table(spark, medium_data, "labels")
    scored_df = jobs.quality_scores(spark, medium_data).join(labels, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_quality_handles_edge_case_rows(spark):
    rng = random.Random(5)
    good_texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(120)] + [
        generate_text(rng, 150_000)
    ]
    junk_texts = [text.upper().replace(" ", "!! ") for text in good_texts[:20]]
    texts = [*good_texts, *junk_texts, *EDGE_CASE_TEXTS]
    docs = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    )
    rows = quality.score_quality(docs, quality.fit_quality_model(docs)).collect()
    assert len(rows) == len(texts) + 1 and len(set(rows)) == len(texts)
    scores = {texts[row.doc_id]: row for row in rows}
    assert all(scores[text].keep for text in good_texts) and not any(
        scores[text].keep for text in junk_texts
    )
    assert [scores[text].quality_score for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0]
    assert all(0 <= row.quality_score <= 1 for row in rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_quality_handles_empty_training_data(spark, rows):
    docs = create_documents_df(spark, rows)
    scores = quality.score_quality(docs, quality.fit_quality_model(docs))
    assert scores.collect() == [(doc_id, 0.0, False) for doc_id, _ in rows]
