"""Test that the label model recovers known accuracies and that the classifier agrees with held-out labels."""

import random

import numpy as np
import pytest

from carparc.llm.quality_classifier import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_classifier,
)
from carparc.llm.queries import quality_scores
from carparc.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.8, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.7, 0.4])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    results = (
        quality_scores(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in results if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in results if row.quality == 0]) <= 0.05


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(0)
    docs_df = create_documents_df(
        spark, [generate_text(rng, rng.choice([3, 30, 300])) for _ in range(200)]
    )
    assert (
        fit_quality_classifier(docs_df, max_training_bytes=50_000)
        .score(docs_df)
        .filter("NOT kept")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    clean_texts = [
        generate_text(rng, 60_000),
        *[generate_text(rng, 100) for _ in range(60)],
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *clean_texts]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None] * len(texts)),
        "KEPT",
        "votes",
        "draw",
        "fields",
    )
    results = fit_quality_classifier(docs_df).score(docs_df).collect()
    assert len(results) == len(texts)
    assert len({(row.text, row.quality_score) for row in results}) == len(set(texts))
    assert all(
        row.votes == row.fields == row["a.b`c"] == "extra"
        and 0 <= row.quality_score <= 1
        for row in results
    )
    assert all(row.kept for row in results if row.text in clean_texts)
    assert {
        (row.quality_score, row.kept)
        for row in results
        if row.text in EDGE_CASE_TEXTS[:3]
    } == {(0, False)}


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert fit_quality_classifier(docs_df).score(docs_df).isEmpty()
