"""Test rule statistics against a Python reference, and the isolation forest on injected outliers and held-out labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from carparc.llm.quality_rules import (
    calibrate_threshold,
    fit_isolation_forest,
    apply_quality_rules,
)
from carparc.llm.queries import rule_verdicts
from carparc.llm.tables import read_corpus_table
from carparc.llm.text_statistics import compute_text_counts
from carparc.llm.texts import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
    words,
)

BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.none() | st.text("aé#  \n\r", max_size=60) | st.text("a ", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_counts_do_not_leak_across_texts_in_a_batch(texts):
    counts = compute_text_counts(TextBatch(pa.array(texts, pa.string())))
    assert list(zip(*[counts[name].tolist() for name in BASE_FEATURES])) == list(
        map(plain_counts, texts)
    )


def test_query_matches_reference_counts_and_applies_base_rules(spark, small_dir):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = rule_verdicts(spark, small_dir).collect()
    assert {row.doc_id: row[1:6] for row in results} == {
        doc_id: plain_counts(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in results
    )
    assert not any(row.base_failed and row.kept for row in results)


def test_isolation_forest_rejects_held_out_low_quality_documents_that_pass_base_rules(
    spark, medium_dir
):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    base_passed_df = apply_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    held_out = base_passed_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in held_out if row.quality == 1]) >= 0.96
    assert np.mean([row.kept for row in held_out if row.quality == 0]) <= 0.2


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(2000, 3)), [[9, 9, 9]]])
    scores = fit_isolation_forest(points, trees=100, tree_size=256, seed=0).score(
        points
    )
    assert scores.argmax() == 2000 and scores[-1] > 0.7 and np.median(scores) < 0.5


def test_threshold_minimizes_errors_subject_to_min_good_kept(spark):
    examples = (
        [(0.4, 1)] * 8 + [(0.625, 0)] * 5 + [(0.75, 1)] * 2 + [(0.875, 0), (0.9, None)]
    )
    scored_df = create_df(
        spark,
        [(doc_id, score) for doc_id, (score, _) in enumerate(examples)],
        "doc_id long, anomaly_score double",
    )
    labels_df = create_df(
        spark,
        [(doc_id, quality) for doc_id, (_, quality) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    assert 0.5 <= calibrate_threshold(scored_df, labels_df, min_good_kept=0.8) <= 0.625
    assert 0.75 < calibrate_threshold(scored_df, labels_df, min_good_kept=0.9) <= 0.875
    assert (
        calibrate_threshold(
            scored_df, create_df(spark, [], LABELS_SCHEMA), min_good_kept=0.9
        )
        == 0.75
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 80_000)] * 2
    ids = [None, *range(1, len(texts) // 2)] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "n_words", "kept", "quality"
    )
    results = apply_quality_rules(
        docs_df, create_df(spark, [(None, 1), (9, 1), (9, 0), (2, None)], LABELS_SCHEMA)
    ).collect()
    assert Counter(row[:6] for row in results) == Counter(
        (doc_id, *plain_counts(text)) for doc_id, text in zip(ids, texts)
    )
    assert sorted(row.doc_id for row in results if not row.base_failed) == [6, 6, 9, 9]
    assert len(set(results)) == len(results) / 2 and all(
        row.kept for row in results if row.doc_id == 9
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    ).isEmpty()
