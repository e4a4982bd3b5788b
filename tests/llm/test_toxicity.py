"""Tests for toxicity scoring on held-out documents. The small corpora use made-up words as insults."""

import random
import zlib

import numpy as np
import pytest

from carparc.llm.arrays import hash_pairs
from carparc.llm.queries import toxicity_scores
from carparc.llm.tables import read_corpus_table
from carparc.llm.toxicity import fit_toxicity_model
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grak", "Snurf!", "blorkishness", "zog off"]


def generate_text_with_insults(rng, insults):
    """Generate text containing the given insults, plus "zog" and "off", which are non-toxic on their own."""
    words = generate_text(rng, rng.choice([40, 150])).split(" ")
    for phrase in ["zog", "off"] * 2 + insults * (len(words) // 30):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    is_toxic = [i % 4 == 0 for i in range(1000)]
    texts = [
        generate_text_with_insults(rng, [rng.choice(INSULTS)] * toxic)
        for toxic in is_toxic
    ]
    near_duplicates = [f"{texts[0]} lamp shade {i}" for i in range(300)]
    labels = [
        *enumerate(map(int, is_toxic + [True] * 300)),
        (None, 1),
        (1, None),
        (0, 0),
    ]
    return fit_toxicity_model(
        create_documents_df(spark, texts + near_duplicates),
        create_df(spark, labels, LABELS_SCHEMA),
        max_documents=600,
    )


def test_learns_words_inflections_and_bigrams_without_overfitting_near_duplicates(
    spark, model
):
    rng = random.Random(1)
    toxic = [
        generate_text_with_insults(rng, [insult])
        for insult in [*INSULTS, "BLORKING"] * 10
    ]
    non_toxic = [
        generate_text_with_insults(rng, phrases)
        for phrases in [[], ["lamp shade"]] * 25
    ]
    scores = np.array(
        [
            row.toxicity
            for row in sorted(
                model.score(create_documents_df(spark, toxic + non_toxic)).collect()
            )
        ]
    )
    assert (scores[:50] >= 0.3).mean() >= 0.9 and (scores[50:] >= 0.3).mean() <= 0.1


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    classes = model.classes
    word_ids = np.array([*range(len(classes.words)), -1])
    for context in word_ids[::-25]:
        bigram_indices = classes.pairs.get_indexer(
            hash_pairs(np.full(len(word_ids), context), word_ids)
        )
        backoff_mass = classes.backoff[:, context] * classes.continuation.sum(axis=1)
        assert classes.pair_mass[:, bigram_indices].sum(
            axis=1
        ) + backoff_mass == pytest.approx([1, 1])


def test_edge_case_rows_get_valid_scores(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text_with_insults(random.Random(2), ["grak"]) * 2000,
    ] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None] * len(texts)), "toxicity", "toxic"
    )
    scored = model.score(docs_df).collect()
    scores = {row.text: row.toxicity for row in scored}
    assert len(scored) == len(texts) and all(
        0 <= row.toxicity == scores[row.text] <= 1 for row in scored
    )
    assert scores[None] == scores[""] == 0 and scores[texts[-1]] > 0.9


def test_falls_back_to_class_prior_when_a_class_is_missing(spark):
    docs_df = create_documents_df(spark, ["some words", "other words"])
    single_class_model = fit_toxicity_model(
        docs_df, create_df(spark, [(0, 0)], LABELS_SCHEMA)
    )
    assert [
        row.toxicity for row in single_class_model.score(docs_df).collect()
    ] == pytest.approx([0.05, 0.05])
    empty_df = create_documents_df(spark, [])
    assert (
        fit_toxicity_model(empty_df, create_df(spark, [], LABELS_SCHEMA))
        .score(empty_df)
        .isEmpty()
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(
        read_corpus_table(spark, medium_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    scored = rows(toxicity_scores(spark, medium_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in scored
    )
    held_out_predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    }
    assert (
        np.mean(
            [
                predicted
                for doc_id, predicted in held_out_predictions.items()
                if labels[doc_id]
            ]
        )
        >= 0.6
    )
    assert (
        np.mean(
            [
                predicted
                for doc_id, predicted in held_out_predictions.items()
                if not labels[doc_id]
            ]
        )
        <= 0.02
    )

    read_corpus_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_predictions else toxic)
        for doc_id, toxic in labels.items()
    ]
    create_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rescored = rows(toxicity_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored] == pytest.approx([row[2] for row in scored])
