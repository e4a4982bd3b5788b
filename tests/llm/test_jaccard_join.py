"""Test the LSH-banded Jaccard join against a brute-force comparison of all document pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from carparc.llm.jaccard_join import JaccardJoin, choose_banding
from carparc.llm.queries import near_duplicate_classes
from carparc.llm.tables import read_corpus_table
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_similar_pairs(texts):
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in map(words, texts)
    ]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    similarities = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_classes(texts):
    edges, classes = reference_similar_pairs(texts), list(range(len(texts)))
    for a, b in edges:
        low, high = sorted((classes[a], classes[b]))
        classes = [low if class_id == high else class_id for class_id in classes]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, class_id, degrees[doc_id]) for doc_id, class_id in enumerate(classes)
    ]


@pytest.fixture(scope="module")
def texts():
    """Build a near-duplicate cluster, an edit chain, texts sharing a passage, and pairs at and just below the threshold."""
    rng = random.Random(0)

    def replace_words(original, n_edits):
        tokens = words(original)
        for i in rng.sample(range(len(tokens)), n_edits):
            tokens[i] = f"edit{rng.random()}"
        return " ".join(tokens)

    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(replace_words(chain[-1], 2))
    numbers = [str(number) for number in range(104)]
    long_text = generate_text(rng, 50_000)
    corpus = [
        *[replace_words(base_text, rng.randint(1, 4)) for _ in range(60)],
        *[base_text] * 50,
        *chain,
        *[f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(30)],
        *[
            " ".join(numbers[start:end])
            for start, end in ((0, 104), (0, 84), (21, 104))
        ],
        *EDGE_CASE_TEXTS,
        *["one two", "two one", "one\n two", long_text, replace_words(long_text, 300)],
    ]
    rng.shuffle(corpus)
    return corpus


def test_classes_and_edge_counts_match_reference_with_small_blocks(spark, texts):
    classes_df = JaccardJoin(block_bytes=32_000).classes(
        create_documents_df(spark, texts)
    )
    filled_texts = [text or "" for text in texts]
    assert rows(classes_df) == [
        (*row, filled_texts.index(text))
        for row, text in zip(reference_classes(texts), filled_texts)
    ]


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, texts):
    first_ids = {
        text or "": doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }.values()
    expected = [
        (a, b, similarity)
        for (a, b), similarity in reference_similar_pairs(texts).items()
        if {a, b} <= set(first_ids)
    ]
    assert 0.8 in [similarity for _, _, similarity in expected]
    assert rows(JaccardJoin().pairs(create_documents_df(spark, texts))) == expected


def test_drop_duplicates_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    first, second, third = (generate_text(rng, 100) for _ in range(3))
    records = [
        (5, first),
        (3, first + " more"),
        (3, first + " more"),
        (None, first),
        (3, second),
        (None, third),
    ]
    ids, texts = zip(*records, (None, third), (8, ""), (7, None))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids),
        "row_key",
        "rank",
        "digest",
        "buckets",
        "key",
    )
    deduplicated_df = JaccardJoin().drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        [records[1], records[4], records[5], (7, None)]
    )


def test_query_matches_reference_classes(spark, small_dir):
    texts = [
        text
        for _, text in rows(
            read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    ]
    assert rows(near_duplicate_classes(spark, small_dir)) == reference_classes(texts)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(create_documents_df(spark, [])).isEmpty()


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.99999, 160) == (29, 5)
    assert choose_banding(0.8, 0.99, 160) == (20, 7)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 20)
