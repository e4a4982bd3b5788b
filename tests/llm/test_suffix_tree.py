"""Test the distributed suffix tree against a dict-based reference implementation and a unigram baseline."""

import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from carparc.llm.packing import pack, unpack
from carparc.llm.queries import language_model_scores
from carparc.llm.suffix_tree import SuffixTree, score_by_suffix_tree
from carparc.llm.tables import read_corpus_table
from tests.comparison import plan_of, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

END_TOKEN = ""


def tokens_of(text):
    return [
        END_TOKEN,
        *words(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        ),
        END_TOKEN,
    ]


def kl_divergence(ps, qs):
    return sum(
        p * math.log(p / max(q, 1e-300))
        for p, q in zip([*ps, 1 - sum(ps)], [*qs, 1 - sum(qs)])
        if p > 1e-12
    )


class ReferenceSuffixTree:
    def __init__(self, texts, tree):
        self.tree = tree
        self.following = defaultdict(Counter)
        self.nodes = {}
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for depth in range(min(i, tree.max_depth) + 1):
                    self.following[tuple(tokens[i - depth : i])][tokens[i]] += 1
        totals = {context: counts.total() for context, counts in self.following.items()}
        self.counts = self.following[()]
        self.total = totals.get((), 0)
        for context, total in totals.items():
            frequent = {
                word: count
                for word, count in self.following[context].items()
                if count >= tree.min_count
            }
            probs = {
                w: (n / total, self.following[context[1:]][w] / totals[context[1:]])
                for w, n in frequent.items()
            }
            probs = {
                w: (p, q)
                for w, (p, q) in probs.items()
                if p > q and 2 * total * kl_divergence([p], [q]) >= tree.min_g
            }
            if probs and kl_divergence(*zip(*probs.values())) >= tree.min_divergence:
                self.nodes[context] = {
                    word: (frequent[word] - tree.discount) / total for word in probs
                }

    def probability(self, context, word):
        if context:
            node_probs = self.nodes.get(context, {})
            return node_probs.get(word, 0) + (
                1 - sum(node_probs.values())
            ) * self.probability(context[1:], word)
        pseudocount = self.tree.discount * len(self.counts) / (len(self.counts) + 1)
        return (
            max(self.counts[word] - self.tree.discount, 0) + pseudocount
        ) / self.total

    def scores(self, text):
        tokens = tokens_of(text)
        counts = [self.counts[token] for token in tokens[1:]]
        ngrams = [
            (tuple(tokens[max(i - self.tree.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        return (
            len(counts),
            sum(count > 0 for count in counts),
            self.total,
            sum(
                math.log10((count + 1) / (self.total + len(self.counts) + 1))
                for count in counts
            ),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def test_scores_match_reference_with_small_blocks_and_edge_cases(spark):
    rng = random.Random(0)
    tree = SuffixTree(min_count=3, min_g=8, block_tokens=500)
    phrases = [
        "red to the north",
        "blue to the south",
        "Red TO a close",
        "ha ha ha ha ha ha",
    ]
    texts = [
        f"{generate_text(rng, 9)} {rng.choice(phrases)} {generate_text(rng, rng.choice([0, 9]))}"
        for _ in range(400)
    ]
    texts[::40] = [*EDGE_CASE_TEXTS, generate_text(rng, 20_000)]
    texts, ids = texts + texts[:6], [None, *range(1, 400), None, *range(1, 6)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "training", "score", "block"
    )
    scored_df = score_by_suffix_tree(docs_df, col("doc_id") % 7 != 0, tree)
    assert "Exchange" not in plan_of(scored_df)

    reference = ReferenceSuffixTree(
        [text for doc_id, text in zip(ids, texts) if doc_id and doc_id % 7], tree
    )
    assert {len(context) for context in reference.nodes} == {1, 2, 3}
    assert sum(
        reference.probability(("red", "to", "the"), word)
        for word in [*reference.counts, "unseen"]
    ) == pytest.approx(1)
    results = scored_df.collect()
    assert Counter(row.doc_id for row in results) == Counter(ids)
    for row in results:
        assert row.held_out == (not row.doc_id or row.doc_id % 7 == 0)
        assert row[2:7] == pytest.approx(reference.scores(texts[row.doc_id or 0]))


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        SuffixTree(),
    )
    results = language_model_scores(spark, small_dir).collect()
    assert (
        len(results) == len(texts)
        and {row.doc_id for row in results if row.held_out} == held_out_ids
    )
    assert all(
        row[2:7] == pytest.approx(reference.scores(texts[row.doc_id]))
        for row in results
    )
    assert sum(row.score - row.base_score for row in results if row.held_out) > 0


@pytest.mark.parametrize("texts", [[], ["two words"]])
def test_handles_empty_training_set(spark, texts):
    scored_df = score_by_suffix_tree(
        create_documents_df(spark, texts), lit(False), SuffixTree(max_depth=1)
    )
    assert rows(scored_df) == [(0, True, 3, 0, 0, 0, 0, 0)] * len(texts)


def test_pack_round_trips_and_compresses_small_values():
    for values in (
        np.arange(0),
        np.arange(10_000) % 3,
        np.random.default_rng(0).random(99),
    ):
        assert unpack(pack(values), values.dtype).tolist() == values.tolist()
    assert len(pack(np.arange(10_000) % 3)) < 1000
