"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model. Each deeper node is a context of preceding words, retained only if its
next-word distribution diverges from that of its suffix. Each word is scored using the longest retained
suffix of its history, smoothed by interpolation with the shorter contexts.

The tree grows with the corpus, so it is never collected or broadcast. N-grams are counted level by level
across blocks of documents, and each block receives only the nodes that its own documents need.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, greatest, inline, lit, log

from carparc.llm.arrays import (
    distinct_hashes,
    hash_pairs,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from carparc.llm.block_counts import Blocks
from carparc.llm.columns import limit_arrow_batch_size
from carparc.llm.packing import pack, unpack
from carparc.llm.texts import TextBatch, iter_text_slices

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>, words binary, uses binary, ranks binary"
_SIGNIFICANT_NGRAM_SCHEMA = (
    "key long, count long, context_count long, after_suffix double"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double, mean_depth double"
)
# Hash of the end-of-text token. It also serves as the context of a text's first word, and sorts first.
_END_TOKEN = 0


@dataclass(frozen=True)
class _NgramLevel:
    """A block's n-grams of a single order.

    Attributes:
        keys: distinct n-gram hashes in ascending order.
        slots: for each token position, the index in ``keys`` of the n-gram ending there, or -1.
        totals: corpus-wide totals for the keys from ``Blocks.count``, or None if not yet counted.
    """

    keys: np.ndarray
    slots: np.ndarray
    totals: np.ndarray | None

    @cached_property
    def counts(self) -> np.ndarray:
        """Corpus-wide count per slot, with a trailing 0 for slot -1."""
        return np.append(np.abs(self.totals), 0)


class _SignificantNgrams(NamedTuple):
    """N-grams whose last word is significantly more likely after the full context than after the context's suffix."""

    slot: np.ndarray
    context: np.ndarray
    count: np.ndarray
    context_count: np.ndarray
    after_suffix: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """Suffix tree hyperparameters, and the training and scoring steps that run on executors.

    Attributes:
        max_depth: maximum context length in words; at least 1.
        min_count: minimum n-gram count for significance testing. Rarer n-grams back off to the suffix.
        min_g: minimum G statistic for a word to be significantly more likely after a context than after its suffix.
        min_divergence: minimum Kullback-Leibler divergence from its suffix, in nats, for a context to be retained.
        discount: absolute discount subtracted from each count and redistributed to the shorter context.
        block_tokens: approximate number of tokens a task holds in memory at once. Does not affect the result.
    """

    max_depth: int = 3
    min_count: int = 10
    min_g: float = 20.0
    min_divergence: float = 0.01
    discount: float = 0.75
    block_tokens: int = 3_000_000

    def cut_into_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize a partition's documents and pack them into one row per block."""
        doc_batches, tokens = [], []
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                texts = TextBatch(batch["text"][row_slice], lower=True)
                tokens.append(
                    np.insert(texts.word_hashes, np.cumsum(texts.n_words), _END_TOKEN)
                )
                metadata = batch.drop_columns("text").take(
                    np.arange(row_slice.start, row_slice.stop)
                )
                doc_batches.append(
                    metadata.append_column("lengths", pa.array(texts.n_words + 1))
                )
                if sum(map(len, tokens)) >= self.block_tokens:
                    yield _encode_block(doc_batches, tokens)
                    doc_batches, tokens = [], []
        if doc_batches:
            yield _encode_block(doc_batches, tokens)

    def _levels(
        self, block: pa.Table, responses: list[np.ndarray]
    ) -> list[_NgramLevel]:
        """Build the n-gram levels counted so far, plus the next level if there is one.

        Uses Apriori pruning: an n-gram can only be frequent if its prefix and suffix both are, so others are skipped.
        """
        totals, (vocab, tokens) = [*responses, None], _decode_block(block)
        levels = [_NgramLevel(vocab, tokens, totals[0])]
        while len(levels) <= self.max_depth and (prev := levels[-1]).totals is not None:
            is_frequent = (prev.counts >= self.min_count)[prev.slots]
            is_context = (
                is_frequent
                if len(levels) == 1
                else is_frequent & (tokens != _END_TOKEN)
            )
            ends = np.flatnonzero(is_context[:-1] & is_frequent[1:]) + 1
            if len(levels) == self.max_depth > 1:
                # Prune on the upper bound G <= 2 * (suffix count - context count), which is 0 in duplicated text.
                context_count, suffix_count = (
                    level.counts[level.slots[ends - 1]] for level in (prev, levels[-2])
                )
                ends = ends[2 * (suffix_count - context_count) >= self.min_g]
            slots = np.full(len(tokens), -1, np.int32)
            hashes = hash_pairs(prev.keys[prev.slots[ends - 1]], vocab[tokens[ends]])
            keys, slots[ends] = distinct_hashes(hashes)
            levels.append(_NgramLevel(keys, slots, totals[len(levels)]))
        return levels

    def count_next_level(
        self, block: pa.Table, responses: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's next-order n-gram hashes and their counts in its training documents."""
        level = self._levels(block, responses)[-1]
        slots = level.slots[_training_mask(block)]
        return level.keys, np.bincount(slots[slots >= 0], minlength=len(level.keys))

    def _surprises(
        self, levels: list[_NgramLevel], depth: int, train_tokens: int
    ) -> _SignificantNgrams:
        ngrams = levels[depth]
        prev = levels[depth - 1]
        prev2 = levels[depth - 2]
        positions = np.empty(len(ngrams.counts), np.int32)
        positions[ngrams.slots] = np.arange(len(ngrams.slots), dtype=np.int32)
        slot = np.flatnonzero(ngrams.counts)
        ends = positions[slot]
        context = prev.slots[ends - 1]
        count = ngrams.counts[slot]
        context_count = prev.counts[context]
        p = count / context_count
        q = prev.counts[prev.slots[ends]] / (
            prev2.counts[prev2.slots[ends - 1]] if depth > 1 else train_tokens
        )
        g = (
            2
            * context_count
            * (_kl_divergence_term(p, q) + _kl_divergence_term(1 - p, 1 - q))
        )
        is_significant = (p > q) & (g >= self.min_g)
        return _SignificantNgrams(
            *(
                values[is_significant]
                for values in (slot, context, count, context_count, q)
            )
        )

    def report_surprises(
        self, train_tokens: int, block: pa.Table, responses: list[np.ndarray]
    ) -> pa.Table:
        """Return only the significant n-grams owned by this block, so that each is emitted exactly once."""
        levels = self._levels(block, responses)
        tables = []
        for depth in range(1, len(levels)):
            significant = self._surprises(levels, depth, train_tokens)
            table = pa.table(
                {
                    "key": levels[depth - 1].keys[significant.context].view(np.int64),
                    **significant._asdict(),
                }
            )
            tables.append(
                table.drop_columns(["slot", "context"]).filter(
                    levels[depth].totals[significant.slot] < 0
                )
            )
        return pa.concat_tables(tables)

    def score_block(
        self,
        train_tokens: int,
        vocab_size: int,
        block: pa.Table,
        responses: list[np.ndarray],
    ) -> pa.Table:
        """Score a block's documents, interpolating token probabilities from the root to the longest retained context."""
        levels = self._levels(block, responses)
        n_symbols = vocab_size + 1
        counts, tokens = levels[0].counts, levels[0].slots
        discounted = (
            np.maximum(counts - self.discount, 0)
            + self.discount * vocab_size / n_symbols
        )
        probabilities = (
            (discounted / train_tokens)[tokens]
            if train_tokens
            else np.ones(len(tokens))
        )
        depths = np.zeros(len(tokens), np.int8)
        for depth, (contexts, ngrams, retained_counts) in enumerate(
            zip(levels, levels[1:], responses[len(levels) :]), 1
        ):
            # Probability mass that each context assigns directly, in total and per word. The rest backs off to its suffix.
            context_mass = np.zeros(len(contexts.counts))
            ngram_mass = np.zeros(len(ngrams.counts))
            context_mass[contexts.counts > 0] = (
                retained_counts.view(np.float64) / contexts.counts[contexts.counts > 0]
            )
            sig = self._surprises(levels, depth, train_tokens)
            ngram_mass[sig.slot] = (
                (context_mass[sig.context] > 0)
                * (sig.count - self.discount)
                / sig.context_count
            )
            probabilities[1:] *= (1 - context_mass)[contexts.slots[:-1]]
            probabilities += ngram_mass[ngrams.slots]
            depths[1:][(context_mass > 0)[contexts.slots[:-1]]] = depth

        lengths = block["lengths"][0].values.to_numpy()

        def sum_per_doc(values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
            return np.add.reduceat(
                values[1:], lengths_to_offsets(lengths)[:-1], dtype=dtype
            )

        columns = {
            "doc_id": block["doc_ids"][0].values,
            "held_out": ~block["training"][0].values.to_numpy(zero_copy_only=False),
            "n_tokens": lengths,
            "n_known": sum_per_doc((counts > 0)[tokens], np.int64),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": sum_per_doc(
                np.log10((counts + 1) / (train_tokens + n_symbols))[tokens]
            ),
            "score": sum_per_doc(np.log10(probabilities)),
            "mean_depth": sum_per_doc(depths) / lengths,
        }
        return pa.table(columns)


def score_by_suffix_tree(
    docs: DataFrame, training: Column, tree: SuffixTree = SuffixTree()
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    Tokens are ASCII-lowercased words followed by one end token. Each input row yields ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10 probability under the
    tree), ``base_score`` (log10 probability under an add-one unigram model) and ``mean_depth`` (mean context length).

    A null or empty text contains only the end token. Duplicate rows are counted and scored separately, IDs may
    be null, and other columns are ignored. All out-of-vocabulary words share one symbol, so both scores are 0
    when there are no training rows. Empty input produces empty output.
    """
    input_df = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        training.eqNullSafe(True).alias("training"),
    )
    blocks = Blocks.store(
        limit_arrow_batch_size(input_df).mapInArrow(tree.cut_into_blocks, _BLOCK_SCHEMA)
    )
    sizes_df = (
        blocks.rows.select(inline(arrays_zip("training", "lengths")))
        .groupBy("training")
        .sum("lengths")
    )
    token_counts = dict(sizes_df.collect())
    train_tokens = token_counts.get(True, 0)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    blocks = replace(
        blocks,
        shards=max(
            math.ceil(sum(token_counts.values()) / tree.block_tokens), 2 * parallelism
        ),
    )

    for min_count in [1, *[tree.min_count] * tree.max_depth]:
        blocks = blocks.count(tree.count_next_level, min_count)
    nodes_df = _retained_contexts(
        blocks.map(
            partial(tree.report_surprises, train_tokens), _SIGNIFICANT_NGRAM_SCHEMA
        ),
        tree,
    )
    score_fn = partial(tree.score_block, train_tokens, blocks.reached(topic=0))
    return blocks.notify(nodes_df, counts=tree.max_depth).map(score_fn, _SCORE_SCHEMA)


def _retained_contexts(significant_df: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return the ``key`` and total discounted count (``value``) of each context that meets ``min_divergence``.

    The KL divergence from the suffix treats each significant word separately and pools all other words.
    """
    p = col("count") / col("context_count")
    q = col("after_suffix")
    other_p, other_q = (greatest(1 - F.sum(prob), lit(1e-300)) for prob in (p, q))
    contexts_df = significant_df.groupBy("key").agg(
        (F.sum(p * log(p / q)) + other_p * log(other_p / other_q)).alias("divergence"),
        F.sum(col("count") - float(tree.discount)).alias("value"),
    )
    return contexts_df.where(col("divergence") >= tree.min_divergence).drop(
        "divergence"
    )


def _encode_block(
    doc_batches: list[pa.RecordBatch], tokens: list[np.ndarray]
) -> pa.RecordBatch:
    """Dictionary-encode documents into one row: the vocabulary (``words``) and all tokens, with a leading end token.

    Tokens are stored as ``ranks`` by word frequency (``uses``), since small integers compress best.
    """
    codes, vocab = pd.factorize(
        np.concatenate([np.array([_END_TOKEN], np.uint64), *tokens]), sort=True
    )
    list_columns = [
        to_list_array(column, [len(column)])
        for column in pa.concat_batches(doc_batches).columns
    ]
    word_counts = np.bincount(codes)
    ranks = np.argsort(np.argsort(-word_counts, kind="stable"))[codes]
    packed = [pa.array([pack(values)]) for values in (vocab, word_counts, ranks)]
    return pa.record_batch(
        [*list_columns, *packed],
        ["doc_ids", "training", "lengths", "words", "uses", "ranks"],
    )


def _decode_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted word hashes and each token's index into them."""
    vocab, word_counts, ranks = (
        unpack(block[name][0].as_py(), np.int64) for name in ("words", "uses", "ranks")
    )
    return (
        vocab.view(np.uint64),
        np.argsort(-word_counts, kind="stable").astype(np.int32)[ranks],
    )


def _training_mask(block: pa.Table) -> np.ndarray:
    training, lengths = (
        block[name][0].values.to_numpy(zero_copy_only=False)
        for name in ("training", "lengths")
    )
    return np.append(False, training[lengths_to_run_ids(lengths)])


def _kl_divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Compute p * log(p / q), defined as 0 where p is 0."""
    return p * np.log(np.maximum(p, 1e-300) / np.maximum(q, 1e-300))
