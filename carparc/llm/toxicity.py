"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on ordinary text.

A text is scored by its per-word log-likelihood ratio. Most n-grams are too rare or too evenly distributed
to separate the classes, and their sampling noise would outweigh the few discriminative ones. Both models
therefore use pooled counts for those n-grams, and back off to a shared continuation distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    lower,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from carparc.llm.arrays import hash_pairs, lengths_to_offsets, places, find_true_runs
from carparc.llm.columns import with_text_columns
from carparc.llm.fitting import Calibration, fit_calibration
from carparc.llm.sampling import bounded_sample
from carparc.llm.texts import TextBatch, iter_text_slices
from carparc.operators.ordering import first_per_group
from carparc.operators.scratch import materialize, scratch_scope

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75

# Words in fewer documents than this map to the unknown token; bigrams below it give their mass to the backoff.
_MIN_COUNT = 3
# An n-gram gets class-specific counts if a G-test (p < 0.01) shows at least this odds ratio for either class.
_MIN_ODDS_RATIO, _MIN_G = 2.0, 6.63
_STEM_BYTES = 6
_START_TOKEN = np.uint64(0)


class _TokenizedTexts(TextBatch):
    """Texts tokenized into alphanumeric runs, so that punctuation cannot mask a toxic word.

    Long runs are split into a stem and a suffix token, so that inflected forms share the stem's statistics.
    """

    @cached_property
    def in_word(self) -> np.ndarray:
        return self.between("a", "z") | self.between("0", "9") | (self.data >= 128)

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = find_true_runs(self.in_word)
        long_words = np.flatnonzero(ends - starts > _STEM_BYTES)
        stem_ends = starts[long_words] + _STEM_BYTES
        return np.insert(starts, long_words + 1, stem_ends), np.insert(
            ends, long_words, stem_ends
        )

    def preceding(self, offset: int) -> np.ndarray:
        """Return the hash of the word ``offset`` positions before each word, or the start token if there is none."""
        return np.where(
            places(self.n_words) >= offset,
            np.roll(self.word_hashes, offset),
            _START_TOKEN,
        )


@dataclass(frozen=True)
class ClassModels:
    """Per-class language models. Each array has one row per class and a last column for out-of-vocabulary entries.

    P(word | context) = pair_mass[context, word] + backoff[context] * continuation[word]
    """

    words: pd.Index
    pairs: pd.Index
    continuation: np.ndarray
    backoff: np.ndarray
    pair_mass: np.ndarray

    def log_likelihoods(
        self, lowercase_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean per-word log-likelihood under each class, and its word count."""
        tokens = _TokenizedTexts(lowercase_texts)
        word_ids = self.words.get_indexer(tokens.word_hashes)
        context_ids = np.where(places(tokens.n_words) > 0, np.roll(word_ids, 1), -1)
        bigram_ids = self.pairs.get_indexer(hash_pairs(context_ids, word_ids))
        log_prob_sums = [
            tokens.count(
                tokens.word_texts,
                np.log(
                    mass[bigram_ids] + backoff[context_ids] * continuation[word_ids]
                ),
            )
            for mass, backoff, continuation in zip(
                self.pair_mass, self.backoff, self.continuation
            )
        ]
        return np.array(log_prob_sums) / np.maximum(tokens.n_words, 1), tokens.n_words


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration that maps their log-likelihood ratio to a probability."""

    classes: ClassModels
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio`` (toxic minus ordinary log-likelihood per word) and ``toxicity`` (0 to 1).

        Scores depend only on the full text, so duplicate rows get identical results. Null texts and texts with
        no words get 0 for both. Existing columns with these two names are replaced; all others pass through.
        """

        def score_batch(lowercase_texts: pa.Array) -> dict[str, np.ndarray]:
            (ordinary, toxic), n_words = self.classes.log_likelihoods(lowercase_texts)
            log_ratios = toxic - ordinary
            return {
                "log_ratio": log_ratios,
                "toxicity": np.where(n_words > 0, self.calibration(log_ratios), 0.0),
            }

        return with_text_columns(
            docs, score_batch, "log_ratio double, toxicity double", lower("text")
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    To bound model size, each class uses a seeded, deduplicated sample of at most ``max_documents`` labels and
    ``max_bytes`` of text. Calibration restores the true class priors. Documents with conflicting labels are
    treated as toxic. If either class has no text, the model predicts the labels' toxic rate for every text.
    """
    label = col("toxic")
    doc_labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(
        "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        doc_labels = materialize(
            doc_labels.agg(F.max("toxic").cast("int").alias("toxic")), "toxic-labels"
        )
        label_counts = np.array(
            doc_labels.agg(*[count_if(label == value) for value in (0, 1)]).first()
        )
        sampled_labels = bounded_sample(
            doc_labels, xxhash64(lit(seed), "doc_id"), max_documents, stratum=label
        )
        texts = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("toxic", "text")
        )
        texts = materialize(_drop_near_duplicates(texts), "labelled-texts")
        texts = bounded_sample(
            texts, xxhash64(lit(seed), "text"), max_bytes, octet_length("text"), label
        )

        class_models = _build_class_models(*_count_ngrams(texts))
        prior_model = ToxicityModel(
            class_models,
            Calibration(
                0.0, float(np.log((label_counts[1] + 0.1) / (label_counts[0] + 0.9)))
            ),
        )
        scored = prior_model.score(texts).select("toxic", "log_ratio").toArrow()
    scored = scored.sort_by([("toxic", "ascending"), ("log_ratio", "ascending")])
    toxic = scored["toxic"].to_numpy()
    log_ratios = scored["log_ratio"].to_numpy()
    sample_counts = np.bincount(toxic, minlength=2)
    if not sample_counts.all():
        return prior_model
    return ToxicityModel(
        class_models,
        fit_calibration(log_ratios, toxic == 1, (label_counts / sample_counts)[toxic]),
    )


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Keep one text per class and MinHash value, so that near-duplicates cannot bias the calibration."""

    def compute_min_hashes(batch: pa.Array) -> dict[str, np.ndarray]:
        text_indices, hashes = TextBatch(batch).shingles(5)
        return {
            "min_hash": np.minimum.reduceat(
                hashes, lengths_to_offsets(np.bincount(text_indices))[:-1]
            ).view(np.int64)
        }

    hashed = with_text_columns(texts, compute_min_hashes, "min_hash long")
    return first_per_group(hashed, ["toxic", "min_hash"], ["text"]).drop("min_hash")


def _extract_bigram_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each bigram in each text, with its preceding word."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            tokens = _TokenizedTexts(batch["text"][row_slice])
            text_word_hashes = hash_pairs(tokens.word_texts, tokens.word_hashes)
            context = tokens.preceding(1)
            columns = {
                "class": batch["toxic"][row_slice].to_numpy()[tokens.word_texts],
                "before": tokens.preceding(2).view(np.int64),
                "context": context.view(np.int64),
                "word": tokens.word_hashes.view(np.int64),
                "new_word": ~pd.Index(text_word_hashes).duplicated(),
            }
            yield pa.record_batch(columns).filter(
                ~pd.Index(hash_pairs(context, text_word_hashes)).duplicated()
            )


def _count_ngrams(texts: DataFrame) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return per-class counts of the in-vocabulary unigrams and bigrams, and per-class totals over all unigrams.

    As in Kneser-Ney, an n-gram is counted once per distinct preceding word, so duplicated passages count
    once. It is also counted at most once per text, so that no single text can make it appear toxic.
    """
    schema = "class int, before long, context long, word long, new_word boolean"
    occurrences = texts.withColumn("text", lower("text")).mapInArrow(
        _extract_bigram_occurrences, schema
    )
    bigrams = occurrences.groupBy("class", "context", "word").agg(
        count_distinct("before").alias("count"), count_if("new_word").alias("texts")
    )
    bigrams = materialize(bigrams, "word-pairs")
    unigrams = bigrams.groupBy("class", "word").agg(
        least(count("*"), F.sum("texts")).alias("count"), F.sum("texts").alias("texts")
    )
    unigrams = materialize(unigrams, "words")

    class_count_aggs = [
        zeroifnull(F.sum(when(col("class") == label, col("count")))).alias(name)
        for label, name in enumerate(CLASSES)
    ]
    context_totals = bigrams.groupBy(col("context").alias("word")).agg(
        F.sum("count").alias("followers")
    )
    vocab_unigrams = (
        unigrams.groupBy("word")
        .agg(*class_count_aggs, F.sum("texts").alias("texts"))
        .where(f"texts >= {_MIN_COUNT}")
    )
    bigram_counts = (
        bigrams.where(col("context") != int(_START_TOKEN))
        .groupBy("context", "word")
        .agg(*class_count_aggs)
    )
    return (
        vocab_unigrams.join(context_totals, "word", "left")
        .fillna(0)
        .toArrow()
        .sort_by("word"),
        bigram_counts.where(f"ordinary + toxic >= {_MIN_COUNT}")
        .toArrow()
        .sort_by("word"),
        np.array(unigrams.agg(*class_count_aggs).first()),
    )


def _build_class_models(
    unigrams: pa.Table, bigrams: pa.Table, class_totals: np.ndarray
) -> ClassModels:
    class_priors = (class_totals + 1) / (class_totals.sum() + 2)
    vocabulary = pd.Index(unigrams["word"].to_numpy().view(np.uint64))

    pooled, counts = _class_counts(unigrams, class_priors)
    oov_count = class_totals.sum() - pooled.sum() + 1
    pooled = np.append(pooled, oov_count)
    counts = np.column_stack([counts, [oov_count, oov_count]])
    discounted_mass = np.maximum(counts - DISCOUNT, 0) / counts.sum(
        axis=1, keepdims=True
    )
    continuation = (
        discounted_mass
        + (1 - discounted_mass.sum(axis=1, keepdims=True)) * pooled / pooled.sum()
    )

    context_ids = vocabulary.get_indexer(bigrams["context"].to_numpy().view(np.uint64))
    word_ids = vocabulary.get_indexer(bigrams["word"].to_numpy().view(np.uint64))

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(context_ids, row, len(vocabulary) + 1) for row in values]
        )

    pooled, counts = _class_counts(bigrams, class_priors)
    context_totals = np.append(unigrams["followers"].to_numpy(), 0) + sum_by_context(
        counts - pooled
    )
    pair_mass = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        context_totals[:, context_ids], 1
    )
    return ClassModels(
        vocabulary,
        pd.Index(hash_pairs(context_ids, word_ids)),
        continuation,
        backoff=1 - sum_by_context(pair_mass),
        pair_mass=np.column_stack([pair_mass, [0, 0]]),
    )


def _class_counts(
    ngrams: pa.Table, class_priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pooled counts and per-class counts at the pooled scale, pooling n-grams that fail the G-test."""
    counts = np.array([ngrams[name].to_numpy() for name in CLASSES], np.float64)
    pooled = counts.sum(axis=0)
    odds = class_priors[1] / class_priors[0]
    toxic_share = np.clip(
        counts[1] / pooled,
        odds / (odds + _MIN_ODDS_RATIO),
        odds / (odds + 1 / _MIN_ODDS_RATIO),
    )
    expected = pooled * np.array([1 - toxic_share, toxic_share])
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    return pooled, np.where(
        g_statistic >= _MIN_G, counts / class_priors[:, None], pooled
    )
