"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their accuracies
from their agreement (Dawid and Skene, 1979). The resulting posteriors train a linear model on hashed words
and word shapes, which generalises to documents where the labelling functions abstain (Ratner et al., 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from carparc.llm.arrays import hash_pairs, to_list_array, lengths_to_run_ids, mix64
from carparc.llm.columns import with_text_columns
from carparc.llm.fitting import Adam, sigmoid
from carparc.llm.sampling import bounded_sample
from carparc.llm.text_statistics import (
    compute_text_counts,
    flag_repeated_words,
    compute_ratios,
)
from carparc.llm.texts import TextBatch

GOOD, ABSTAIN, BAD = 1, 0, -1

_FEATURE_BUCKETS = 1 << 18
_TRAINING_STEPS = 120
_LEARNING_RATE = 0.5
_RIDGE = 2e-6
# Added to the word count when averaging features, so a single word cannot dominate a short text's score.
_DAMPING_WORDS = 10
# Priors for the class balance and labelling function accuracies, and their strength as a document pseudo-count.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes on one of ``text_statistics.RATIO_FEATURES`` and abstains between its two thresholds."""

    share: str
    good_up_to: float
    bad_from: float

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each feature value."""
        return np.select(
            [values <= self.good_up_to, values >= self.bad_from], [GOOD, BAD], ABSTAIN
        ).astype(np.int8)


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", good_up_to=0.02, bad_from=0.15),
    LabellingFunction("marks", good_up_to=0.08, bad_from=0.25),
    LabellingFunction("odd_words", good_up_to=0.03, bad_from=0.2),
    LabellingFunction("capitals", good_up_to=0.1, bad_from=0.5),
    LabellingFunction("word_length", good_up_to=7, bad_from=15),
    LabellingFunction("repeat_words", good_up_to=0.2, bad_from=0.6),
    LabellingFunction("echo_words", good_up_to=0.05, bad_from=0.2),
    LabellingFunction("dup_lines", good_up_to=0.1, bad_from=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labelling function's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            + (votes == BAD) @ bad_log_ratio
        )


def fit_label_model(votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation over distinct vote patterns, weighted by ``doc_counts``."""

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)

    # Low-quality text usually fails only one heuristic, so start by labelling a document bad on any BAD vote.
    posterior = 1.0 - (votes == BAD).any(axis=1)
    for _ in range(500):
        good_counts = doc_counts * posterior
        bad_counts = doc_counts * (1 - posterior)
        model = LabelModel(
            float(
                estimate_rate(good_counts.sum(), doc_counts.sum(), _PRIOR_GOOD_SHARE)
            ),
            estimate_rate(
                good_counts @ (votes == GOOD),
                good_counts @ (votes != ABSTAIN),
                _PRIOR_ON_GOOD,
            ),
            estimate_rate(
                bad_counts @ (votes == BAD),
                bad_counts @ (votes != ABSTAIN),
                _PRIOR_ON_BAD,
            ),
        )
        previous_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(previous_posterior, posterior, rtol=0, atol=1e-9):
            break
    return model


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the linear scorer trained on its posteriors."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` in [0, 1] and ``kept``, which is true for scores at or above ``threshold``.

        Rows are scored independently on their full text, so duplicates get identical results. Null texts and
        texts with no words score 0. Existing columns with the output names are replaced; others pass through.
        """

        def score_batch(batch: pa.Array) -> dict[str, np.ndarray]:
            texts = TextBatch(batch)
            weight_sums = texts.count(
                texts.word_texts, self.weights[_feature_buckets(texts)].sum(axis=0)
            )
            scores = np.where(
                texts.n_words > 0,
                sigmoid(self.bias + weight_sums / (texts.n_words + _DAMPING_WORDS)),
                0.0,
            )
            return {"quality_score": scores, "kept": scores >= threshold}

        return with_text_columns(
            docs, score_batch, "quality_score double, kept boolean"
        )


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_bytes: int = 16 << 20,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the label model on the votes for all documents, then train the scorer.

    The scorer is trained on a seeded, deduplicated sample of at most ``max_training_bytes``.
    If there is no training data, it keeps every text that contains a word.
    """

    def compute_votes(texts: TextBatch) -> np.ndarray:
        ratios = compute_ratios(compute_text_counts(texts))
        return np.column_stack(
            [labeller.vote(ratios[labeller.share]) for labeller in labellers]
        )

    def label_batch(batch: pa.Array) -> dict[str, pa.Array]:
        return {
            "votes": to_list_array(
                compute_votes(TextBatch(batch)).ravel(),
                np.full(len(batch), len(labellers)),
            )
        }

    def label_and_featurize(batch: pa.Array) -> dict:
        texts = TextBatch(batch)
        return {
            "posterior": label_model.posterior(compute_votes(texts)),
            **_sparse_features(texts),
        }

    non_blank_docs = docs.select("text").filter(col("text").rlike(r"\S"))
    # Safe to collect: n labelling functions produce at most 3 ** n vote patterns, regardless of corpus size.
    pattern_counts = sorted(
        with_text_columns(non_blank_docs, label_batch, "votes array<tinyint>")
        .groupBy("votes")
        .count()
        .collect()
    )
    label_model = fit_label_model(
        np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(labellers)),
        np.array([doc_count for _, doc_count in pattern_counts]),
    )

    hashed_docs = non_blank_docs.withColumn("draw", xxhash64(lit(seed), "text"))
    sample = bounded_sample(
        hashed_docs, col("draw"), max_training_bytes, weight=octet_length("text")
    )
    schema = "posterior double, buckets array<int>, amounts array<float>"
    examples = with_text_columns(sample.distinct(), label_and_featurize, schema).drop(
        "text"
    )
    return QualityClassifier(
        label_model, *_fit_scorer(examples.toArrow().sort_by("draw"))
    )


def _feature_buckets(texts: TextBatch) -> np.ndarray:
    """Return three hashed features per word: the word, its shape, and its shape bigram with the previous word."""
    starts, ends = texts.word_spans
    shapes = np.minimum(ends - starts, 4) * 2 + flag_repeated_words(texts)
    byte_classes = _build_byte_class_table()
    for position in (starts, np.maximum(ends - 2, starts), ends - 1):
        shapes = shapes * 8 + byte_classes[texts.data[position]]
    previous_shapes = np.where(
        np.diff(texts.word_texts, prepend=-1) == 0, np.roll(shapes, 1), 1
    )
    hashes = np.stack(
        [texts.word_hashes, mix64(shapes), hash_pairs(previous_shapes, shapes)]
    )
    return (hashes & np.uint64(_FEATURE_BUCKETS - 1)).view(np.int64)


def _build_byte_class_table() -> np.ndarray:
    """Map each byte to a class: symbol (0), lowercase or non-ASCII (1), uppercase (2), digit (3) or punctuation (4)."""
    classes = np.zeros(256, np.int64)
    classes[ord("a") : ord("z") + 1] = classes[128:] = 1
    classes[ord("A") : ord("Z") + 1] = 2
    classes[ord("0") : ord("9") + 1] = 3
    classes[list(b".,;:!?'\"()")] = 4
    return classes


def _sparse_features(texts: TextBatch) -> dict[str, pa.Array]:
    flat_indices, counts = np.unique(
        texts.word_texts * _FEATURE_BUCKETS + _feature_buckets(texts),
        return_counts=True,
    )
    rows, buckets = np.divmod(flat_indices, _FEATURE_BUCKETS)
    values = counts / (texts.n_words[rows] + _DAMPING_WORDS)
    lengths = texts.count(rows)
    return {
        "buckets": to_list_array(buckets.astype(np.int32), lengths),
        "amounts": to_list_array(values.astype(np.float32), lengths),
    }


def _fit_scorer(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression with the posteriors as soft targets."""
    weights = np.zeros(_FEATURE_BUCKETS)
    bias = np.ones(1)
    if examples.num_rows:
        buckets, values = (
            examples[name].combine_chunks() for name in ("buckets", "amounts")
        )
        rows = lengths_to_run_ids(buckets.value_lengths().to_numpy())
        buckets = buckets.flatten().to_numpy().astype(np.intp)
        values = values.flatten().to_numpy()
        targets = examples["posterior"].to_numpy()
        optimiser = Adam([weights, bias], _LEARNING_RATE)
        for _ in range(_TRAINING_STEPS):
            errors = (
                sigmoid(bias + np.bincount(rows, weights[buckets] * values)) - targets
            ) / len(targets)
            optimiser.step(
                [
                    np.bincount(buckets, errors[rows] * values, _FEATURE_BUCKETS)
                    + _RIDGE * weights,
                    errors.sum(),
                ]
            )
    return weights.astype(np.float32), float(bias[0])
