"""Rule-based quality filters, plus an isolation forest on text statistics to catch low-quality text they miss.

Random splits isolate an anomalous document in few steps, so a short average path length indicates an
outlier (Liu, Ting and Zhou, 2008). The rejection threshold is calibrated on labelled rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lit, xxhash64

from carparc.llm.sampling import bounded_sample
from carparc.llm.text_statistics import COUNT_COLUMNS, compute_ratios, with_text_counts
from carparc.operators.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_THRESHOLD_STEPS = 1024
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, stored one per array row. The children of node i are 2i + 1 and 2i + 2."""

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    tree_size: int

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score: 0.5 or less is normal, and 1 is the most anomalous."""
        trees = np.arange(len(self.splits))
        rows = np.arange(len(points))[:, None]
        nodes = np.zeros((len(points), len(trees)), np.intp)
        for _ in range(_max_tree_depth(self.tree_size)):
            nodes = (
                2 * nodes
                + 1
                + (
                    points[rows, self.features[trees, nodes]]
                    > self.splits[trees, nodes]
                )
            )
        expected_length = _average_path_length(self.tree_size)
        return (
            0.5 ** (self.path_lengths[trees, nodes].mean(axis=1) / expected_length)
            if expected_length
            else np.full(len(points), 0.5)
        )


def fit_isolation_forest(
    points: np.ndarray, trees: int, tree_size: int, seed: int
) -> IsolationForest:
    """Fit each tree on an independent subsample of ``tree_size`` points, or on all points if there are fewer."""
    rng = np.random.default_rng(seed)
    tree_size = min(tree_size, len(points))
    max_depth = _max_tree_depth(tree_size)
    shape = (trees, 2 ** (max_depth + 1) - 1)
    # A node that cannot be split keeps an infinite threshold, which routes all points to its left child.
    forest = IsolationForest(
        np.zeros(shape, np.int8), np.full(shape, np.inf), np.zeros(shape), tree_size
    )

    def build_subtree(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
        splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
        if depth == max_depth or not len(splittable_features):
            leftmost_leaf = ((node + 1) << (max_depth - depth)) - 1
            forest.path_lengths[tree, leftmost_leaf] = depth + _average_path_length(
                len(samples)
            )
            return
        feature = forest.features[tree, node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        values = samples[:, feature]
        split = forest.splits[tree, node] = rng.uniform(values.min(), values.max())
        build_subtree(tree, 2 * node + 1, depth + 1, samples[values <= split])
        build_subtree(tree, 2 * node + 2, depth + 1, samples[values > split])

    for tree in range(trees):
        build_subtree(tree, 0, 0, points[rng.permutation(len(points))[:tree_size]])
    return forest


def _max_tree_depth(tree_size: int) -> int:
    return max(tree_size - 1, 0).bit_length()


def _average_path_length(n_samples: int) -> float:
    """Return the expected depth of a point in a random tree built on ``n_samples`` points."""
    return 2 * sum(1 / count for count in range(2, n_samples + 1))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 200,
    tree_size: int = 256,
    min_good_kept: float = 0.98,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``anomaly_score`` and ``kept`` for each document.

    The fixed rules reject texts that are too short or too repetitive, including null and empty ones. The
    forest is fitted on a seeded sample of at most ``trees * tree_size`` passing rows, then scores every row.
    Its threshold is calibrated on all passing rows with a ``quality`` of 0 or 1 in ``labels``, and is 0.75 if
    there are none. Conflicting labels resolve to good. Duplicate rows get identical results, a null ``doc_id``
    is treated as unlabelled, other columns are ignored, and empty input returns an empty result.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    doc_stats = (
        with_text_counts(docs.select("doc_id", "text"))
        .drop("text")
        .withColumn("base_failed", base_failed)
    )
    doc_stats = materialize(doc_stats, "rule-counts")

    sampling_hash = xxhash64(lit(seed), *COUNT_COLUMNS)
    sample = (
        bounded_sample(
            doc_stats.filter("NOT base_failed"), sampling_hash, trees * tree_size
        )
        .select(*COUNT_COLUMNS)
        .distinct()
    )
    points = _feature_matrix(
        sample.toArrow().sort_by([(name, "ascending") for name in COUNT_COLUMNS])
    )
    forest = fit_isolation_forest(points, trees, tree_size, seed)
    scored = materialize(
        doc_stats.withColumn("anomaly_score", _anomaly_score(forest)), "anomaly-scores"
    )

    threshold = calibrate_threshold(
        scored.filter("NOT base_failed"), labels, min_good_kept
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") < threshold)
    )


def calibrate_threshold(
    scored: DataFrame, labels: DataFrame, min_good_kept: float
) -> float:
    """Return the ``anomaly_score`` threshold that minimises classification errors on the labelled rows.

    Rows at or above the threshold are rejected. It is at least 0.5 and has a recall of at least
    ``min_good_kept`` on good rows. Ties are broken by taking the median candidate.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("quality"))
    )
    score_bin = floor(col("anomaly_score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.select("doc_id", score_bin)
        .join(doc_labels, "doc_id")
        .groupBy("quality", "step")
        .count()
    )
    counts = np.zeros((2, _THRESHOLD_STEPS + 2), np.int64)
    for quality, bin_index, count in histogram.collect():
        counts[quality, bin_index + 1] = count
    bad_kept, good_kept = counts.cumsum(axis=1)
    thresholds = np.arange(_THRESHOLD_STEPS + 2) / _THRESHOLD_STEPS
    is_feasible = (thresholds >= 0.5) & (good_kept >= min_good_kept * good_kept[-1])
    errors = np.where(is_feasible, bad_kept + good_kept[-1] - good_kept, np.inf)
    best_thresholds = thresholds[errors == errors.min()]
    return float(best_thresholds[(len(best_thresholds) - 1) // 2])


def _feature_matrix(counts: Mapping[str, pa.Array] | pa.Table) -> np.ndarray:
    return np.column_stack(
        list(
            compute_ratios(
                {name: counts[name].to_numpy() for name in COUNT_COLUMNS}
            ).values()
        )
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def anomaly_score(*counts: pa.Array) -> pa.Array:
        points = _feature_matrix(dict(zip(COUNT_COLUMNS, counts)))
        batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
        return pa.array(np.concatenate([forest.score(batch) for batch in batches]))

    return anomaly_score(*COUNT_COLUMNS)
