"""Multinomial logistic regression that keeps its weights sharded across executors during training.

MLlib sends the driver one value per feature and class on every pass over the data. Here, examples are
partitioned into blocks and weights into shards, and each pass shuffles between the two. L-BFGS needs only inner
products to choose its next step, so only those are collected to the driver (Chen, Wang and Zhou, 2014).
The loss, scaling, initialisation and line search match MLlib's, so both produce the same model.
"""

import math
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, unwrap_udt

from carparc.operators.scratch import new_scratch_path, scratch_scope

# Pickle this module by value, so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHARD_WEIGHTS = 1 << 18
_BLOCK_OCCURRENCES = 1 << 20
_REMEMBERED_STEPS = 10
_STEPS_PER_CHECKPOINT = 10
_MAX_TRIALS = 20
_MIN_DECREASE = 1e-4
_MAX_SLOPE = 0.9
_TOLERANCE = 1e-6


class _ExampleBlock(NamedTuple):
    """Examples in sparse COO format. ``columns`` indexes the concatenated per-shard feature indices in ``places``."""

    classes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    places: list[np.ndarray]


class _FeatureShard(NamedTuple):
    """Every nth feature, with the local indices each block uses (``places``) and ``weights`` in standardised space.

    ``basis`` holds the gradient, followed by the L-BFGS history of (step, gradient change) pairs, newest first.
    """

    places: list[np.ndarray]
    means: np.ndarray
    scales: np.ndarray
    penalties: np.ndarray
    weights: np.ndarray
    basis: np.ndarray
    loss: float = 0.0


class _OptimizerState(NamedTuple):
    """Cached shards, with their total loss and the Gram matrix (pairwise inner products) of their basis."""

    shards: RDD
    loss: float
    products: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def fit_sharded_regression(
    examples: DataFrame, features: int, penalty: float, max_iter: int
) -> LogisticRegressionModel:
    """Fit a model that predicts ``class`` (contiguous indices from 0) from the sparse binary vector ``features``."""
    spark = examples.sparkSession
    # Model the intercept as an extra feature that is active in every example.
    active_indices = array_append(unwrap_udt("features")["indices"], features)
    train_df = examples.select(
        col("class").cast("int"), active_indices.alias("present")
    )
    class_stats = sorted(
        train_df.groupBy("class").agg(count("*"), F.sum(F.size("present"))).collect()
    )
    _, class_sizes, nonzero_counts = np.array(class_stats).T
    num_partitions = math.ceil(
        max(
            (features + 1) * len(class_sizes) / _SHARD_WEIGHTS,
            nonzero_counts.sum() / _BLOCK_OCCURRENCES,
        )
    )

    with scratch_scope(spark):
        raw_blocks = train_df.repartition(num_partitions).rdd.mapPartitionsWithIndex(
            partial(_build_block, features, num_partitions)
        )
        blocks = _checkpoint(spark, raw_blocks)
        feature_counts = _scatter(blocks.mapValues(_feature_counts))
        initial_shards = _checkpoint(
            spark,
            feature_counts.mapPartitionsWithIndex(
                partial(_build_shard, features, class_sizes, penalty)
            ),
        )
        step_fn = partial(_apply_step, blocks, class_sizes.sum())
        state = step_fn(initial_shards, np.empty(0))
        initial_shards.unpersist()
        for iteration in range(max_iter):
            if iteration and iteration % _STEPS_PER_CHECKPOINT == 0:
                state = state._replace(shards=_checkpoint(spark, state.shards))
            if math.sqrt(state.products[0, 0]) <= _TOLERANCE * state.loss or not (
                next_state := _line_search(state, step_fn)
            ):
                break
            state.shards.unpersist()
            state = next_state
        shard_weights = (
            state.shards.values()
            .map(lambda shard: shard.weights * shard.scales)
            .collect()
        )
        offsets = (
            state.shards.values()
            .map(lambda shard: shard.means @ (shard.weights * shard.scales))
            .sum()
        )
        state.shards.unpersist()
        blocks.unpersist()
    weights = np.stack(shard_weights, axis=1).reshape(-1, len(class_sizes))
    return _to_mllib_model(weights[:features], weights[features] - offsets)


def _to_mllib_model(
    weights: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    """Build a standard MLlib model for saving and scoring. Uses the JVM constructor, as PySpark exposes none."""
    num_features, num_classes = weights.shape
    parameters = DenseMatrix(
        num_classes, num_features, weights.T.ravel(), True
    ), DenseVector(intercepts - intercepts.mean())
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    uid = f"logreg_{uuid.uuid4().hex}"
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            java_class, uid, *parameters, num_classes, True
        )
    )


def _checkpoint(spark: SparkSession, parts: RDD) -> RDD:
    """Write an RDD keyed by partition index to truncate its lineage, then reload, partition by key and cache it."""
    path = new_scratch_path(spark, "regression")
    parts.saveAsPickleFile(path)
    parts.unpersist()
    reloaded = spark.sparkContext.pickleFile(path)
    return reloaded.partitionBy(parts.getNumPartitions()).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _scatter(message_lists: RDD) -> RDD:
    """Send the nth message of each list to partition n, tagged with the sender's partition index."""
    by_target = message_lists.flatMap(
        lambda record: [
            (target, (record[0], message)) for target, message in enumerate(record[1])
        ]
    )
    return by_target.partitionBy(message_lists.getNumPartitions())


def _sort_by_sender(mail: Iterable[tuple]) -> list:
    """Return the payloads from ``_scatter`` in sender order, so that floating-point sums are deterministic."""
    return [
        payload for _, (_, payload) in sorted(mail, key=lambda message: message[1][0])
    ]


def _exchange_messages(parts: RDD, message_lists: RDD, handler: Callable) -> RDD:
    """Apply ``handler`` to each partition's value and messages. A co-partitioned union avoids shuffling ``parts``."""

    def process_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        (partition_id, value), *messages = records
        yield partition_id, handler(value, _sort_by_sender(messages))

    return parts.union(_scatter(message_lists)).mapPartitions(
        process_partition, preservesPartitioning=True
    )


def _build_block(
    features: int, shards: int, number: int, examples: Iterable[Row]
) -> Iterator[tuple[int, _ExampleBlock]]:
    examples, shard_size = list(examples), features // shards + 1
    classes = np.array([example["class"] for example in examples], int)
    rows = np.repeat(
        np.arange(len(examples)),
        np.array([len(example.present) for example in examples], int),
    )
    active_indices = np.array(
        [feature for example in examples for feature in example.present], int
    )
    unique_indices, columns = np.unique(
        active_indices % shards * shard_size + active_indices // shards,
        return_inverse=True,
    )
    local_indices = np.split(
        unique_indices % shard_size,
        np.searchsorted(unique_indices, np.arange(1, shards) * shard_size),
    )
    yield number, _ExampleBlock(
        classes, rows.astype(np.int32), columns.astype(np.int32), local_indices
    )


def _split_by_shard(
    block: _ExampleBlock, column_values: np.ndarray
) -> list[np.ndarray]:
    return np.split(
        column_values, np.cumsum([len(indices) for indices in block.places])[:-1]
    )


def _feature_counts(block: _ExampleBlock) -> list[tuple]:
    return list(zip(block.places, _split_by_shard(block, np.bincount(block.columns))))


def _build_shard(
    features: int, sizes: np.ndarray, penalty: float, number: int, mail: Iterable[tuple]
) -> Iterator[tuple[int, _FeatureShard]]:
    local_indices, counts = zip(*_sort_by_sender(mail))
    (last_index, intercept_shard), num_examples = (
        divmod(features, len(local_indices)),
        sizes.sum(),
    )
    means = (
        np.bincount(
            np.concatenate(local_indices), np.concatenate(counts), last_index + 1
        )
        / num_examples
    )
    stddevs = np.sqrt(means * (1 - means) * num_examples / (num_examples - 1))[:, None]
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    penalties = penalty * scales**2
    weights = np.zeros((last_index + 1, len(sizes)))
    if number == intercept_shard:
        means[last_index], scales[last_index], weights[last_index] = (
            0,
            1,
            np.log1p(sizes) - np.log1p(sizes).mean(),
        )
    yield number, _FeatureShard(
        list(local_indices),
        means,
        scales,
        penalties,
        weights,
        np.empty((0, weights.size)),
    )


def _apply_step(
    blocks: RDD, total: int, shards: RDD, mix: np.ndarray
) -> _OptimizerState:
    """Add the linear combination ``mix @ basis`` to the weights and recompute loss and gradient over all examples."""
    residuals = _exchange_messages(
        blocks, shards.mapValues(partial(_coefficients, mix)), _aggregate_residuals
    )
    updated_shards = _exchange_messages(
        shards, residuals, partial(_update_shard, mix, total)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    losses, gram_matrices = zip(
        *updated_shards.values()
        .map(lambda shard: (shard.loss, shard.basis @ shard.basis.T))
        .collect()
    )
    return _OptimizerState(updated_shards, sum(losses), sum(gram_matrices))


def _coefficients(mix: np.ndarray, shard: _FeatureShard) -> list[tuple]:
    """Return one message per block: the updated coefficients of its features and the mean-centring offset."""
    coefficients = (
        shard.weights + (mix @ shard.basis).reshape(shard.weights.shape)
    ) * shard.scales
    offset = shard.means @ coefficients
    return [(coefficients[indices], offset) for indices in shard.places]


def _aggregate_residuals(block: _ExampleBlock, mail: list[tuple]) -> list[tuple]:
    """Return one message per shard: the block's per-feature residual sums, total residuals and loss."""
    shard_coefficients, offsets = zip(*mail)
    coefficients = np.concatenate(shard_coefficients)
    label_indices = (np.arange(len(block.classes)), block.classes)
    logits = _scatter_add(
        coefficients, block.columns, block.rows, len(block.classes)
    ) - sum(offsets)
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    residuals = np.exp(log_probs)
    residuals[label_indices] -= 1
    totals = residuals.sum(axis=0), -log_probs[label_indices].sum()
    feature_residuals = _scatter_add(
        residuals, block.rows, block.columns, len(coefficients)
    )
    return [
        (shard_residuals, *totals)
        for shard_residuals in _split_by_shard(block, feature_residuals)
    ]


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(targets, class_values[sources], size) for class_values in values.T]
    )


def _update_shard(
    mix: np.ndarray, total: int, shard: _FeatureShard, mail: list[tuple]
) -> _FeatureShard:
    (feature_residuals, residual_totals, losses), step = zip(*mail), mix @ shard.basis
    weights = shard.weights + step.reshape(shard.weights.shape)
    gradient_sum = -np.outer(shard.means, sum(residual_totals))
    for indices, block_residuals in zip(shard.places, feature_residuals):
        gradient_sum[indices] += block_residuals
    gradient = (gradient_sum / total * shard.scales + shard.penalties * weights).ravel()
    correction_pair = [step, gradient - shard.basis[0]] if len(shard.basis) else []
    basis = np.vstack(
        [gradient, *correction_pair, shard.basis[1 : 2 * _REMEMBERED_STEPS - 1]]
    )
    # There are as many shards as blocks, so the per-shard means sum to the total loss over all blocks.
    loss = np.mean(losses) / total + (shard.penalties * weights**2).sum() / 2
    return shard._replace(weights=weights, basis=basis, loss=loss)


def _lbfgs_direction(gram: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion and return the search direction as coefficients of the basis vectors."""
    direction = -np.eye(len(gram))[0]
    step_indices = range(1, len(gram), 2)
    alphas = {}
    for i in step_indices:
        alphas[i] = direction @ gram[i] / gram[i, i + 1]
        direction[i + 1] -= alphas[i]
    if step_indices:
        direction *= gram[1, 2] / gram[2, 2]
    for i in reversed(step_indices):
        direction[i] += alphas[i] - direction @ gram[i + 1] / gram[i, i + 1]
    return direction


def _line_search(
    state: _OptimizerState, step_fn: Callable[[RDD, np.ndarray], _OptimizerState]
) -> _OptimizerState | None:
    """Return the next state satisfying the strong Wolfe conditions, or None once rounding error prevents progress."""
    direction = _lbfgs_direction(state.products)
    initial = _LineSearchTrial(0.0, state.loss, direction @ state.products[0])
    best = initial
    bracket_end = None
    step_size = 1.0 if len(direction) > 1 else state.products[0, 0] ** -0.5
    for _ in range(_MAX_TRIALS):
        trial_state = step_fn(state.shards, step_size * direction)
        trial = _LineSearchTrial(
            step_size, trial_state.loss, trial_state.products[0, 1] / step_size
        )
        if not trial.loss < min(
            initial.loss + _MIN_DECREASE * step_size * initial.slope, best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _MAX_SLOPE * abs(initial.slope):
            return trial_state
        else:
            best, bracket_end = trial, (
                best if trial.slope * (trial.length - best.length) >= 0 else bracket_end
            )
        trial_state.shards.unpersist()
        step_size = (
            _cubic_minimum(*sorted([best, bracket_end]))
            if bracket_end
            else 1.5 * step_size
        )
    return None


def _cubic_minimum(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic interpolating both trials, clipped to the middle 80% of their interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )
