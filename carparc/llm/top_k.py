"""Exact top-k inner product search, using histogram-based selection to avoid sorting or shuffling all scores.

Queries and candidates are hash-partitioned into blocks, and a task scores one tile (a pair of blocks). Each pass
merges the tile histograms per query and narrows its score range to the bin containing its kth score. Once that
score is known, a final pass keeps the candidates above it, plus as many ties as are needed, lowest ids first.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from carparc.llm.arrays import lengths_to_run_ids, places
from carparc.operators.ordering import top_n_per_group
from carparc.operators.scratch import materialize_with_metrics

_INT64_INFO = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 128

_Selector = Callable[[dict, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` for exact integer scores. Return null if any is not finite."""
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_size: int = 4096,
    bin_bits: int = 12,
) -> DataFrame:
    """Return up to k highest-scoring candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by lowest
    id, and candidates with the same id as the query are excluded. Rows with a null in either column or in the
    vector are dropped. Duplicate rows count separately, shorter vectors are zero-padded, and scores that
    overflow 64 bits are clamped to the long range. An empty input returns no rows.

    Each task processes about ``block_size`` rows from each side, and each histogram has ``2 ** bin_bits`` bins.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("k and bin_bits must be at least 1")
    queries, num_query_blocks, _ = _assign_blocks(queries, block_size)
    candidates, num_candidate_blocks, max_norm = _assign_blocks(candidates, block_size)

    def scan(
        searches: DataFrame, selector: _Selector, *output_columns: str
    ) -> DataFrame:
        def scan_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = [
                (search["key"], *selector(search, ids, scores))
                for search, ids, scores in _score_tile(query_block, candidate_block)
            ]
            parts = [
                np.column_stack([np.full(len(first), key), first, second])
                for key, first, second in results
            ]
            return pa.table(
                list(np.concatenate([np.empty((0, 3), np.int64), *parts]).T),
                ["key", *output_columns],
            )

        tiled_queries = searches.withColumns(
            {"row": col("block"), "column": _explode_block_ids(num_candidate_blocks)}
        )
        tiled_candidates = candidates.withColumns(
            {"row": _explode_block_ids(num_query_blocks), "column": col("block")}
        )
        tiles = tiled_queries.groupBy("row", "column").cogroup(
            tiled_candidates.groupBy("row", "column")
        )
        return tiles.applyInArrow(
            scan_tile, ", ".join(f"{name} long" for name in ("key", *output_columns))
        )

    # By Cauchy-Schwarz, every score for the query fits in this many bits, excluding the sign bit.
    score_bits = least(
        floor(log2(col("norm") * max_norm * (1 + 1e-9) + 1)) + 1, lit(63)
    ).cast("int")
    searches = queries.withColumns(
        {"bits": score_bits, "needed": lit(k).cast("long")}
    ).withColumns(
        {
            "low": expr("shiftleft(-1L, bits)"),
            "high": expr("~shiftleft(-1L, bits)"),
            "shift": greatest(col("bits") + 1 - bin_bits, lit(0)),
        }
    )
    metrics = {"unsettled": 1}
    while metrics["unsettled"]:
        histograms = scan(searches.filter("low < high"), _top_bins, "bin", "count")
        narrowed = _narrow_score_ranges(searches, histograms, bin_bits)
        searches, metrics = materialize_with_metrics(
            narrowed, "searches", unsettled=count_if(expr("low < high"))
        )

    top_candidates = scan(searches, _select_top_candidates, "vec_id", "score")
    ranked = top_n_per_group(top_candidates, ["key"], [desc("score"), "vec_id"], k)
    with_query_ids = ranked.join(
        queries.select("key", col("vec_id").alias("query_id")), "key"
    )
    return with_query_ids.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _assign_blocks(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int, float]:
    """Return the valid rows with a unique ``key`` and a ``block``, the number of blocks, and the maximum norm."""
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).select(
        monotonically_increasing_id().alias("key"),
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))").alias(
            "norm"
        ),
    )
    materialized, metrics = materialize_with_metrics(
        valid_vectors, "vectors", rows=count("*"), longest=F.max("norm")
    )
    num_blocks = max(math.ceil(metrics["rows"] / block_size), 1)
    with_blocks = materialized.withColumn(
        "block", pmod(xxhash64("key"), lit(num_blocks)).cast("int")
    )
    return with_blocks, num_blocks, metrics["longest"] or 0.0


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _narrow_score_ranges(
    searches: DataFrame, histograms: DataFrame, bin_bits: int
) -> DataFrame:
    """Narrow each search to the bin containing its kth score, or to its lowest bin if it has too few scores."""
    higher_bins_window = (
        Window.partitionBy("key")
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bins = histograms.groupBy("key", "bin").agg(
        zeroifnull(F.sum(F.sum("count")).over(higher_bins_window)).alias("above")
    )
    top_k_bins = bins.join(searches.select("key", "needed"), "key").filter(
        "above < needed"
    )
    cutoff_bins = top_k_bins.groupBy("key").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    narrowed = searches.join(cutoff_bins, "key").withColumns(
        {
            "needed": expr("needed - above"),
            "low": expr("shiftleft(bin, shift)"),
            "high": expr("shiftleft(bin, shift) | ~shiftleft(-1L, shift)"),
            "shift": greatest(col("shift") - bin_bits, lit(0)),
        }
    )
    return narrowed.drop("bin", "above").unionByName(searches.filter("low = high"))


def _top_bins(
    search: dict, _ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's histogram over the search range, pruning bins too low to contain the kth score."""
    in_range = scores[(scores >= search["low"]) & (scores <= search["high"])]
    min_bin = search["low"] >> search["shift"]
    counts = np.bincount((in_range >> search["shift"]) - min_bin)
    bins = np.flatnonzero(counts)[::-1]
    bins = bins[np.cumsum(counts[bins]) - counts[bins] < search["needed"]]
    return bins + min_bin, counts[bins]


def _select_top_candidates(
    search: dict, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's candidates above the kth score, plus the first ``needed`` candidates tied with it."""
    ties = np.flatnonzero(scores == search["low"])[: search["needed"]]
    selected = np.concatenate([np.flatnonzero(scores > search["low"]), ties])
    return ids[selected], scores[selected]


def _score_tile(
    query_block: pa.Table, candidate_block: pa.Table
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield the search state, candidate ids in ascending order, and scores for each query in a tile."""
    if not query_block.num_rows or not candidate_block.num_rows:
        return
    candidate_block = candidate_block.sort_by("vec_id")
    ids = candidate_block["vec_id"].to_numpy()
    candidate_matrix = _to_matrix(candidate_block["vector"].combine_chunks())
    for batch in query_block.to_batches(_QUERY_BATCH_SIZE):
        score_matrix = _inner_products(_to_matrix(batch["vector"]), candidate_matrix)
        for search, scores in zip(
            batch.drop_columns("vector").to_pylist(), score_matrix
        ):
            non_self_mask = ids != search["vec_id"]
            yield search, ids[non_self_mask], scores[non_self_mask]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[lengths_to_run_ids(lengths), places(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using floats for speed when lossless and integers otherwise."""
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    left_floats = left.astype(np.float64)
    right_floats = right.astype(np.float64)
    if (
        np.abs(left_floats).sum(axis=1).max(initial=0)
        * np.abs(right_floats).max(initial=0)
        < 2**52
    ):
        return (left_floats @ right_floats.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)
