"""Test histogram-based top-k selection against a brute-force sort of all scores."""

import math
import random

import duckdb
import pyarrow as pa
import pytest

from carparc.llm.queries import nearest_vectors
from carparc.llm.sql import NEAREST_VECTORS
from carparc.llm.top_k import top_k_search
from tests.comparison import assert_same_table, rows
from tests.llm.corpus import create_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(vectors):
        return [
            (vec_id, vector)
            for vec_id, vector in vectors
            if None not in (vec_id, vector, *(vector or []))
        ]

    def score(query, candidate):
        return max(
            min(sum(x * y for x, y in zip(query, candidate)), 2**63 - 1), -(2**63)
        )

    results = []
    for query_id, query in drop_nulls(queries):
        scores = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return sorted(results)


def duckdb_top_k(path):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(NEAREST_VECTORS))


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        nearest_vectors(spark, medium_dir).toArrow(),
        duckdb_top_k(f"{medium_dir}/embeddings.parquet"),
    )


def test_excludes_null_and_non_finite_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    vectors = [
        [0.3, -0.0001],
        [0.0, 0.0],
        [-2.5, 1e6],
        [0.3, -0.0001],
        *invalid_vectors,
    ]
    embeddings_df = create_df(
        spark,
        [(50 * i, vector) for i, vector in enumerate(vectors)],
        "vec_id long, embedding array<float>",
    )
    with_conflicting_columns(embeddings_df, "vector", "score").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = nearest_vectors(spark, str(tmp_path)).toArrow()
    assert actual.num_rows == 6
    assert_same_table(actual, duckdb_top_k(f"{tmp_path}/embeddings.parquet/*.parquet"))


def test_handles_ties_and_many_duplicates_across_blocks_and_passes(spark):
    rng = random.Random(0)
    vectors = [
        (
            vec_id,
            [3, 3, 3] if vec_id % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)],
        )
        for vec_id in range(150)
    ]
    queries = [*vectors[:25], (999, [0, 0, 0])]
    result_df = top_k_search(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, vectors, VECTORS_SCHEMA),
        k=7,
        block_size=16,
        bin_bits=3,
    )
    assert rows(result_df) == brute_force_top_k(queries, vectors, 7)


def test_handles_edge_case_rows(spark):
    large_vectors = [
        (1, [2**40 + 1, 1]),
        (2, [2**20 + 1, 1]),
        (3, [2**62, 2**62]),
        (4, [-(2**62), 5]),
    ]
    vectors = [
        *large_vectors,
        (5, [1]),
        (5, [1]),
        (6, []),
        (7, [1, 2, 3]),
        (None, [1, 1]),
        (8, None),
        (9, [None, 1]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, vectors, VECTORS_SCHEMA), "key", "block", "rank"
    )
    assert rows(
        top_k_search(vectors_df, vectors_df, k=20, bin_bits=16)
    ) == brute_force_top_k(vectors, vectors, 20)


@pytest.mark.parametrize(
    "queries, candidates",
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_without_candidate_pairs(spark, queries, candidates):
    assert top_k_search(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, candidates, VECTORS_SCHEMA),
    ).isEmpty()
