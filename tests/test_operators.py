"""Tests for the generic operators, checked against brute-force results on small inputs."""

import itertools
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha1, upper

from carparc.operators import graphs, lookups, ordering, scratch, similarity
from tests.comparison import plan_of, rows


def create_df(spark, records, *columns):
    return spark.createDataFrame(pa.table(list(zip(*records)), names=columns))


def edit_distance(left, right):
    costs = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def reference_connected_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    )


def random_words(seed, count, alphabet, max_length):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch.new_scratch_path(spark, "x")
    second_path = scratch.new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "x")


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        scoped_paths = [
            Path(urlparse(uri).path)
            for uri in scratch.materialize(outer_df, "freed").inputFiles()
        ]
        assert all(path.exists() for path in scoped_paths)
    assert scoped_paths and not any(path.exists() for path in scoped_paths)
    assert scratch.materialize(outer_df, "later").count() == 3


def test_with_columns_once_prevents_inlining_into_filters(spark):
    hashed_df = lookups.with_columns_once(
        spark.range(5), digest=sha1(col("id").cast("string"))
    )
    assert (
        plan_of(hashed_df.filter("digest > 'a' AND digest < 'e'")).count("sha1(") == 1
    )


@pytest.mark.parametrize(
    "limit", [0, 500, 10**6], ids=["no entry fits", "the most used fit", "all fit"]
)
def test_apply_per_distinct_value_is_correct_without_shuffle_at_any_limit(
    spark, setting, monkeypatch, limit
):
    def add_uppercase(df):
        return df.withColumn("shout", upper("word"))

    broadcast_dfs = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or df.hint("broadcast")
    )
    setting(lookups.BROADCAST_LIMIT_SETTING, limit)
    words_df = create_df(
        spark,
        enumerate(["hot"] * 100 + [None] * 50 + [f"rare{n}" for n in range(150)]),
        "id",
        "word",
    )
    result_df = lookups.apply_per_distinct_value(words_df, "word", add_uppercase)
    assert rows(result_df.select("id", "word", "shout")) == rows(
        add_uppercase(words_df)
    )
    assert [df.count() for df in broadcast_dfs] == [{0: 0, 500: 2, 10**6: 152}[limit]]
    assert "hashpartitioning" not in plan_of(result_df)


def test_lookup_over_broadcast_limit_uses_shuffle_join(spark, setting):
    numbers_df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(
        numbers_df.join(lookups.broadcast_if_small(numbers_df), "id")
    )
    setting(lookups.BROADCAST_LIMIT_SETTING, 100)
    joined_df = numbers_df.join(lookups.broadcast_if_small(numbers_df), "id")
    assert "Broadcast" not in plan_of(joined_df) and joined_df.count() == 100


def test_running_totals_span_partitions_and_treat_null_as_a_group(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    amounts = [step % 7 for step in range(40)]
    records = [
        (group, step, amounts[step]) for group in ("a", None) for step in range(40)
    ]
    steps_df = create_df(spark, records, "group", "step", "amount")
    totals_df = ordering.with_running_totals(
        steps_df, ["group"], [desc("step")], so_far=col("amount")
    )
    assert set(rows(totals_df)) == {
        (*row, sum(amounts[row[1] :]), sum(amounts)) for row in records
    }


@pytest.mark.parametrize("band_size", [None, 1, 4])
def test_consecutive_runs_are_independent_of_band_size(spark, band_size):
    steps = [("a", step) for step in (-1, 0, 1, 3, *range(5, 20))] + [
        (None, 2),
        (None, 3),
        (None, 5),
    ]
    runs_df = ordering.find_consecutive_runs(
        create_df(spark, steps, "group", "step"), ["group"], "step", band_size
    )
    assert rows(runs_df) == [
        (None, 2, 3),
        (None, 5, 5),
        ("a", -1, 1),
        ("a", 3, 3),
        ("a", 5, 19),
    ]


def test_resolve_chains_handles_long_chains_and_detects_cycles(spark):
    chain = [(f"c{step}", f"c{step + 1}") for step in range(37)]
    cycles = [
        (f"l{size}-{step}", f"l{size}-{(step + 1) % size}")
        for size in (2, 3, 8)
        for step in range(size)
    ]
    edges = [
        *chain,
        *cycles,
        ("self", "self"),
        ("to self", "self"),
        ("to loop", "l8-0"),
    ]
    expected = {(node, "c37", 37 - step) for step, (node, _) in enumerate(chain)}
    expected |= {(node, None, None) for node, _ in [*cycles, ("to loop", "")]}
    expected |= {("self", "self", 0), ("to self", "self", 1)}
    assert (
        set(rows(graphs.resolve_chains(create_df(spark, edges, "node", "target"))))
        == expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path_edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    star_edges = [(150, node) for node in range(100, 200)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    edges = [*path_edges, *star_edges, *star_edges, *random_edges]
    assert rows(
        graphs.connected_components(create_df(spark, edges, "a", "b"))
    ) == reference_connected_components(edges)


def test_tiled_join_returns_all_pairs_for_skewed_signature(spark):
    left = [(row_id, min(row_id, 5)) for row_id in range(20)]
    right = [(row_id, min(row_id, 5)) for row_id in range(3, 40)]
    pairs_df = similarity.join_on_signature(
        create_df(spark, left, "a", "signature"),
        create_df(spark, right, "b", "signature"),
        rows_per_tile=4,
    )
    assert rows(pairs_df) == [
        (a, b)
        for a, left_key in left
        for b, right_key in right
        if left_key == right_key
    ]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_distance):
    left = [
        (group, word) for group in (1, 2) for word in random_words(group, 40, "abé", 6)
    ] + [(1, "a" * 3000)]
    right = [
        (group, word)
        for group in (1, 2)
        for word in random_words(-group - 5, 40, "abé", 6)
    ]
    input_dfs = create_df(spark, [*left, *left, (1, None)], "group", "a"), create_df(
        spark, right, "group", "b"
    )
    matches_df = similarity.edit_distance_join(
        *input_dfs, "a", "b", max_distance, ["group"]
    )
    distances = [
        (group, a, b, edit_distance(a, b))
        for group, a in left
        for b_group, b in right
        if group == b_group
    ]
    assert rows(matches_df) == sorted(
        pair for pair in distances if pair[-1] <= max_distance
    )


def test_single_edit_edges_yield_same_components_as_pairwise_edges(spark):
    words = list(enumerate(random_words(3, 250, "abcde", 6)))
    edges_df = similarity.build_single_edit_edges(
        create_df(spark, words, "id", "word"), "word", []
    )
    pairwise = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(words, 2)
        if edit_distance(left, right) == 1
    ]
    assert reference_connected_components(
        rows(edges_df)
    ) == reference_connected_components(pairwise)
