"""Test apportionment against the sequential Sainte-Lague method, and the source mix against its targets."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from carparc.llm.mixing import (
    apportion,
    assign_round_robin_weights,
    mix_documents,
    plan_mix,
)
from carparc.llm.queries import source_mix
from tests.comparison import plan_of, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
    words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights):
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.mark.parametrize("seats, shards", [(3, 5), (1000, 7)])
def test_shard_quotas_match_sequential_sainte_lague(spark, seats, shards):
    votes = {
        "a": 5300,
        "b": 2400,
        "c": 2400,
        "d": 800,
        "e": 7,
        **{f"f{number}": 1 for number in range(9)},
    }
    allocated, expected = Counter(), Counter()
    for shard in range(shards):
        while allocated.total() < (shard + 1) * seats // shards:
            winner = max(
                votes,
                key=lambda source: Fraction(votes[source], 2 * allocated[source] + 1),
            )
            allocated[winner] += 1
            expected[winner, shard] += 1
    targets_df = create_df(
        spark, [*votes.items(), ("none", 0)], "source string, target double"
    )
    quotas = apportion(targets_df, seats, shards).filter("quota <> 0").collect()
    assert {(row.source, row.shard): row.quota for row in quotas} == expected


def test_query_meets_capped_targets_on_edge_cases_regardless_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.choice([5, 50, 900])) for _ in range(150)],
        "twice",
        "twice",
        None,
    ]
    sources = [rng.choice(["hot"] * 12 + ["B", "a", "é", None]) for _ in texts[:-3]] + [
        "tiny",
        "tiny",
        "void",
    ]
    ids = [None, *range(1, len(texts) - 3), 7, 7, 999]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids, sources),
        "size",
        "target",
        "weight",
        "draw",
    )
    for num_partitions in (1, 5):
        docs_df.repartition(num_partitions, "doc_id").write.parquet(
            f"{tmp_path}/{num_partitions}/documents.parquet"
        )
    plan = source_mix(spark, f"{tmp_path}/1").collect()

    sizes, sampled_sizes = Counter(), Counter()
    for source, text in zip(sources, texts):
        sizes[source] += len(words(text))
    targets = reference_targets(
        sizes, {"B": 1, "a": 2, "hot": 3, "tiny": 1, "void": 2, "é": 3, None: 1}
    )
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        zip(ids, map(len, map(words, texts)))
    )
    for row in plan:
        sampled_sizes[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
    assert sampled_sizes == pytest.approx(targets, abs=8) and sampled_sizes["tiny"] == 6
    assert Counter(map(str, plan)) == Counter(
        map(str, source_mix(spark, f"{tmp_path}/5").collect())
    )


def test_mix_assigns_whole_documents_to_balanced_shards_without_shuffle(spark):
    texts = ["ten words " * 5] * 1200 + [None, "left out"]
    sources = ["big"] * 1000 + [None] * 201 + ["unlisted"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, sources=sources), "shard", "draw", "ranges"
    )
    weights_df = create_df(
        spark,
        [("big", 1.0), ("big", 1.0), (None, 2.0), ("absent", 5.0)],
        WEIGHTS_SCHEMA,
    )
    options = {"budget_share": 10_000 / 12_002, "shards": 4, "block_words": 2}
    mixed_df = mix_documents(docs_df, weights_df, **options)
    assert "Exchange hashpartitioning" not in plan_of(
        mixed_df
    ) and "Python" not in plan_of(mixed_df)

    results = mixed_df.collect()
    assert Counter((row.source, row.shard) for row in results) == {
        (s, n): 125 for s in ("big", None) for n in range(4)
    }
    assert all(row.draw == row.ranges == "extra" for row in results)
    epochs = defaultdict(list)
    for row in results:
        epochs[row.doc_id].append(row.epoch)
    assert Counter(tuple(sorted(doc_epochs)) for doc_epochs in epochs.values()) == {
        (0,): 500,
        (0, 1): 100,
        (0, 1, 2): 100,
    }
    reseeded_df = plan_mix(docs_df, weights_df, seed=1, **options).filter("taken > 0")
    assert {doc_id for doc_id, in rows(reseeded_df.select("doc_id"))} != set(epochs)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert mix_documents(
        docs_df, assign_round_robin_weights(docs_df, (1.0, 2.0))
    ).isEmpty()
