"""Test cross-block key counts against a Counter, with both large messages and messages of one or two keys."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from carparc.llm.block_counts import Blocks
from carparc.llm.packing import MIN_COMPRESSION_LENGTH, pack_runs, unpack_runs
from tests.llm.corpus import create_df


@pytest.mark.parametrize(
    "sizes",
    [
        [],
        [0],
        [1] * 500,
        [900],
        [0, 3, MIN_COMPRESSION_LENGTH, 0, MIN_COMPRESSION_LENGTH - 1, 900, 1],
    ],
)
@pytest.mark.parametrize("dtype", [np.int64, np.float64])
def test_pack_runs_round_trips_any_run_length(sizes, dtype):
    sizes = np.array(sizes, np.int32)
    values = (
        np.random.default_rng(0).integers(-(2**63), 2**63, sizes.sum()).astype(dtype)
    )
    runs = pack_runs(values, sizes)
    assert np.array_equal(
        unpack_runs(pa.chunked_array([runs[:2], runs[2:]]), sizes, dtype), values
    )


@pytest.mark.parametrize("shards", [3, 200])
def test_each_block_receives_totals_and_values_for_its_keys(spark, shards):
    rng = np.random.default_rng(shards)
    all_keys = rng.integers(0, 2**64, 600, np.uint64)
    block_keys = [
        np.sort(rng.permutation(all_keys)[:size]).view(np.int64).tolist()
        for size in (400, 300, 190, 1, 0)
    ]
    totals = Counter(key for keys in block_keys for key in keys)
    values = {key: i + 0.5 for i, key in enumerate(totals) if i % 2}

    def emit_key_counts(block, _received):
        keys = block["keys"][0].values.to_numpy()
        return keys.view(np.uint64), np.ones(len(keys), np.int64)

    def build_result(block, received):
        return pa.table(
            [
                block["keys"],
                pa.array([received[0]]),
                pa.array([received[1].view(np.float64)]),
            ],
            ["keys", "totals", "found"],
        )

    blocks = replace(
        Blocks.store(
            create_df(spark, [(keys,) for keys in block_keys], "keys array<long>")
        ),
        shards=shards,
    )
    blocks = blocks.count(emit_key_counts, min_count=2).notify(
        create_df(spark, list(values.items()), "key long, value double"), 1
    )
    results = blocks.map(
        build_result, "keys array<long>, totals array<long>, found array<double>"
    ).collect()

    frequent_keys = sorted(key for key, total in totals.items() if total >= 2)
    assert sorted(keys for keys, _, _ in results) == sorted(
        block_keys
    ) and blocks.reached(topic=0) == len(frequent_keys)
    for keys, counts, actual_values in results:
        assert [abs(count) for count in counts] == [
            totals[key] if totals[key] >= 2 else 0 for key in keys
        ]
        assert actual_values == [
            values.get(key, 0.0) for key in keys if totals[key] >= 2
        ]
    owned_keys = [
        key
        for keys, counts, _ in results
        for key, count in zip(keys, counts)
        if count < 0
    ]
    assert sorted(owned_keys) == frequent_keys
