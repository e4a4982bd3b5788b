"""Test the word splitting, hashing, sampling and calibration helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, xxhash64

from carparc.llm.arrays import distinct_hashes
from carparc.llm.fitting import fit_calibration, sigmoid
from carparc.llm.sampling import bounded_sample
from carparc.llm.texts import TextBatch, iter_text_slices
from tests.comparison import rows
from tests.llm.corpus import words


@given(
    st.lists(
        st.none() | st.text("a\0é \n\t", max_size=40) | st.text("ab", max_size=20),
        min_size=1,
        max_size=8,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(values):
    batch = TextBatch(pa.array(["skipped", *values], pa.string())[1:])
    expected = [word for text in values for word in words(text)]
    assert batch.n_words.tolist() == [len(words(text)) for text in values]
    assert (
        len(set(zip(expected, batch.word_hashes.tolist())))
        == len(set(expected))
        == len(set(batch.word_hashes))
    )


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_distinct_hashes_distinguishes_values_differing_only_in_low_bits(values):
    keys, indexes = distinct_hashes(np.array(values, np.uint64))
    assert keys.tolist() == sorted(set(values)) and keys[indexes].tolist() == values


def test_slices_cover_each_row_once_without_splitting_long_texts():
    texts = pa.array(["a" * 100_000, None, "b" * 900_000, "", *["c" * 1000] * 700])
    slices = list(iter_text_slices(texts))
    assert len(slices) > 2
    assert [
        row for row_slice in slices for row in range(row_slice.start, row_slice.stop)
    ] == list(range(len(texts)))


def test_bounded_sample_respects_per_stratum_limit_with_many_duplicates(spark):
    df = spark.range(30_000).select(
        least("id", lit(20_000)).alias("value"), (col("id") < 50).alias("rare")
    )

    def collect_sample(num_partitions):
        repartitioned_df = df.repartition(num_partitions)
        return rows(
            bounded_sample(
                repartitioned_df,
                xxhash64("value"),
                2000,
                weight=lit(2),
                stratum=col("rare"),
            )
        )

    sample = collect_sample(2)
    assert sum(rare for _, rare in sample) == 50
    assert 950 <= sum(not rare for _, rare in sample) <= 1000
    assert sample == collect_sample(5)


def test_calibration_recovers_true_curve_and_handles_separable_or_constant_scores():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 0.01, 50_000)
    curve = fit_calibration(scores, rng.random(len(scores)) < sigmoid(300 * scores - 1))
    assert (curve.slope, curve.intercept) == pytest.approx((300, -1), rel=0.05)
    separable = np.array([0.0] * 8 + [1.0] * 8)
    assert fit_calibration(separable, separable > 0)(
        np.array([0.0, 1.0])
    ) == pytest.approx([0.1, 0.9], abs=1e-4)
    assert fit_calibration(np.zeros(16), separable > 0)(np.zeros(1)) == pytest.approx(
        [0.5]
    )
