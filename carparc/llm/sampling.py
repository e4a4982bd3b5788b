"""Deterministic sampling with a hard size limit, for fitting small models."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2, shiftrightunsigned, zeroifnull

# Adjacent tiers differ in size by about 2%, so a sample comes within about 2% of its limit.
_TIERS_PER_DOUBLING = 32


def bounded_sample(
    df: DataFrame,
    sampling_hash: Column,
    limit: int,
    weight: Column | None = None,
    stratum: Column | None = None,
) -> DataFrame:
    """Sample at most ``limit`` rows, or that much total ``weight``, per low-cardinality integer ``stratum``.

    ``sampling_hash`` is a seeded 64-bit row hash that buckets rows into tiers of increasing size. Tier sizes
    are aggregated in one pass, then tiers are selected greedily, lowest first, if they still fit. A stratum
    within the limit is returned in full. The sample is independent of partitioning, and a heavily duplicated
    row only causes its own tier to be skipped.
    """
    tier = floor(log2(shiftrightunsigned(sampling_hash, 2) + 1) * _TIERS_PER_DOUBLING)
    n_tiers = 64 * _TIERS_PER_DOUBLING
    bucket = tier if stratum is None else tier + stratum.cast("long") * n_tiers
    bucket_sizes = (
        df.groupBy(bucket)
        .agg(count("*") if weight is None else F.sum(zeroifnull(weight)))
        .collect()
    )
    stratum_totals, selected_buckets = Counter(), []
    for bucket_id, size in sorted(bucket_sizes):
        if stratum_totals[bucket_id // n_tiers] + size <= limit:
            stratum_totals[bucket_id // n_tiers] += size
            selected_buckets.append(bucket_id)
    return (
        df
        if len(selected_buckets) == len(bucket_sizes)
        else df.filter(bucket.isin(selected_buckets))
    )
