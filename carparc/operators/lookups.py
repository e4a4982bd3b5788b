"""Size-aware lookup joins and helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    equal_null,
    expr,
    floor,
    inline,
    log2,
    struct,
)

from carparc.operators.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.carparc.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Per-value overhead in a broadcast row: offset, length and padding.
_BYTES_PER_VALUE = 16


def with_columns_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters and columns use them.

    Spark inlines a plain projection into every downstream filter, but cannot inline through a generator.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed in-memory size of a row in bytes."""
    string_casts = ", ".join(f"string(`{column}`)" for column in rows.columns)
    return expr(
        f"octet_length(concat_ws('', {string_casts})) + {_BYTES_PER_VALUE * len(rows.columns)}"
    )


def _materialize_and_check_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized lookup and whether it fits within the broadcast limit."""
    materialized, metrics = materialize_with_metrics(
        lookup, "lookup", size=F.sum(_estimate_row_bytes(lookup))
    )
    return materialized, (metrics["size"] or 0) <= _get_broadcast_limit(
        lookup.sparkSession
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast join if the lookup's measured size is within the limit, otherwise a sort-merge join."""
    materialized, can_broadcast = _materialize_and_check_size(lookup)
    return broadcast(materialized) if can_broadcast else materialized.hint("merge")


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a broadcast semi-join with ``keys`` to drop rows that a later step would discard anyway.

    If ``keys`` is too large to broadcast, return the input unchanged, since a shuffle would cancel the benefit.
    """
    materialized, can_broadcast = _materialize_and_check_size(keys)
    return (
        rows.join(broadcast(materialized), keys.columns, "left_semi")
        if can_broadcast
        else rows
    )


def apply_per_distinct_value(
    rows: DataFrame, column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``transform(rows)``, evaluating it once per distinct value of ``column``.

    ``transform`` must only add columns that depend on ``column`` and are null when it is null. The
    results form a lookup table, which is measured and then broadcast. If it is too large, only the most
    frequent values are broadcast and the remaining rows are transformed directly. The input rows are
    never shuffled in either case, so data skew is not a problem.
    """
    if rows.isStreaming:
        return transform(rows)
    entries = transform(rows.groupBy(column).agg(count("*").alias("_uses")))
    entry_bytes = _estimate_row_bytes(entries)
    limit_bytes = _get_broadcast_limit(rows.sparkSession)
    lookup, metrics = materialize_with_metrics(
        entries, "dictionary", size=F.sum(entry_bytes)
    )
    if (metrics["size"] or 0) <= limit_bytes:
        return rows.join(broadcast(lookup.drop("_uses")), column, "left")
    frequent_entries = broadcast(
        _select_most_frequent(lookup, limit_bytes).drop("_uses")
    )
    return rows.join(frequent_entries, column).unionByName(
        transform(rows.join(frequent_entries, column, "left_anti"))
    )


def _select_most_frequent(lookup: DataFrame, limit_bytes: int) -> DataFrame:
    """Select the most frequent entries that fit within ``limit_bytes``, in whole log2 frequency buckets."""
    frequency_bucket = floor(log2("_uses"))
    bucket_sizes = (
        lookup.groupBy(frequency_bucket)
        .agg(F.sum(_estimate_row_bytes(lookup)))
        .collect()
    )
    selected_buckets = [
        cutoff
        for cutoff, _ in bucket_sizes
        if sum(size for bucket, size in bucket_sizes if bucket >= cutoff) <= limit_bytes
    ]
    return lookup.filter(frequency_bucket.isin(selected_buckets))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )
