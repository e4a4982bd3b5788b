"""Ranking, running totals and gaps-and-islands operators that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, zeroifnull

from carparc.operators.lookups import join_null_safe
from carparc.operators.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit in each task before the shuffle, so large groups are never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", row_number).filter("_rank = 1").drop("_rank")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add each amount's running total within its group, and the group total as ``<name>_total``.

    Rows are range-partitioned into evenly sized slices, regardless of group size. Running totals are
    computed within each slice, then offset by the totals of the group's preceding slices.
    """
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partial_sums = partitioned.withColumns(
        {name: F.sum(amount).over(slice_window) for name, amount in amounts.items()}
    )
    partial_sums = materialize(partial_sums, "slices")

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_exprs = {name: F.sum(F.sum(amount)) for name, amount in amounts.items()}
    offsets = partial_sums.groupBy(*keys, "_slice").agg(
        *[
            zeroifnull(total.over(preceding_window)).alias(f"_before_{name}")
            for name, total in total_exprs.items()
        ],
        *[
            total.over(group_window).alias(f"{name}_total")
            for name, total in total_exprs.items()
        ],
    )
    return join_null_safe(partial_sums, offsets, [*keys, "_slice"]).select(
        *df.columns,
        *[(col(name) + col(f"_before_{name}")).alias(name) for name in amounts],
        *[f"{name}_total" for name in amounts],
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], step_col: str, bucket_size: int | None = None
) -> DataFrame:
    """Find each group's runs of consecutive integers in ``step_col``, which must be unique within the group.

    See ``merge_runs`` for the output and ``bucket_size``.
    """
    ranges = df.select(
        *keys, col(step_col).alias("first_step"), col(step_col).alias("last_step")
    )
    return merge_runs(ranges, keys, bucket_size)


def merge_runs(
    ranges: DataFrame, keys: Sequence[str], bucket_size: int | None = None
) -> DataFrame:
    """Merge adjacent ``first_step`` to ``last_step`` ranges within each group. Ranges must not overlap.

    For large groups, set ``bucket_size`` to merge within buckets of that many steps first, so that only
    the partially merged ranges are shuffled to a single task.
    """
    if bucket_size:
        bucketed_ranges = ranges.withColumn(
            "_band", floor(col("first_step") / bucket_size)
        )
        ranges = _merge_adjacent_ranges(bucketed_ranges, [*keys, "_band"])
    return _merge_adjacent_ranges(ranges, keys)


def _merge_adjacent_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ranges by grouping on the cumulative count of missing steps, which is constant within a run."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("first_step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    covered_steps = F.sum(col("last_step") - col("first_step") + 1).over(
        cumulative_window
    )
    return (
        ranges.withColumn("_missing", col("last_step") - covered_steps)
        .groupBy(*keys, "_missing")
        .agg(
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
        .drop("_missing")
    )
