"""Aggregates and ratios with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    greatest,
    lit,
    sort_array,
    try_divide,
    when,
)

from carparc.functions.text import null_if_empty

LIST_SEPARATOR = "; "


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 instead of null if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def sum_positive(value: Column) -> Column:
    """Sum the positive values, returning 0 if no value is positive."""
    return F.sum(greatest(value, lit(0)))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(
        F.sum(value.cast("double") * weight), sum_where(value.isNotNull(), weight)
    )


def collect_sorted_set(value: Column | str) -> Column:
    """Collect the distinct non-null values in ascending order. Intended for low-cardinality columns."""
    return sort_array(collect_set(value))


def join_list_values(values: Column) -> Column:
    """Join an array into a string such as ``1.0; 1.6``, returning null instead of an empty string."""
    return null_if_empty(array_join(values, LIST_SEPARATOR))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return when(total > 0, part * 100.0 / total)


def is_below_percent(part: Column, total: Column, threshold_pct: int) -> Column:
    """Check whether ``part`` is below ``threshold_pct`` percent of ``total``, without rounding or overflow."""
    return (
        part.cast("decimal(19,0)") * 100 < total.cast("decimal(19,0)") * threshold_pct
    )
