"""Row-level data quality tests. Any number of tests can be evaluated in a single table scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from carparc.schemas import MONTH


@dataclass(frozen=True, eq=False)
class RowTest:
    """A named predicate that is true for invalid rows. A null result is not a failure."""

    name: str
    fails: Column


def not_null(column: str) -> RowTest:
    """Build a test that requires the column to be non-null."""
    return RowTest(f"{column}_not_null", isnull(column))


def in_range(
    column: str, min_value: int, max_value: int | None = None, name: str | None = None
) -> RowTest:
    """Build a test that requires values to be within the inclusive bounds. Nulls pass."""
    value = col(column)
    out_of_range = (
        value < min_value if max_value is None else ~value.between(min_value, max_value)
    )
    return RowTest(name or f"{column}_range", out_of_range)


def get_failing_rows(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Return the ``tested`` and ``failures`` row counts per month and test."""
    failure_counts = [
        struct(
            lit(test.name).alias("test_name"), count_if(test.fails).alias("failures")
        )
        for test in tests
    ]
    monthly_counts = df.groupBy(MONTH).agg(
        count("*").alias("tested"), array(*failure_counts).alias("outcomes")
    )
    return monthly_counts.select(MONTH, "tested", inline("outcomes")).select(
        MONTH, "test_name", "tested", "failures"
    )


def failing_rows(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Return each invalid row once per failed test, tagged with the ``test_name``."""
    invalid_rows = df.filter(reduce(or_, [test.fails for test in tests]))
    failed_test_names = array(
        *[when(test.fails, test.name).otherwise("") for test in tests]
    )
    return invalid_rows.select(
        explode(array_remove(failed_test_names, "")).alias("test_name"), "*"
    )


def with_passed_flag(counts: DataFrame) -> DataFrame:
    """Add a ``passed`` column that is true when a test has no failures."""
    return counts.withColumn("passed", col("failures") == 0)
