"""Bound per-task memory regardless of table size, using temporary config overrides that work in any session."""

import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Each writer buffers one row group, which is also the smallest split a later scan can read.
_ROW_GROUP_BYTES = 8 << 20
_MAX_OPEN_FILES = 16

# About two million registry rows, which are roughly 30 times larger in memory than in Parquet.
_SCAN_BYTES = 16 << 20
_FILES_PER_SCAN = 32

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Override a Spark config value and restore it when the last thread using the override exits the context."""
    override_key = (spark, key)
    with _lock:
        _original_values.setdefault(override_key, spark.conf.get(key, None))
        spark.conf.set(key, value)
        _ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[override_key] -= 1
            if not _ref_counts[override_key]:
                del _ref_counts[override_key]
                if (original_value := _original_values.pop(override_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def _bytes(size: str) -> int:
    """Parse a size string such as ``128m`` into a number of bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Limit input partition size within this context so that tasks can sort or aggregate without spilling."""
    max_partition_key = "spark.sql.files.maxPartitionBytes"
    open_cost_key = "spark.sql.files.openCostInBytes"
    with (
        _override_conf(
            spark,
            max_partition_key,
            min(_bytes(spark.conf.get(max_partition_key)), _SCAN_BYTES),
        ),
        _override_conf(
            spark,
            open_cost_key,
            min(_bytes(spark.conf.get(open_cost_key)), _SCAN_BYTES // _FILES_PER_SCAN),
        ),
    ):
        yield


@contextmanager
def small_tasks(table: DataFrame) -> Iterator[None]:
    """Apply ``small_scans`` with at least one shuffle partition per input partition, for jobs that shuffle nearly all rows."""
    spark = table.sparkSession
    key = "spark.sql.shuffle.partitions"
    with small_scans(spark), _override_conf(
        spark, key, max(int(spark.conf.get(key)), table.rdd.getNumPartitions())
    ):
        yield


def write_partitioned(rows: DataFrame, column: str, path: str) -> None:
    """Write Parquet partitioned by a low-cardinality column, using concurrent writers to avoid a sort.

    By default each task sorts all its rows first, which can spill. Here it keeps one file open per
    partition value, and only sorts the remaining rows if it exceeds the open file limit.
    """
    spark = rows.sparkSession
    key = "spark.sql.maxConcurrentOutputFileWriters"
    # Once a column's dictionary is full (1 MB by default), the rest of the row group falls back to plain encoding.
    parquet_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.dictionary.page.size": _ROW_GROUP_BYTES,
    }
    with _override_conf(spark, key, int(spark.conf.get(key)) or _MAX_OPEN_FILES):
        rows.write.options(**parquet_options).partitionBy(column).parquet(path)
