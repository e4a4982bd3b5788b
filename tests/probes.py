"""Rows that find out how the tasks which read them behave."""

import time
from pathlib import Path

from pyspark.sql import DataFrame


def fail_if_fully_buffered(rows: DataFrame, folder: Path) -> DataFrame:
    """The same rows, but a task fails if it takes in all of them before any Parquet file is begun in the folder."""

    def pass_on(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(folder.rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("the rows were held back")
            time.sleep(0.05)

    return rows.mapInArrow(pass_on, rows.schema)


def fail_if_partition_exceeds(rows: DataFrame, most: int) -> DataFrame:
    """The same rows, but a task fails if it is given more than ``most`` of them."""

    def pass_on(batches):
        seen = 0
        for batch in batches:
            if (seen := seen + batch.num_rows) > most:
                raise OverflowError(f"a task was given over {most} rows")
            yield batch

    return rows.mapInArrow(pass_on, rows.schema)
