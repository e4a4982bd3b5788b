"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder. Once it is complete, a small version manifest is published that lists the
folders making up the table. Readers use the latest version, so they never see a partial load, and a
failed write leaves the table unchanged. Nothing is overwritten or deleted. A table supports only one writer
at a time.

    <root>/<table>/versions/000000002.json
    <root>/<table>/data/write=<id>/mes_referencia=abril_2026/part-*.parquet
"""

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl, url_decode, url_encode, when
from pyspark.sql.types import StringType, StructField, StructType

from carparc.operators.scratch import new_scratch_path
from carparc.operators.task_memory import small_scans, write_partitioned
from carparc.schemas import MONTH
from carparc.sources.files import Folder

log = logging.getLogger(__name__)

_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# On-disk size of the partial sums that one task aggregates. They are about 40 times larger in memory.
_SUMS_PER_TASK_BYTES = 4 << 20


@dataclass(frozen=True)
class WriteResult:
    """The row count of a write and, for a month-partitioned table, the months written."""

    rows: int
    months: tuple[str, ...]


class Warehouse:
    """Named tables under one root folder. Without a root, they are deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return a path under the warehouse root, e.g. for checkpoints, trained models or exported files."""
        return f"{self.root.path}/{name}"

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return [name for name in self.root.names() if self.exists(name)]

    def exists(self, table: str) -> bool:
        """Return whether the table has been published."""
        return bool(self._versions(table).names())

    def read(self, table: str, months: Iterable[str] | None = None) -> DataFrame:
        """Read the table's current version. Passing ``months`` or filtering on the month prunes partitions."""
        manifest = self._current(table)
        if not manifest:
            raise FileNotFoundError(f"no table {table} in {self.root.path}")
        schema, folders = StructType.fromJson(manifest["schema"]), manifest["folders"]
        if months is not None:
            self._require_months(table, folders)
            folders = _filter_partitions_by_month(folders, months)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [self.path(f"{table}/{folder}") for folder in folders.values()]
        if not _is_partitioned_by_month(folders):
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("write", StringType())])
        )
        partitioned = reader.option("basePath", self.path(f"{table}/data")).parquet(
            *paths
        )
        rows = partitioned.withColumn(MONTH, _decode_month_column())
        if len(set(map(_parse_partition_month, folders.values()))) < len(folders):
            rows = self._added_up(
                rows.select(schema.names), manifest["notes"]["summed"], paths
            )
        return rows.select(schema.names)

    def replace(
        self, table: str, rows: DataFrame, by_month: bool = False, **notes: Any
    ) -> WriteResult:
        """Replace the whole table. ``by_month`` partitions it so months can be read and replaced individually.

        ``notes`` hold lineage metadata and are committed together with the rows.
        """
        folders, result = self._write(table, rows, by_month)
        self._publish(table, rows.schema, folders, notes)
        return result

    def store(
        self, table: str, rows: DataFrame, by_month: bool = False, **notes: Any
    ) -> DataFrame:
        """Replace the whole table and read it back."""
        self.replace(table, rows, by_month, **notes)
        return self.read(table)

    def replace_months(
        self, table: str, rows: DataFrame, months: Iterable[str] = (), **notes: Any
    ) -> WriteResult:
        """Replace the month partitions present in ``rows``, and drop any others listed in ``months``.

        The remaining partitions are untouched, and ``notes`` are merged into the existing metadata.
        """
        current_folders = self._current(table).get("folders", {})
        self._require_months(table, current_folders)
        folders, result = self._write(table, rows, by_month=True)
        retained_folders = _filter_partitions_by_month(
            current_folders,
            set(map(_parse_partition_month, current_folders.values()))
            - {*months, *folders},
        )
        self._publish(
            table, rows.schema, retained_folders | folders, self.notes(table) | notes
        )
        return result

    def add_sums(
        self,
        table: str,
        partial_sums: DataFrame,
        sum_column: str,
        batch: int,
        **notes: Any,
    ) -> WriteResult:
        """Append a micro-batch's partial sums to a month-partitioned table without rewriting existing files.

        All columns except ``sum_column`` form the key, which must be unique in ``partial_sums``.
        The sums are merged on read into one row per key.
        """
        current_folders = self._current(table).get("folders", {})
        self._require_months(table, current_folders)
        folders, result = self._write(table, partial_sums, by_month=True)
        new_folders = {folder: folder for folder in folders.values()}
        notes = self.notes(table) | notes | {"summed": sum_column, "batch": batch}
        self._publish(table, partial_sums.schema, current_folders | new_folders, notes)
        return result

    def append(self, table: str, rows: DataFrame, batch: int) -> WriteResult:
        """Add a stream's batch to a table that is not kept by month. A replayed batch replaces its own rows."""
        (folder,), result = self._write(table, rows, by_month=False)
        new_folders = {f"batch {batch}": folder} if result.rows else {}
        self._publish(
            table,
            rows.schema,
            self._current(table).get("folders", {}) | new_folders,
            {"batch": batch},
        )
        return result

    def notes(self, table: str) -> dict[str, Any]:
        """Return the metadata committed with the table's current version."""
        return self._current(table).get("notes", {})

    def last_batch(self, table: str) -> int | None:
        """Return the ID of the last micro-batch committed to the table, if any."""
        return self.notes(table).get("batch")

    def month_folders(self, table: str) -> dict[str, list[str]]:
        """Map each month of a month-partitioned table to its folders, which change whenever its rows do."""
        by_month: dict[str, list[str]] = {}
        for folder in self._current(table).get("folders", {}).values():
            by_month.setdefault(_parse_partition_month(folder), []).append(folder)
        return by_month

    def superseded_folders(self, table: str) -> list[str]:
        """Return the folders of replaced or failed writes, which can be expired once no job is reading them."""
        active_writes = {
            folder.split("/")[1]
            for folder in self._current(table).get("folders", {}).values()
        }
        data_folder = self.root / f"{table}/data"
        return [
            f"{data_folder.path}/{write}"
            for write in data_folder.names()
            if write not in active_writes
        ]

    def _versions(self, table: str) -> Folder:
        return self.root / f"{table}/versions"

    def _current(self, table: str) -> dict:
        versions = self._versions(table)
        names = versions.names()
        return versions.read_json(names[-1]) if names else {}

    def _added_up(
        self, partial_sums: DataFrame, sum_column: str, paths: list[str]
    ) -> DataFrame:
        """Merge partial sums into one row per key.

        A key occurs at most once per folder, so map-side aggregation would only waste task memory.
        """
        keys = [name for name in partial_sums.columns if name != sum_column]
        num_partitions = (
            1
            + sum(Folder(self.spark, path).size() for path in paths)
            // _SUMS_PER_TASK_BYTES
        )
        return (
            partial_sums.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .agg(F.sum(sum_column).alias(sum_column))
        )

    def _write(
        self, table: str, rows: DataFrame, by_month: bool
    ) -> tuple[dict[str, str], WriteResult]:
        folder = f"data/write={uuid.uuid4().hex}"
        target = self.root / f"{table}/{folder}"
        observation = Observation()
        observed_rows = rows.observe(observation, count("*").alias("rows"))
        if not by_month:
            observed_rows.write.parquet(target.path)
            return {folder: folder}, WriteResult(observation.get["rows"], ())
        with small_scans(rows.sparkSession):
            write_partitioned(
                observed_rows.withColumn(MONTH, url_encode(MONTH)), MONTH, target.path
            )
        folders = {
            _parse_partition_month(name): f"{folder}/{name}" for name in target.names()
        }
        return folders, WriteResult(observation.get["rows"], tuple(folders))

    def _publish(
        self,
        table: str,
        schema: StructType,
        folders: dict[str, str],
        notes: dict[str, Any],
    ) -> None:
        version = self._current(table).get("number", 0) + 1
        manifest = {
            "number": version,
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": notes,
        }
        self._versions(table).publish_json(f"{version:09d}.json", manifest)
        log.info("published version %d of %s", version, table)

    @staticmethod
    def _require_months(table: str, folders: dict[str, str]) -> None:
        if not _is_partitioned_by_month(folders):
            raise ValueError(f"table {table} is not kept by month")


def _is_partitioned_by_month(folders: dict[str, str]) -> bool:
    return all(f"/{MONTH}=" in folder for folder in folders.values())


def _filter_partitions_by_month(
    folders: dict[str, str], months: Iterable[str]
) -> dict[str, str]:
    selected_months = set(months)
    return {
        name: folder
        for name, folder in folders.items()
        if _parse_partition_month(folder) in selected_months
    }


def _parse_partition_month(folder: str) -> str:
    """Parse a partition folder's month, undoing Spark's escaping and then the URL encoding that keeps it path-safe."""
    value = folder.rpartition("/")[2].removeprefix(f"{MONTH}=")
    return "" if value == _EMPTY_PARTITION else unquote_plus(unquote(value))


def _decode_month_column() -> Column:
    """URL-decode the month partition column, mapping null to an empty string. Ordinary labels skip decoding."""
    value = col(MONTH)
    return when(value.contains("%") | value.contains("+"), url_decode(value)).otherwise(
        nvl(value, lit(""))
    )
