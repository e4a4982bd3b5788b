"""Read and write plain-text dump files.

A file's month comes from its partition folder, falling back to the suffix of its name. A file may also
be a folder of ordered part files, as written by Spark:

    dumps/fleet_abril_2026.TXT
    dumps/mes_referencia=abril_2026/fleet.TXT
    dumps/mes_referencia=abril_2026/file_name=fleet.TXT/part-00000-*.txt
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    substring_index,
    xxhash64,
)

from carparc.operators.scratch import materialize
from carparc.schemas import MONTH
from carparc.sources.dump_lines import (
    FILE_KEY,
    LINES_PER_BLOCK,
    quote_state_transition,
    assemble_records,
)
from carparc.sources.files import read_delivered_files


def _select_files_for_months(
    files: DataFrame, months: Sequence[str] | None, *columns: Column | str
) -> DataFrame:
    """Select the month, file name, ``part_id`` and extra ``columns``, filtered to ``months`` if given."""
    physical_name = col("_metadata.file_name")
    name = (
        coalesce("file_name", lit(""))
        if "file_name" in files.columns
        else physical_name
    )
    name_suffix = substring_index(substring_index(name, ".", 1), "_", -2)
    month = coalesce(MONTH, lit("")) if MONTH in files.columns else name_suffix
    part_id = xxhash64("_metadata.file_path")
    selected = files.select(
        month.alias(MONTH), name.alias("file_name"), part_id.alias("part_id"), *columns
    )
    return selected if months is None else selected.filter(col(MONTH).isin(*months))


def list_dump_files(
    spark: SparkSession, folder: str, months: Sequence[str] | None = None
) -> DataFrame:
    """List the month, name, path and size of each dump file or part file without opening it.

    ``part_id`` is a hash of the path, used to avoid repeating the full path on every line.

    Raises:
        FileNotFoundError: if the folder is missing, or has no file for one of the given months.
    """
    listing = read_delivered_files(spark, folder, "binaryFile")
    files = _select_files_for_months(
        listing, months, "path", col("length").alias("bytes")
    )
    if months is not None:
        missing = set(months) - set(files.agg(collect_set(MONTH)).first()[0])
        if missing:
            raise FileNotFoundError(
                f"no dump for {', '.join(sorted(missing))} in {folder}"
            )
    return files


def read_dump_files(
    spark: SparkSession,
    folder: str,
    months: Sequence[str] | None = None,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Read dump records for the given months (all by default). Large files are read in parallel."""
    parts = list_dump_files(spark, folder, months).withColumnRenamed(
        "path", "part_name"
    )
    lines = _select_files_for_months(
        read_delivered_files(spark, folder, "text", lineSep="\n"),
        months,
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("text"),
        quote_state_transition(col("value")).alias("effect"),
    )
    # Line IDs are consecutive within a split. Materialize them so they stay stable across later passes.
    materialized = materialize(
        lines.drop(*FILE_KEY).withColumn("line_id", monotonically_increasing_id()),
        "lines",
    )
    return assemble_records(materialized, parts, lines_per_block)


def write_dump_files(records: DataFrame, folder: str) -> None:
    """Write records to a new ``folder`` as dump files, header first. Large files are split into parts."""
    sort_keys = [*FILE_KEY, "record_no"]
    sorted_records = records.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_records.select(*FILE_KEY, "raw_text").write.partitionBy(*FILE_KEY).text(
        str(folder)
    )
