"""Read dump files from the zip archives in which they are published.

A deflate stream is not splittable, so each archive is decompressed by a single task. That task only
streams text chunks to storage in constant memory; all parsing then runs in parallel.
"""

import re
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, split

from carparc.operators.scratch import materialize
from carparc.schemas import MONTH
from carparc.sources.dump_files import list_dump_files
from carparc.sources.dump_lines import (
    FILE_KEY,
    quote_state_transition,
    assemble_records,
)

CHUNK_BYTES = 64 * 1024

_CHUNK_SCHEMA = "part_id bigint, mes_referencia string, file_name string, lines_before bigint, chunk binary"


def read_dump_archives(
    spark: SparkSession,
    folder: str,
    months: Sequence[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read records from a folder of archives that has the same layout as a folder of dump files.

    Each archive holds one text file, whose name becomes ``file_name`` and must be unique within a month.
    Archives are extracted eagerly, so an unreadable one fails before anything is loaded.
    """

    # These helpers are nested so that executors do not need this package installed.
    def open_archive(path: str) -> pa.NativeFile:
        uri = re.sub("^file:/+", "/", re.sub("^s3a:", "s3:", path))
        file_system, location = FileSystem.from_uri(uri)
        return file_system.open_input_file(location)

    def iter_line_aligned_chunks(member: zipfile.ZipExtFile) -> Iterator[bytes]:
        remainder = b""
        while data := member.read(max(chunk_bytes, len(remainder))):
            complete_lines, separator, remainder = (remainder + data).rpartition(b"\n")
            if separator:
                yield complete_lines
        if remainder:
            yield remainder

    def extract_archive(path: str) -> Iterator[dict]:
        with open_archive(path) as source, zipfile.ZipFile(source) as archive:
            names = [
                entry.filename for entry in archive.infolist() if not entry.is_dir()
            ]
            if len(names) != 1:
                raise zipfile.BadZipFile(f"it holds {len(names)} files instead of one")
            lines_before = 0
            for chunk in iter_line_aligned_chunks(archive.open(names[0])):
                yield {
                    "file_name": names[0],
                    "lines_before": lines_before,
                    "chunk": chunk,
                }
                lines_before += chunk.count(b"\n") + 1

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            path = archive.pop("path")
            try:
                yield from (
                    pa.RecordBatch.from_pylist([archive | chunk])
                    for chunk in extract_archive(path)
                )
            except Exception as error:
                raise OSError(f"unreadable archive {path}: {error}") from error

    archives = list_dump_files(spark, folder, months).select("path", "part_id", MONTH)
    repartitioned = archives.repartitionByRange(
        max(len(archives.inputFiles()), 1), "path"
    )
    chunks = materialize(
        repartitioned.mapInArrow(extract_partition, _CHUNK_SCHEMA), "chunks"
    )
    parts = chunks.filter("lines_before = 0").select(
        "part_id", *FILE_KEY, lit("").alias("part_name")
    )
    return assemble_records(_split_chunks_into_lines(chunks), parts)


def _split_chunks_into_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into lines. Line IDs are consecutive across an archive member, so it acts as a single split."""
    line_texts = split(col("chunk").cast("string"), "\n")
    lines = chunks.select(
        "part_id", "lines_before", posexplode(line_texts).alias("index", "text")
    )
    lines = lines.selectExpr(
        "part_id", "0L AS offset", "lines_before + index AS line_id", "text"
    )
    return lines.withColumn("effect", quote_state_transition(col("text")))
