"""Round-trip tests for dump text files and archives. All records are synthetic."""

import csv
import random
import zipfile

import pytest
from carparc.sources.dump_archives import read_dump_archives
from carparc.sources.dump_files import read_dump_files, write_dump_files
from carparc.sources.tables import read_table
from tests.awkward_tables import DUMP_FILES, HEADER
from tests.comparison import assert_same_table, rows

# In a file, a record's trailing carriage return is part of the line terminator.
RECORDS = [record.removesuffix("\r") for record in DUMP_FILES["may_1.TXT", "maio_2026"]]


def encode_records(records, line_end="\n"):
    return "".join(record + line_end for record in records).encode()


def collect_numbered_records(records_df):
    return [
        (record_no, text.lstrip("\ufeff"))
        for record_no, text in rows(records_df.select("record_no", "raw_text"))
    ]


def number_records(texts):
    return [
        (record_no, text.lstrip("\ufeff"))
        for record_no, text in enumerate(texts, start=1)
    ]


def parse_records_sequentially(lines):
    """Group lines into records with a strict CSV reader, falling back to a single-line record on a parse error."""
    start = 0
    while start < len(lines):
        reader = csv.reader(lines[start:], delimiter=";", strict=True)
        try:
            next(reader)
            line_count = reader.line_num
        except csv.Error:
            line_count = 1
        yield "\n".join(lines[start : start + line_count])
        start += line_count


def write_zip(path, **members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)


@pytest.mark.parametrize("lines_per_block", [1, 7, 8192])
def test_random_quoting_matches_sequential_parser_across_split_boundaries(
    spark, tmp_path, setting, lines_per_block
):
    rng = random.Random(lines_per_block)
    lines = [
        "header",
        *["".join(rng.choices('aa;;""', k=rng.randint(0, 5))) for _ in range(3000)],
    ]
    (tmp_path / "fleet_maio_2026.TXT").write_bytes(encode_records(lines))
    setting("spark.sql.files.maxPartitionBytes", 701)
    records_df = read_dump_files(spark, tmp_path, lines_per_block=lines_per_block)
    assert collect_numbered_records(records_df) == number_records(
        parse_records_sequentially(lines)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_field_can_span_multiple_splits(spark, tmp_path, setting, line_end):
    records = [
        HEADER,
        'VZ;X;"' + f"plain line{line_end}" * 300 + '";2010;"1"',
        "VZ;X;LAST;2010;1",
    ]
    (tmp_path / "fleet_maio_2026.TXT").write_bytes(
        encode_records(records, line_end).removesuffix(line_end.encode())
    )
    setting("spark.sql.files.maxPartitionBytes", 500)
    assert collect_numbered_records(read_dump_files(spark, tmp_path)) == number_records(
        records
    )


def test_reads_names_ending_in_newline_despite_ambiguous_quote_state(spark, tmp_path):
    records = [
        HEADER,
        *[f'VZ;X;"NAME {i}\n";2010;1' for i in range(500)],
        *['"\n"'] * 301,
    ]
    (tmp_path / "fleet_maio_2026.TXT").write_bytes(encode_records(records))
    assert collect_numbered_records(
        read_dump_files(spark, tmp_path, lines_per_block=131)
    ) == number_records(records)


def test_multipart_files_round_trip(spark, small_dir, tmp_path, setting):
    records_df = read_table(spark, small_dir, "dump_records")
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_dump_files(records_df, tmp_path / "dumps")
    assert (
        len(list(tmp_path.rglob("part-*")))
        > records_df.select("file_name").distinct().count()
    )
    reloaded_df = read_dump_files(spark, tmp_path / "dumps")
    assert_same_table(
        reloaded_df.filter("record_no > 1").toArrow(),
        records_df.filter("record_no > 1").toArrow(),
    )


def test_reads_only_requested_months_and_raises_on_missing_source(spark, tmp_path):
    for month in ("abril_2026", "maio_2026"):
        (tmp_path / f"fleet_001_{month}.TXT").write_bytes(
            encode_records(["header", month])
        )
    assert rows(
        read_dump_files(spark, tmp_path, ["maio_2026"]).filter("record_no = 2")
    ) == [("fleet_001_maio_2026.TXT", "maio_2026", 2, "maio_2026")]
    with pytest.raises(FileNotFoundError, match="no dump for junho_2026"):
        read_dump_files(spark, tmp_path, ["maio_2026", "junho_2026"])
    with pytest.raises(FileNotFoundError, match="source not found"):
        read_dump_files(spark, tmp_path / "nowhere")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_archive_reader_handles_multibyte_characters_split_across_chunks(
    spark, tmp_path, line_end
):
    partition_dir = tmp_path / "with space" / "mes_referencia=maio_2026"
    partition_dir.mkdir(parents=True)
    write_zip(partition_dir / "download.zip", fleet=encode_records(RECORDS, line_end))
    records_df = read_dump_archives(spark, partition_dir.parent, chunk_bytes=11)
    assert collect_numbered_records(records_df) == number_records(RECORDS)
    assert rows(records_df.select("file_name", "mes_referencia").distinct()) == [
        ("fleet", "maio_2026")
    ]


@pytest.mark.parametrize("damage", ["cut off", "changed byte", "two members"])
def test_unreadable_archive_fails_before_returning_records(spark, tmp_path, damage):
    write_zip(tmp_path / "good_maio_2026.zip", good=encode_records(RECORDS))
    path = tmp_path / "bad_maio_2026.zip"
    write_zip(
        path,
        first=encode_records(RECORDS),
        **({"second": b""} if damage == "two members" else {}),
    )
    zip_bytes = path.read_bytes()
    path.write_bytes(
        {
            "cut off": zip_bytes[:-30],
            "changed byte": zip_bytes[:90] + b"\0\0" + zip_bytes[92:],
        }.get(damage, zip_bytes)
    )
    with pytest.raises(Exception, match="unreadable archive .*bad_maio_2026.zip"):
        read_dump_archives(spark, tmp_path)
