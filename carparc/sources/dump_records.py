"""Parse raw dump records into landing rows.

Records have ``file_name``, ``mes_referencia``, ``record_no`` and ``raw_text``; record 1 is a file's
header. They may come from text files, zip archives, a table or a stream. Nothing here shuffles them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    split,
    transform,
    try_element_at,
    when,
)

from carparc.functions.delimited import (
    parse_header,
    is_plain_ascii,
    landed_value,
    split_fields,
)
from carparc.functions.text import normalize
from carparc.operators.lookups import broadcast_if_small, with_columns_once
from carparc.schemas import DUMP_FIELDS, MONTH

# The normalised header name of each dump field.
HEADER_NAMES = {
    "uf": "UF",
    "municipio": "MUNICIPIO",
    "marca_modelo": "MARCA MODELO",
    "ano_fabricacao": "ANO FABRICACAO VEICULO CRV",
    "qtd_veiculos": "QTD VEICULOS",
}


def with_fields(records: DataFrame) -> DataFrame:
    """Add the parsed ``fields`` and a ``plain`` flag for records that can use the ASCII cleaning fast path."""
    text = col("raw_text")
    return with_columns_once(
        records, fields=split_fields(text), plain=is_plain_ascii(text)
    )


def parse_data_records(records: DataFrame) -> DataFrame:
    """Drop the headers and parse the remaining records into ``fields``."""
    return with_fields(records.filter("record_no <> 1"))


def is_well_formed() -> Column:
    """Return whether a parsed data record has valid quoting and exactly five fields."""
    return array_size("fields").eqNullSafe(len(DUMP_FIELDS))


def landed_field(name: str) -> Column:
    """Return the cleaned landing value of the named field of a parsed data record."""
    return landed_value(get("fields", DUMP_FIELDS.index(name)), col("plain"))


def to_landing_rows(data_records: DataFrame, *lineage_columns: str) -> DataFrame:
    """Convert well-formed data records to landing rows, with any ``lineage_columns`` first."""
    values = [landed_field(name).alias(name) for name in DUMP_FIELDS]
    return data_records.filter(is_well_formed()).select(
        *lineage_columns, *values, MONTH
    )


def rejection_reason() -> Column:
    """Return the reason a parsed data record is malformed, or null if it is well-formed."""
    field_count = array_size("fields")
    return (
        when(col("raw_text") == "", "empty")
        .when(field_count.isNull(), "broken_quoting")
        .when(field_count < len(DUMP_FIELDS), "too_few_fields")
        .when(field_count > len(DUMP_FIELDS), "too_many_fields")
    )


def get_rejected_records(data_records: DataFrame) -> DataFrame:
    """Return the malformed data records with their raw text, rejection reason and field count."""
    reason = rejection_reason().alias("reason")
    field_count = (
        when(col("raw_text") == "", 0)
        .otherwise(array_size("fields"))
        .alias("field_count")
    )
    return data_records.filter(~is_well_formed()).select(
        "file_name", "record_no", MONTH, "raw_text", reason, field_count
    )


def embedded_record_count() -> Column:
    """Count the lines of a multiline record that are well-formed records on their own.

    A nonzero count suggests that two stray quotes paired up and merged the lines between them into one record.
    """
    text = col("raw_text")
    valid_lines = F.filter(
        split(text, "\r?\n"),
        lambda line: array_size(split_fields(line)) == len(DUMP_FIELDS),
    )
    return when(text.contains("\n"), array_size(valid_lines)).otherwise(0)


def detect_file_layouts(records: DataFrame) -> DataFrame:
    """Return one row per file with the header positions of the five fields and any extra or missing columns."""
    headers = records.filter("record_no = 1").select(
        "file_name", parse_header(col("raw_text")).alias("header")
    )
    files = records.select("file_name").distinct().join(headers, "file_name", "left")
    header = coalesce("header", array())
    normalized_headers = with_columns_once(
        files, header=header, names=transform(header, normalize)
    )
    required_names = lit(list(HEADER_NAMES.values()))
    positions = transform(
        required_names, lambda name: array_position("names", name).cast("int")
    )
    missing_names = array_except(required_names, "names")
    return normalized_headers.select(
        "file_name",
        array_size("header").alias("width"),
        positions.alias("positions"),
        F.filter(
            "header", lambda _, index: ~array_contains(positions, index + 1)
        ).alias("extra_columns"),
        missing_names.alias("missing_columns"),
        (array_size(missing_names) > 0).alias("refused"),
    )


def to_landing_rows_by_header(data_records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Convert data records to landing rows, resolving fields by header name regardless of column order."""
    valid_layouts = broadcast_if_small(
        layouts.filter("NOT refused").select("file_name", "width", "positions")
    )
    values = [
        landed_value(
            try_element_at("fields", col("positions")[index]), col("plain")
        ).alias(name)
        for index, name in enumerate(HEADER_NAMES)
    ]
    return (
        data_records.join(valid_layouts, "file_name")
        .filter("array_size(fields) = width")
        .select("file_name", *values, MONTH)
    )


def sample_records(records: DataFrame, one_in: int) -> DataFrame:
    """Return each file's header and every Nth data record starting with the first, including malformed ones."""
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    record_no = col("record_no")
    return records.filter((record_no == 1) | ((record_no - 2) % one_in == 0))
