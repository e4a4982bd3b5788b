"""Helpers for adding computed columns to document DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carparc.llm.texts import iter_text_slices

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it differs from every lowercased column name in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return only the input columns, in their original order.

    Columns outside ``DOCUMENT_COLUMNS`` are temporarily aliased so that columns it adds cannot overwrite them.
    """
    aliases = [
        name if name in DOCUMENT_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns in ``field_names``.

    The struct passes through a generator so that downstream filters cannot make Spark evaluate it twice.
    """
    temp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .drop(*field_names)
        .select("*", inline(array(temp_col)))
        .drop(temp_col)
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    With Spark's default, the JVM and the Python worker each buffer over ten times as much text for no benefit.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Mapping],
    schema: str,
    text: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to size-limited batches of ``text``.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_struct(texts: pa.Array) -> pa.StructArray:
        columns = compute(texts)
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in fields], fields=fields
        )

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_struct(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    text = col("text") if text is None else text
    return with_struct_fields(
        limit_arrow_batch_size(docs),
        process_batch(text.cast("string")),
        result_type.names,
    )
