"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu la me ni po ru sa té vo zü".split()
VOCABULARY = [
    first + second + third
    for third in ("", "n", "rel")
    for first in _SYLLABLES
    for second in _SYLLABLES
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\0",
    "one",
    "Ünï code spaces \u0085 stay 😀 inside İ words",
    "same line\nsame line\r\nsame line\n\n \n \n# $5 | <b> & 100% *",
    "echo " * 40,
    "x" * 300_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, with sampling skewed towards the start of the vocabulary."""
    sampled_words = [
        VOCABULARY[int(len(VOCABULARY) * rng.random() ** 2)] for _ in range(n_words)
    ]
    sentences = [
        " ".join(sampled_words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(num_partitions)


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    sources: Sequence | None = None,
) -> DataFrame:
    ids = ids or range(len(texts))
    sources = sources or [None] * len(texts)
    char_counts = [None if text is None else len(text) for text in texts]
    return create_df(
        spark,
        list(zip(ids, texts, [None] * len(texts), sources, char_counts)),
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, a column whose name needs escaping and a non-comparable map column."""
    edge_case_columns = {"a.b`c": lit("extra"), "settings": create_map(lit(1), lit(2))}
    return df.withColumns({name: lit("extra") for name in names} | edge_case_columns)
