"""Factory wheel and tyre size enrichment. The fitment data is incomplete, so the marts never depend on it."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, translate

from carparc.functions.aggregates import join_list_values, collect_sorted_set
from carparc.functions.names import model_key
from carparc.functions.text import normalize, null_if_empty
from carparc.operators.lookups import with_columns_once
from carparc.operators.ordering import first_per_group
from carparc.rules import STANDARD, Rules
from carparc.schemas import MODEL_YEAR


def _normalize_size(column: str) -> Column:
    """Upper-case a size and remove spaces, so ``195/65 r15`` becomes ``195/65R15``."""
    return null_if_empty(
        translate(column, string.ascii_lowercase + " ", string.ascii_uppercase)
    )


def aggregate_sizes_by_model_year(
    fitments: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return one row per brand, model and build year with sorted ``wheels`` and ``tyres`` arrays."""
    keyed_fitments = with_columns_once(
        fitments,
        marca=normalize(col("marca")),
        modelo_base=model_key(col("modelo"), rules),
    )
    return keyed_fitments.groupBy(*MODEL_YEAR).agg(
        collect_sorted_set(_normalize_size("aro")).alias("wheels"),
        collect_sorted_set(_normalize_size("pneu")).alias("tyres"),
    )


def fill_from_nearest_year(sizes: DataFrame, max_years: int = 3) -> DataFrame:
    """Fill years without sizes from the model's nearest ``listed_year``, preferring the earlier year on ties.

    A model's wheel sizes stay the same for years, while the fitment data has random gaps.
    """
    known_sizes = sizes.filter(
        "array_size(wheels) + array_size(tyres) > 0"
    ).withColumnRenamed("ano", "listed_year")
    listed_year = col("listed_year")
    candidates = known_sizes.withColumn(
        "ano", explode(sequence(listed_year - max_years, listed_year + max_years))
    )
    return first_per_group(
        candidates, MODEL_YEAR, [F.abs(col("ano") - listed_year), listed_year]
    )


def with_wheel_sizes(consolidated: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the sizes to the consolidated mart as ``aros`` and ``pneus``, without dropping or duplicating rows."""
    formatted_sizes = sizes.withColumns(
        {
            "aros": join_list_values(col("wheels")),
            "pneus": join_list_values(col("tyres")),
        }
    )
    added_columns = formatted_sizes.drop(*MODEL_YEAR, "wheels", "tyres").columns
    return consolidated.join(formatted_sizes, list(MODEL_YEAR), "left").select(
        *consolidated.columns, *added_columns
    )
