"""Registry transformations: parse landed text into typed rows and filter to cars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer, expr

from carparc.functions.numbers import parse_quantity, parse_year
from carparc.models.names import join_brand_aliases, match_names
from carparc.operators.lookups import apply_per_distinct_value, with_columns_once
from carparc.rules import STANDARD, Rules
from carparc.schemas import MONTH, PLACE


def with_typed_values(fleet: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add the validated build year ``ano`` and parse ``qtd_veiculos`` as an integer."""
    year = parse_year(col("ano_fabricacao"), rules)
    quantity = parse_quantity(col("qtd_veiculos"))
    return with_columns_once(fleet, ano=year, qtd_veiculos=quantity)


def is_countable() -> Column:
    """Return a predicate for typed rows that have a valid year and at least one vehicle."""
    return expr("ano IS NOT NULL AND qtd_veiculos > 0")


def match_fleet(
    fleet: DataFrame,
    aliases: DataFrame,
    catalog_models: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Return one typed row per landed row, with all ``match_names`` columns. The fleet is not shuffled."""
    matched_fleet = apply_per_distinct_value(
        fleet,
        "marca_modelo",
        lambda df: match_names(df, aliases, catalog_models, rules),
    )
    return with_typed_values(matched_fleet, rules)


def stage_fleet(
    fleet: DataFrame, aliases: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Build the staged fleet without requiring a catalog."""
    aliased_fleet = apply_per_distinct_value(
        fleet, "marca_modelo", lambda df: join_brand_aliases(df, aliases, rules)
    )
    return select_staged_rows(with_typed_values(aliased_fleet, rules))


def select_staged_rows(matched_fleet: DataFrame) -> DataFrame:
    """Return one row per landed row and matching alias. Rows without an alias are kept with a null brand."""
    return _select_with_brand(matched_fleet, explode_outer("alias_targets"))


def select_in_scope_rows(matched_fleet: DataFrame) -> DataFrame:
    """Return the staged rows that satisfy ``is_countable`` and whose model is in the car catalog.

    The registry dump has no vehicle type, so this filter is what removes motorcycles, trucks, buses and trailers.
    """
    return _select_with_brand(
        matched_fleet.filter(is_countable()), explode("catalog_brands")
    )


def select_car_rows(matched_fleet: DataFrame) -> DataFrame:
    """Return the in-scope rows with the marts' column names, keeping all name-matching columns."""
    return matched_fleet.filter(is_countable()).withColumn(
        "marca", explode("catalog_brands")
    )


def _select_with_brand(df: DataFrame, brand: Column) -> DataFrame:
    return df.select(
        *PLACE,
        col("marca_modelo").alias("marca_modelo_raw"),
        "marca_bruta",
        brand.alias("marca_padrao"),
        "modelo_norm",
        "modelo_base",
        "ano",
        "qtd_veiculos",
        MONTH,
    )
