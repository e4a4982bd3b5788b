"""Transformations that depend only on the registered name: parsing, alias lookup and catalog matching.

Each step takes a DataFrame with a ``marca_modelo`` column and only adds columns, so it works on
distinct names, landed rows and streams, and preserves the row count even when several aliases match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    length,
    lit,
    struct,
    substr,
    when,
    zeroifnull,
)

from carparc.functions.names import (
    after_slash,
    before_slash,
    first_word,
    model_key_from_normalized,
    after_first_word,
    model_key,
)
from carparc.functions.text import normalize, null_if_empty
from carparc.models.aliases import prepare_aliases
from carparc.operators.lookups import with_columns_once
from carparc.rules import STANDARD, Rules


def count_rows_by_name(fleet: DataFrame) -> DataFrame:
    """Return the row count for each distinct registered name."""
    return (
        fleet.filter("marca_modelo IS NOT NULL")
        .groupBy("marca_modelo")
        .agg(count("*").alias("row_count"))
    )


def normalize_distinct_names(fleet: DataFrame) -> DataFrame:
    """Return each distinct registered name with its normalised form and row count."""
    return count_rows_by_name(fleet).select(
        "marca_modelo", normalize(col("marca_modelo")).alias("nome_norm"), "row_count"
    )


def split_names(df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Parse the registered name into ``marca_bruta``, ``modelo_norm`` and ``imported``.

    Names have the format ``BRAND/MODEL``, or ``I/BRAND MODEL`` for imports, where the brand is one word.
    """
    name = col("marca_modelo")
    name_parts = with_columns_once(
        df, _prefix=normalize(before_slash(name)), _rest=normalize(after_slash(name))
    )
    prefix, rest = col("_prefix"), col("_rest")
    is_imported = prefix.isin(*rules.import_prefixes)
    return name_parts.select(
        *df.columns,
        when(is_imported, first_word(rest)).otherwise(prefix).alias("marca_bruta"),
        when(is_imported, after_first_word(rest)).otherwise(rest).alias("modelo_norm"),
        is_imported.alias("imported"),
    )


def resolve_multiword_import_brands(
    parsed_names: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Re-split the names of imports, using the longest alias that prefixes the name as the brand.

    The brand spellings in ``aliases`` must already be normalised.
    """
    raw_brand = col("marca_bruta")
    multiword_aliases = (
        aliases.filter(raw_brand.contains(" "))
        .groupBy(first_word(raw_brand).alias("marca_bruta"))
        .agg(collect_set(raw_brand).alias("_spellings"))
    )
    full_name = concat_ws(" ", "marca_bruta", "modelo_norm")
    prefix_matches = F.filter(
        "_spellings",
        lambda alias: concat(full_name, lit(" ")).startswith(concat(alias, lit(" "))),
    )
    # All matches are prefixes of the same string, so the lexicographic maximum is also the longest.
    brand = when(col("imported"), array_max(prefix_matches))
    model = when(brand.isNull(), col("modelo_norm")).otherwise(
        null_if_empty(substr(full_name, length(brand) + 2))
    )
    return (
        parsed_names.join(multiword_aliases, "marca_bruta", "left")
        .withColumns(
            {"marca_bruta": coalesce(brand, "marca_bruta"), "modelo_norm": model}
        )
        .select(*parsed_names.columns)
    )


def with_model_key(parsed_names: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add ``modelo_base``, the model key derived from ``modelo_norm``."""
    return with_columns_once(
        parsed_names, modelo_base=model_key_from_normalized(col("modelo_norm"), rules)
    )


def join_brand_aliases(
    df: DataFrame, aliases: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Add the parsed name columns, the model key and ``alias_targets``.

    ``alias_targets`` is an array with the canonical brand of every matching alias row, including
    duplicates and nulls. It is null when no alias matches.
    """
    aliases = prepare_aliases(aliases, rules)
    parsed_names = split_names(df, rules)
    if rules.multiword_imports:
        parsed_names = resolve_multiword_import_brands(parsed_names, aliases)
    # collect_list drops nulls, so wrap each value in a struct to preserve them.
    alias_targets = aliases.groupBy("marca_bruta").agg(
        collect_list(struct("marca_padrao"))
        .getField("marca_padrao")
        .alias("alias_targets")
    )
    return with_model_key(parsed_names, rules).join(
        alias_targets, "marca_bruta", "left"
    )


def match_names(
    df: DataFrame,
    aliases: DataFrame,
    catalog_models: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Apply ``join_brand_aliases`` and add ``catalog_brands``, the alias targets that have the model in the catalog.

    ``catalog_models`` is any DataFrame with the catalog's ``marca`` and ``modelo_base``, such as the model specs.
    """
    brands_by_model = (
        catalog_models.filter("modelo_base <> ''")
        .groupBy("modelo_base")
        .agg(collect_set("marca").alias("_makers"))
    )
    return (
        join_brand_aliases(df, aliases, rules)
        .join(brands_by_model, "modelo_base", "left")
        .withColumn(
            "catalog_brands",
            F.filter("alias_targets", lambda target: array_contains("_makers", target)),
        )
        .drop("_makers")
    )


def has_brand() -> Column:
    """Return whether any matching alias has a non-null target. Use after ``join_brand_aliases``."""
    return array_max("alias_targets").isNotNull()


def match_count() -> Column:
    """Return the number of alias rows that link the name to the catalog. Use after ``match_names``."""
    return zeroifnull(array_size("catalog_brands"))


def unmatched_reason() -> Column:
    """Return which lookup failed for an unmatched row, alias or catalog. Use after ``match_names``."""
    return when(has_brand(), "not_in_catalog").otherwise("no_alias")


def build_model_key_mapping(
    fleet: DataFrame, catalog: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return each distinct model name per source with its model key and row count."""
    fleet_models = split_names(count_rows_by_name(fleet), rules).select(
        lit("fleet").alias("source"), col("modelo_norm").alias("modelo"), "row_count"
    )
    catalog_models = catalog.select(
        lit("catalog").alias("source"),
        col("modelo_nome").alias("modelo"),
        lit(1).alias("row_count"),
    )
    return (
        fleet_models.unionByName(catalog_models)
        .filter("modelo IS NOT NULL")
        .groupBy("source", "modelo")
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            "source",
            "modelo",
            model_key(col("modelo"), rules).alias("modelo_base"),
            "row_count",
        )
    )
