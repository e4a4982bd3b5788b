"""Impact analysis for fixes to known limitations of the standard rules."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline

from carparc.functions.aggregates import sum_where
from carparc.functions.names import model_key
from carparc.models.aliases import clean_aliases
from carparc.models.fleet import is_countable, with_typed_values
from carparc.models.layers import Layers
from carparc.models.marts import sum_vehicles_by
from carparc.models.names import (
    resolve_multiword_import_brands,
    build_model_key_mapping,
    count_rows_by_name,
    split_names,
    with_model_key,
)
from carparc.operators.lookups import apply_per_distinct_value, with_columns_once
from carparc.rules import CORRECTED_NAME_REPAIRS, REVISED_FUEL_PATTERNS, STANDARD, Rules
from carparc.schemas import MODEL, MODEL_YEAR, MONTH


def compare_matching_rules(
    layers: Layers, other_rules: Rules, other_label: str
) -> DataFrame:
    """Compare national vehicle counts under ``layers.rules`` and ``other_rules``.

    Each name is matched under both rule sets, so both counts come from a single pass over the fleet.
    Years are validated with ``layers.rules`` in both cases.
    """

    def append_matches(
        df: DataFrame, match_layers: Layers, is_default: bool
    ) -> DataFrame:
        match_sql = f"struct(brand AS marca, modelo_base, {is_default} AS is_default)"
        combined_matches = expr(
            f"concat(routes, coalesce(transform(catalog_brands, brand -> {match_sql}), array()))"
        )
        return (
            match_layers.match(df)
            .withColumn("routes", combined_matches)
            .select(*df.columns)
        )

    def match_both_rule_sets(df: DataFrame) -> DataFrame:
        default_matches = append_matches(
            df.withColumn("routes", array()), layers, is_default=True
        )
        return append_matches(
            default_matches, replace(layers, rules=other_rules), is_default=False
        )

    matched_fleet = with_typed_values(
        apply_per_distinct_value(layers.fleet, "marca_modelo", match_both_rule_sets),
        layers.rules,
    )
    vehicles = col("qtd_veiculos")
    is_default = col("is_default")
    return (
        matched_fleet.filter(is_countable())
        .select(MONTH, "ano", vehicles, inline("routes"))
        .groupBy(MONTH, *MODEL_YEAR)
        .agg(
            sum_where(is_default, vehicles).alias("default_vehicles"),
            sum_where(~is_default, vehicles).alias(f"{other_label}_vehicles"),
        )
        .withColumn(
            "difference", col(f"{other_label}_vehicles") - col("default_vehicles")
        )
    )


def multiword_imports(layers: Layers) -> DataFrame:
    """Return imported vehicle names with multi-word brands, split after the full brand instead of its first word."""
    aliases = clean_aliases(layers.aliases)
    imported_names = split_names(count_rows_by_name(layers.fleet), layers.rules).filter(
        "imported"
    )
    multiword_names = resolve_multiword_import_brands(imported_names, aliases).filter(
        col("marca_bruta").contains(" ")
    )
    catalog_models = layers.specs.selectExpr(
        "marca AS marca_padrao", "modelo_base", "true AS in_catalog"
    )
    return (
        with_model_key(multiword_names, layers.rules)
        .join(aliases, "marca_bruta")
        .join(catalog_models, ["marca_padrao", "modelo_base"], "left")
        .select(
            "marca_modelo",
            "marca_bruta",
            "marca_padrao",
            "modelo_base",
            "in_catalog",
            "row_count",
        )
        .fillna({"in_catalog": False})
    )


def find_wrongly_merged_keys(
    fleet: DataFrame, catalog: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return model texts whose key would change if compound-name repairs only joined parts, and only at word starts."""
    corrected_key = model_key(
        col("modelo"), replace(rules, name_repairs=CORRECTED_NAME_REPAIRS)
    )
    return (
        with_columns_once(
            build_model_key_mapping(fleet, catalog, rules), corrected_base=corrected_key
        )
        .filter("corrected_base <> modelo_base")
        .select("source", "modelo", "modelo_base", "corrected_base", "row_count")
    )


def compare_fuel_rules(layers: Layers) -> DataFrame:
    """Count vehicles for models whose fuel types change when accented terms, "EV" and "alcool" are recognized."""
    revised_layers = replace(
        layers,
        rules=replace(
            layers.rules, fuel_patterns=REVISED_FUEL_PATTERNS, fold_fuel_accents=True
        ),
    )
    changed_models = (
        layers.specs.select(*MODEL, "combustiveis")
        .join(
            revised_layers.specs.selectExpr(
                *MODEL, "combustiveis AS revised_combustiveis"
            ),
            list(MODEL),
        )
        .filter("combustiveis IS DISTINCT FROM revised_combustiveis")
    )
    affected_vehicles = sum_vehicles_by(layers.cars, MONTH, *MODEL).join(
        changed_models, list(MODEL)
    )
    return affected_vehicles.select(
        MONTH, *MODEL, "combustiveis", "revised_combustiveis", "vehicles"
    )
