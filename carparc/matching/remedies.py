"""Measure how many unmatched vehicles each remedy would recover."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lit, try_divide

from carparc.functions.aggregates import sum_where
from carparc.matching.aliases import propose_aliases, resolve_alias_targets
from carparc.matching.spellings import find_nearest_catalog_models, count_rows_by_model
from carparc.models.fleet import is_countable, with_typed_values
from carparc.models.layers import Layers
from carparc.models.marts import sum_vehicles_by
from carparc.models.names import match_count
from carparc.operators.ordering import first_per_group
from carparc.operators.scratch import materialize
from carparc.rules import REVISED
from carparc.schemas import MODEL, MONTH


def assign_match_remedies(layers: Layers) -> DataFrame:
    """Assign each unmatched name the safest ``remedy`` that would produce a catalog match.

    In order of increasing risk: applying ``revised_rules``, resolving an ``alias_chain``, accepting a
    ``proposed_alias``, and using the ``nearest_model``. ``none`` is mostly motorcycles and trucks.
    A key is treated as a typo of its nearest model only if it has fewer rows than that model.
    """
    unmatched = materialize(layers.names.filter(match_count() == 0), "missed-names")
    specs = materialize(layers.specs, "specs")
    rematched = replace(layers, rules=REVISED).match(unmatched.select("marca_modelo"))

    def match_with_aliases(aliases: DataFrame) -> DataFrame:
        return unmatched.join(aliases.toDF("marca_bruta", "marca"), "marca_bruta").join(
            specs, list(MODEL), "left_semi"
        )

    with_brands = unmatched.withColumn("marca", explode("alias_targets"))
    model_counts = count_rows_by_model(layers.names).toDF(
        "marca", "suggested_base", "intended_rows"
    )
    typo_candidates = find_nearest_catalog_models(unmatched, specs).join(
        model_counts, ["marca", "suggested_base"]
    )
    names_by_remedy = {
        "revised_rules": rematched.filter(match_count() > 0),
        "alias_chain": match_with_aliases(resolve_alias_targets(layers.aliases)),
        "proposed_alias": match_with_aliases(
            propose_aliases(unmatched, specs).select("marca_bruta", "suggested_marca")
        ),
        "nearest_model": with_brands.join(
            typo_candidates.filter("row_count < intended_rows"),
            list(MODEL),
            "left_semi",
        ),
        "none": unmatched,
    }
    candidate_remedies = [
        names.select(
            "marca_modelo",
            lit(remedy).alias("remedy"),
            lit(risk_rank).alias("boldness"),
        )
        for risk_rank, (remedy, names) in enumerate(names_by_remedy.items())
    ]
    return first_per_group(
        reduce(lambda a, b: a.union(b), candidate_remedies),
        ["marca_modelo"],
        ["boldness"],
    ).drop("boldness")


def count_recoverable_vehicles(
    layers: Layers, other_vehicle_names: DataFrame
) -> DataFrame:
    """Count recoverable ``names`` and ``vehicles`` per month and remedy, with their ``share`` of unmatched vehicles.

    These counts cover only cars and light commercials. Vehicles listed in ``other_vehicle_names``, which must be
    distinct, are correctly unmatched and are reported in ``other_vehicles`` as the remedy's false positives.
    """
    is_light_vehicle = isnull("is_other")
    vehicles = col("vehicles")
    name_totals = sum_vehicles_by(
        with_typed_values(layers.fleet, layers.rules).filter(is_countable()),
        MONTH,
        "marca_modelo",
    )
    return (
        name_totals.join(assign_match_remedies(layers), "marca_modelo")
        .join(
            other_vehicle_names.withColumn("is_other", lit(True)),
            "marca_modelo",
            "left",
        )
        .groupBy(MONTH, "remedy")
        .agg(
            count_if(is_light_vehicle).alias("names"),
            sum_where(is_light_vehicle, vehicles).alias("vehicles"),
            sum_where(~is_light_vehicle, vehicles).alias("other_vehicles"),
        )
        .withColumn(
            "share",
            try_divide(vehicles, F.sum(vehicles).over(Window.partitionBy(MONTH))),
        )
    )
