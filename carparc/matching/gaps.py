"""Coverage gaps between the registry and the catalog, and the impact of a catalog refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from carparc.models.fleet import is_countable
from carparc.models.layers import Layers
from carparc.models.marts import sum_vehicles_by
from carparc.models.names import match_count, unmatched_reason
from carparc.operators.ordering import top_n_per_group
from carparc.schemas import MODEL, MONTH, SPECS


def find_top_unmatched(matched_fleet: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each month's top unmatched brand and model spellings, ranked by vehicle count."""
    unmatched = matched_fleet.filter(
        isnotnull("marca_modelo") & is_countable() & (match_count() == 0)
    )
    group_keys = [MONTH, "marca_bruta", "modelo_base", "reason"]
    name_totals = sum_vehicles_by(
        unmatched.withColumn("reason", unmatched_reason()), *group_keys, "marca_modelo"
    )
    model_totals = name_totals.groupBy(*group_keys).agg(
        F.sum("vehicles").alias("vehicles"), count("*").alias("spellings")
    )
    order_by = [
        desc("vehicles"),
        asc_nulls_last("marca_bruta"),
        asc_nulls_last("modelo_base"),
    ]
    return top_n_per_group(model_totals, [MONTH], order_by, top_n).select(
        MONTH, "position", *group_keys[1:], "vehicles", "spellings"
    )


def find_models_without_fleet(layers: Layers) -> DataFrame:
    """Return catalog models that match no countable vehicle, with the first applicable reason."""
    registered_models = (
        layers.matched_fleet.withColumn("marca", explode("catalog_brands"))
        .groupBy(*MODEL)
        .agg(bool_or(is_countable().eqNullSafe(True)).alias("counted"))
    )
    alias_targets = layers.aliases.selectExpr(
        "marca_padrao AS marca", "true AS is_target"
    ).distinct()
    reason = (
        when(isnull("marca"), "no_brand_name")
        .when(isnull("is_target"), "no_alias_target")
        .when(isnotnull("counted"), "only_invalid_rows")
        .otherwise("not_registered")
    )
    return (
        layers.specs.join(alias_targets, "marca", "left")
        .join(registered_models, list(MODEL), "left")
        .filter("counted IS NOT TRUE")
        .select(*MODEL, "n_versoes", reason.alias("reason"))
    )


def compute_refresh_impact(
    staged_fleet: DataFrame, old_specs: DataFrame, new_specs: DataFrame
) -> DataFrame:
    """Return monthly vehicle counts for the models that a catalog refresh would add, remove or update."""
    old = old_specs.select(*MODEL, struct(*SPECS).alias("old"))
    new = new_specs.select(*MODEL, struct(*SPECS).alias("new"))
    change_type = (
        when(isnull("old"), "enters")
        .when(isnull("new"), "leaves")
        .when(expr("old <> new"), "specs_change")
    )
    changes = (
        old.join(new, list(MODEL), "full")
        .select(*MODEL, change_type.alias("change"))
        .dropna()
    )
    valid_fleet = staged_fleet.withColumnRenamed("marca_padrao", "marca").filter(
        is_countable()
    )
    return (
        sum_vehicles_by(valid_fleet, MONTH, *MODEL)
        .join(changes, list(MODEL))
        .select(MONTH, *MODEL, "change", "vehicles")
    )
