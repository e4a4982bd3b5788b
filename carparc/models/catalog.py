"""Catalog transformations: stage versions, aggregate specs per model and upsert new extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, median, struct, when

from carparc.functions.aggregates import join_list_values, collect_sorted_set
from carparc.functions.names import model_key
from carparc.functions.text import normalize
from carparc.functions.versions import extract_engine_size, fuel, extract_power_cv
from carparc.operators.lookups import with_columns_once
from carparc.rules import STANDARD, Rules
from carparc.schemas import MODEL

VERSION_KEY = ("marca_codigo", "modelo_codigo")


def stage_catalog(catalog: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return each landed version with its normalised brand, model key and the specs parsed from its name."""
    version_name = col("modelo_nome")
    keyed_catalog = with_columns_once(
        catalog,
        marca=normalize(col("marca_nome")),
        modelo_base=model_key(version_name, rules),
    )
    return keyed_catalog.select(
        *VERSION_KEY,
        "marca",
        "modelo_nome",
        "modelo_base",
        extract_engine_size(version_name).alias("motor"),
        extract_power_cv(version_name).alias("potencia_cv"),
        fuel(version_name, rules).alias("combustivel"),
    )


def model_specs(staged_catalog: DataFrame) -> DataFrame:
    """Aggregate the catalog to one row per model, with its version count, engines, fuels and median power.

    Aggregation state stays small regardless of group size: engine sizes have two digits, power values
    three, and Spark's exact median keeps one count per distinct value.
    """
    return (
        staged_catalog.filter("modelo_base <> ''")
        .groupBy(*MODEL)
        .agg(
            count("*").alias("n_versoes"),
            join_list_values(collect_sorted_set("motor")).alias("motores"),
            join_list_values(collect_sorted_set("combustivel")).alias("combustiveis"),
            median("potencia_cv").alias("potencia_cv_mediana"),
        )
    )


def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a new extract into the catalog and label each version with its change ``status``.

    Versions missing from the extract are kept as ``retired``, because their vehicles are still on the road.
    Each input is deduplicated by version key, keeping the greatest ``(modelo_nome, marca_nome)``.
    """

    def deduplicate_versions(df: DataFrame, alias: str) -> DataFrame:
        names = F.max(struct("modelo_nome", "marca_nome")).alias(alias)
        return df.dropna(subset=VERSION_KEY).groupBy(*VERSION_KEY).agg(names)

    before, after = col("before"), col("after")
    status = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "retired")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    current = coalesce(after, before)
    return (
        deduplicate_versions(existing, "before")
        .join(deduplicate_versions(incoming, "after"), list(VERSION_KEY), "full")
        .select(
            *VERSION_KEY,
            current["marca_nome"].alias("marca_nome"),
            current["modelo_nome"].alias("modelo_nome"),
            status.alias("status"),
            when(status == "updated", before["modelo_nome"]).alias("previous_nome"),
        )
    )
