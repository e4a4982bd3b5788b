"""Brand alias maintenance: audit entries, resolve alias chains and propose missing aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    levenshtein,
    when,
)

from carparc.functions.text import normalize
from carparc.models.aliases import clean_aliases
from carparc.models.names import has_brand, count_rows_by_name, split_names
from carparc.operators.graphs import resolve_chains
from carparc.operators.ordering import first_per_group
from carparc.operators.scratch import materialize


def audit_aliases(aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct alias with the row count for its key and whether its target is in the catalog.

    Duplicate keys fan out the join and multiply that brand's vehicles. An unnormalized target,
    such as one containing a hyphen, leaves all of them unmatched.
    """
    distinct_aliases = aliases.groupBy("marca_bruta", "marca_padrao").count()
    distinct_aliases = distinct_aliases.withColumn(
        "alias_key", normalize(col("marca_bruta"))
    )
    key_counts = distinct_aliases.groupBy("alias_key").agg(
        F.sum("count").alias("key_rows"),
        count_distinct("marca_padrao").alias("key_targets"),
    )
    catalog_brands = catalog.select(normalize(col("marca_nome"))).distinct()
    target = col("marca_padrao")
    status = (
        when(target.isNull(), "missing")
        .when(isnotnull("as_written"), "ok")
        .when(isnotnull("once_normalized"), "needs_normalising")
        .otherwise("not_in_catalog")
    )
    return (
        distinct_aliases.join(key_counts, "alias_key", "left")
        .join(catalog_brands.toDF("as_written"), target == col("as_written"), "left")
        .join(
            catalog_brands.toDF("once_normalized"),
            normalize(target) == col("once_normalized"),
            "left",
        )
        .select(
            "marca_bruta",
            "marca_padrao",
            "alias_key",
            "key_rows",
            "key_targets",
            status.alias("target_status"),
        )
        .fillna({"key_rows": 0, "key_targets": 0})
    )


def resolve_alias_targets(aliases: DataFrame) -> DataFrame:
    """Return the cleaned aliases with each target resolved to the end of its chain, or null for a cycle."""
    resolved = resolve_chains(clean_aliases(aliases).toDF("node", "target"))
    return resolved.selectExpr("node AS marca_bruta", "end AS marca_padrao")


def summarize_alias_chains(aliases: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return each cleaned alias with the final brand in its chain and its landed fleet row count."""
    edges = clean_aliases(aliases).toDF("alias_key", "direct_target")
    resolved = resolve_chains(edges.toDF("node", "target")).toDF(
        "alias_key", "final_brand", "hops"
    )
    fleet_counts = (
        split_names(count_rows_by_name(fleet))
        .groupBy(col("marca_bruta").alias("alias_key"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    return (
        edges.join(resolved, "alias_key")
        .withColumn("in_loop", isnull("final_brand"))
        .join(fleet_counts, "alias_key", "left")
        .fillna({"row_count": 0})
    )


def propose_aliases(names: DataFrame, specs: DataFrame) -> DataFrame:
    """For each brand spelling without an alias, propose the catalog brand that shares the most models with it.

    ``names`` holds the resolved distinct names from ``Layers.names``.
    """
    unmapped_names = names.filter((col("marca_bruta") != "") & ~has_brand())
    model_counts = unmapped_names.groupBy("marca_bruta", "modelo_base").agg(
        F.sum("row_count").alias("row_count")
    )
    model_counts = materialize(model_counts, "unknown-brands")
    brand_counts = model_counts.groupBy("marca_bruta").agg(
        count_if(col("modelo_base") != "").alias("models"),
        F.sum("row_count").alias("row_count"),
    )
    candidates = (
        model_counts.join(specs.filter("marca IS NOT NULL"), "modelo_base")
        .groupBy("marca_bruta", col("marca").alias("suggested_marca"))
        .agg(count("*").alias("shared_models"))
        .withColumn("distance", levenshtein("marca_bruta", "suggested_marca"))
    )
    best_matches = first_per_group(
        candidates,
        ["marca_bruta"],
        [desc("shared_models"), "distance", "suggested_marca"],
    )
    return best_matches.join(brand_counts, "marca_bruta").select(
        "marca_bruta",
        "suggested_marca",
        "models",
        "shared_models",
        "distance",
        "row_count",
    )
