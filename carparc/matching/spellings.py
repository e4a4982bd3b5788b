"""Fuzzy matching of model names: merged spellings, typo detection and canonical names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from carparc.functions.text import normalize, words
from carparc.models.marts import sum_vehicles_by
from carparc.models.names import match_count
from carparc.operators.graphs import connected_components
from carparc.operators.ordering import first_per_group
from carparc.operators.scratch import materialize
from carparc.operators.similarity import (
    edit_distance_join,
    jaccard,
    build_single_edit_edges,
    trigram_similarity_join,
)
from carparc.schemas import MODEL, MONTH


def summarize_merged_spellings(cars: DataFrame) -> DataFrame:
    """Count the spellings merged into each model key per month and find the one with the most vehicles."""
    vehicles_by_name = sum_vehicles_by(
        cars, MONTH, *MODEL, "marca_modelo", "marca_bruta", "modelo_norm"
    )
    return vehicles_by_name.groupBy(MONTH, *MODEL).agg(
        F.sum("vehicles").alias("vehicles"),
        count("*").alias("spellings"),
        # collect_set avoids a second distinct aggregation. The set is small because the alias list bounds it.
        array_size(collect_set("marca_bruta")).cast("bigint").alias("brand_spellings"),
        count_distinct("modelo_norm").alias("model_variants"),
        F.min(struct(-col("vehicles"), "marca_modelo"))
        .getField("marca_modelo")
        .alias("top_spelling"),
        (F.max("vehicles") / F.sum("vehicles")).alias("top_share"),
    )


def count_rows_by_model(names: DataFrame) -> DataFrame:
    """Count staged rows per brand and non-empty model key, for names that match a brand alias."""
    return (
        names.withColumn("marca", explode("alias_targets"))
        .filter("marca IS NOT NULL AND modelo_base <> ''")
        .groupBy(*MODEL)
        .agg(F.sum("row_count").alias("row_count"))
    )


def find_nearest_catalog_models(
    names: DataFrame, specs: DataFrame, max_distance: int = 2, min_length: int = 4
) -> DataFrame:
    """For each model key missing from the catalog, find the brand's nearest catalog key by edit distance."""
    eligible_models = count_rows_by_model(names).filter(
        length("modelo_base") >= min_length
    )
    unmatched_models = materialize(
        eligible_models.join(specs, list(MODEL), "left_anti"), "unknown-models"
    )
    catalog_models = materialize(
        specs.selectExpr("marca", "modelo_base AS suggested_base", "n_versoes"),
        "known-models",
    )
    candidates = edit_distance_join(
        unmatched_models,
        catalog_models,
        "modelo_base",
        "suggested_base",
        max_distance,
        keys=["marca"],
    )
    sort_key = struct("distance", -col("n_versoes"), "suggested_base")
    return (
        candidates.join(catalog_models, ["marca", "suggested_base"])
        .groupBy(*MODEL)
        .agg(F.min(sort_key).alias("best"), count("*").alias("candidates"))
        .join(unmatched_models, list(MODEL))
        .select(
            *MODEL, "best.suggested_base", "best.distance", "candidates", "row_count"
        )
    )


def cluster_spellings(names: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster each brand's model keys connected by single-character edits. The most frequent key is canonical."""
    models = materialize(
        count_rows_by_model(names).withColumn("id", monotonically_increasing_id()),
        "models",
    )
    edges = build_single_edit_edges(
        models.filter(length("modelo_base") >= min_length), "modelo_base", ["marca"]
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    members = models.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    clusters = members.groupBy("component").agg(
        F.min(struct(-col("row_count"), "modelo_base"))
        .getField("modelo_base")
        .alias("canonical_base"),
        count("*").alias("cluster_size"),
    )
    return members.join(clusters, "component").select(
        *MODEL, "row_count", "canonical_base", "cluster_size"
    )


def find_similar_matched_names(
    names: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Pair normalised names that have no catalog match with matched names, by trigram similarity."""
    normalized = names.groupBy(normalize(col("marca_modelo")).alias("name"))
    normalized = materialize(
        normalized.agg(bool_or(match_count() > 0).alias("known")), "names"
    )
    unmatched_names = normalized.filter("NOT known").selectExpr("name AS unknown_name")
    matched_names = normalized.filter("known").selectExpr("name AS known_name")
    return trigram_similarity_join(
        unmatched_names, matched_names, "unknown_name", "known_name", min_similarity
    )


def find_closest_versions(cars: DataFrame, staged_catalog: DataFrame) -> DataFrame:
    """Match each registered trim to its model's closest catalog version by Jaccard similarity of their tokens."""
    trims = cars.groupBy(*MODEL, "modelo_norm").agg(count("*").alias("row_count"))
    spec_columns = ["motor", "potencia_cv", "combustivel"]
    version_order = ["modelo_codigo", "modelo_nome"]
    tokenized = staged_catalog.withColumn(
        "words", sort_array(array_distinct(words(normalize(col("modelo_nome")))))
    )
    # Deduplicate before comparing: versions with the same tokens tie, and the tie-break picks the first.
    versions = first_per_group(tokenized, [*MODEL, "words"], version_order)
    similarity = jaccard(array_distinct(words(col("modelo_norm"))), col("words"))
    scored_pairs = trims.join(versions, list(MODEL)).select(
        "marca",
        "modelo_norm",
        "row_count",
        *version_order,
        similarity.alias("similarity"),
        *spec_columns
    )
    return first_per_group(
        scored_pairs, ["marca", "modelo_norm"], [desc("similarity"), *version_order]
    )
