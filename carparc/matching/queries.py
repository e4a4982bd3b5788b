"""Query entry points for matching audits and suggestions. Each reads a directory of input tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from carparc.learning.vehicle_type import other_vehicles, load_or_train_type_model
from carparc.matching import aliases, gaps, remedies, rule_changes, spellings, trims
from carparc.models.layers import Layers
from carparc.models.names import join_brand_aliases, count_rows_by_name
from carparc.operators.scratch import materialize
from carparc.rules import Rules
from carparc.sources.aliases import write_alias_csv
from carparc.sources.catalog import get_latest_versions
from carparc.sources.tables import read_table
from carparc.sources.warehouse import Warehouse


def unmatched_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 100 brand and model spellings with no catalog match.

    Rows are ranked by vehicle count to prioritize the aliases worth adding. Includes motorcycles and trucks.
    """
    return gaps.find_top_unmatched(Layers.read(spark, data_dir).matched_fleet)


def coverage_gap_remedies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the unmatched cars that each remedy would recover, and the other vehicles it would wrongly match.

    One row per month and remedy. Each name is attributed to the safest remedy that works, to help prioritize fixes.
    The vehicle type model separates cars from motorcycles and trucks, and is trained if no stored model exists.
    """
    layers = Layers.read(spark, data_dir)
    model = load_or_train_type_model(
        Warehouse(spark, output_dir),
        layers.fleet,
        read_table(spark, data_dir, "name_labels"),
    )
    return remedies.count_recoverable_vehicles(
        layers, other_vehicles(model, count_rows_by_name(layers.fleet))
    )


def catalog_models_without_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog models that match no registered vehicle, with the reason.

    One row per unmatched model. If all of a brand's models appear, the brand is usually missing an alias.
    """
    return gaps.find_models_without_fleet(Layers.read(spark, data_dir))


def catalog_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that the latest catalog extract would add, remove or update, with vehicle counts.

    One row per month and affected model. The catalog defines what counts as a car, so a refresh changes the totals.
    """
    layers = Layers.read(spark, data_dir)
    refreshed = replace(
        layers,
        catalog=get_latest_versions(read_table(spark, data_dir, "catalog_documents")),
    )
    return gaps.compute_refresh_impact(
        layers.staged_fleet, layers.specs, refreshed.specs
    )


def model_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered spellings merged into each model key and identify the most common one.

    One row per month and model. The key is a heuristic, and this shows how heavily the results depend on it.
    """
    return spellings.summarize_merged_spellings(Layers.read(spark, data_dir).cars)


def suggest_model_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest catalog model for each misspelled model key of a known brand.

    One row per key with a catalog model within edit distance 2. Rows with multiple ``candidates`` need review.
    """
    layers = Layers.read(spark, data_dir)
    return spellings.find_nearest_catalog_models(layers.names, layers.specs)


def cluster_model_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each brand's model keys by chains of single-character edits, and report the most common spelling.

    One row per brand and key. No catalog is required, so this also standardizes models missing from the catalog.
    """
    names = count_rows_by_name(read_table(spark, data_dir, "fleet_landed"))
    return spellings.cluster_spellings(
        join_brand_aliases(names, read_table(spark, data_dir, "brand_aliases"))
    )


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched names with near-duplicate names that match the catalog.

    Full names are compared, so misspelled brands are handled too. About 1% of pairs may be
    missed, but the similarity of every returned pair is computed exactly.
    """
    return spellings.find_similar_matched_names(Layers.read(spark, data_dir).names)


def match_catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each registered trim to its closest catalog version and return that version's specs.

    One row per brand and registered model text. Resolves a single engine and fuel when the model's specs list several.
    """
    layers = Layers.read(spark, data_dir)
    return spellings.find_closest_versions(layers.cars, layers.staged_catalog)


def discover_model_trims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model key into its underlying models, generations and trims.

    One row per month, key, variant, generation and trim. The rows for a key sum to its total in the marts.
    """
    layers = Layers.read(spark, data_dir)
    return trims.summarize_model_breakdown(
        trims.enrich_cars(layers.cars, layers.staged_catalog)
    )


def trim_discovery_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of ``discover_model_trims`` against labels from manually checked cars.

    One row each for variant, generation and trim, showing which are reliable without manual checks.
    """
    layers = Layers.read(spark, data_dir)
    enriched_cars = trims.enrich_cars(layers.cars, layers.staged_catalog)
    return trims.compute_check_agreement(
        trims.join_vehicle_checks(
            enriched_cars, read_table(spark, data_dir, "trim_labels"), layers
        )
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its final brand, or flag it as part of a cycle.

    One row per spelling. Staging resolves only one hop, so rows on longer chains get the wrong brand.
    """
    fleet = read_table(spark, data_dir, "fleet_landed")
    return aliases.summarize_alias_chains(
        read_table(spark, data_dir, "brand_aliases"), fleet
    )


def brand_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the current aliases, flagging those that double-count vehicles or map to no catalog brand.

    One row per distinct alias. Run this after every alias list change and every catalog refresh.
    """
    layers = Layers.read(spark, data_dir)
    return aliases.audit_aliases(layers.aliases, layers.catalog)


def suggest_brand_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose aliases for unknown brand spellings and write them as CSV in the alias list format.

    One row per spelling. Proposals are based on the models registered under it, so abbreviations are detected too.
    Each run publishes a new versioned directory under ``alias_proposals``.
    """
    layers = Layers.read(spark, data_dir)
    proposals = materialize(
        aliases.propose_aliases(layers.names, layers.specs), "proposals"
    )
    alias_rows = proposals.withColumnRenamed("suggested_marca", "marca_padrao")
    proposals_dir = Warehouse(spark, output_dir).root / "alias_proposals"
    proposals_dir.publish_version(lambda path: write_alias_csv(alias_rows, path))
    return proposals


def consolidated_clean_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national counts before and after cleaning the aliases that duplicate rows or drop brands.

    One row per month, model and build year, showing how cleaning the alias list would affect published figures.
    """
    return rule_changes.compare_matching_rules(
        Layers.read(spark, data_dir), Rules(clean_aliases=True), "clean"
    )


def imported_multiword_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imported vehicle names with multi-word brands, which the standard rule truncates to one word.

    One row per name, split after the full brand, with a flag for whether it then matches the catalog.
    """
    return rule_changes.multiword_imports(Layers.read(spark, data_dir))


def model_key_repair_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that the compound-name repairs wrongly merge with another model, with a corrected key.

    One row per source and model text whose key would change under the revised rules.
    """
    fleet = read_table(spark, data_dir, "fleet_landed")
    return rule_changes.find_wrongly_merged_keys(
        fleet, read_table(spark, data_dir, "catalog_versions")
    )


def fuel_rule_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return models whose fuel types change when accented fuel terms, "EV" and "alcool" are also recognized.

    One row per month and model, with both fuel lists and the number of affected vehicles.
    """
    return rule_changes.compare_fuel_rules(Layers.read(spark, data_dir))
