"""Entry points that build each layer and history table from a directory of input tables.

Functions that write tables use ``output_dir``, which defaults to a scratch directory for the session.
"""

from pyspark.sql import DataFrame, SparkSession

from carparc.models import catalog, fleet, history, names, wheels
from carparc.models.layers import Layers, read_consolidated, read_municipality_mart
from carparc.sources.tables import read_table
from carparc.sources.warehouse import Warehouse


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered name with the accent-free, upper-case form used for matching.

    One row per distinct name, with its landed row count. Check this first when two spellings
    unexpectedly fail to match.
    """
    return names.normalize_distinct_names(read_table(spark, data_dir, "fleet_landed"))


def resolve_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each registered name into brand and model, handling import prefixes.

    One row per distinct name. The registry stores both in a single field, with I, IMP or IMPORT in the
    brand position for imported vehicles.
    """
    return names.split_names(
        read_table(spark, data_dir, "fleet_landed")
        .select("marca_modelo")
        .dropna()
        .distinct()
    )


def model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map registry and catalog model names to their join keys.

    One row per source and model name. The sources share no identifier, so this key is their only link.
    """
    landed_fleet = read_table(spark, data_dir, "fleet_landed")
    return names.build_model_key_mapping(
        landed_fleet, read_table(spark, data_dir, "catalog_versions")
    ).drop("row_count")


def stage_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed fleet with canonical brand, model key, validated year and integer quantity.

    One row per landed row and matching alias. No rows are dropped at this stage: unparseable values
    become null so that downstream checks can detect them.
    """
    return fleet.stage_fleet(
        read_table(spark, data_dir, "fleet_landed"),
        read_table(spark, data_dir, "brand_aliases"),
    )


def stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage catalog versions with engine size, power and fuel parsed from the version name.

    One row per landed version. The catalog has no fields for these, so they are null if the name omits them.
    """
    return catalog.stage_catalog(read_table(spark, data_dir, "catalog_versions"))


def model_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalog by model, for use as the car whitelist and the source of specs.

    One row per brand and model key, with its engines, fuels and median power.
    """
    return catalog.model_specs(stage_catalog(spark, data_dir))


def fleet_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged fleet to cars and light commercial vehicles.

    The dump has no vehicle type, so a row counts as a car when its brand and model are in the catalog.
    Rows must also have a valid year and a positive vehicle count.
    """
    return Layers.read(spark, data_dir).in_scope


def wheel_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the consolidated fleet with factory wheel and tyre sizes and write it separately from the marts.

    One row per consolidated mart row. Sizes are null where fitment data is missing.
    """
    sizes = wheels.aggregate_sizes_by_model_year(
        read_table(spark, data_dir, "wheel_fitments")
    )
    enriched_fleet = wheels.with_wheel_sizes(read_consolidated(spark, data_dir), sizes)
    return Warehouse(spark, output_dir).store(
        "fleet_with_wheels", enriched_fleet, by_month=True
    )


def wheel_nearest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the consolidated fleet with wheel and tyre sizes from the nearest listed year within three years.

    One row per consolidated mart row. ``listed_year`` is the year the sizes were taken from.
    """
    sizes = wheels.aggregate_sizes_by_model_year(
        read_table(spark, data_dir, "wheel_fitments")
    )
    return wheels.with_wheel_sizes(
        read_consolidated(spark, data_dir), wheels.fill_from_nearest_year(sizes)
    )


def fleet_count_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse monthly municipality counts into periods with a constant count and write the result.

    One row per model, build year, location and period. Most counts are unchanged for months, so this holds
    the same information as the snapshots in far fewer rows.
    """
    periods = history.build_fleet_count_history(read_municipality_mart(spark, data_dir))
    return Warehouse(spark, output_dir).store("fleet_count_history", periods)


def catalog_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the SCD Type 2 history of catalog versions from the archived responses.

    One row per version, name and contiguous period; ``valid_to`` is null for current records. Use it to
    explain why a model matched in one month but not the next.
    """
    periods = history.build_catalog_version_history(
        read_table(spark, data_dir, "brand_responses")
    )
    return Warehouse(spark, output_dir).store("catalog_version_history", periods)
