"""Report entry points. Each reads a directory of input tables or the monthly job's output."""

from pyspark.sql import DataFrame, SparkSession

from carparc.models.layers import (
    Layers,
    read_cars,
    read_consolidated,
    read_municipality_mart,
)
from carparc.models.wheels import aggregate_sizes_by_model_year
from carparc.reports import composition, geography, rankings, sketches, trends, tyres
from carparc.sources.tables import read_table
from carparc.sources.warehouse import Warehouse


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 combinations of brand, model and build year by vehicle count.

    Includes fuel and power. Useful as a first look at a new month.
    """
    return rankings.top_models(read_consolidated(spark, data_dir))


def top_models_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common models in each municipality.

    Ranked per month across all build years, with each model's share of the place's cars, to guide stocking decisions.
    """
    return rankings.get_top_models_per_place(read_cars(spark, data_dir))


def brand_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share and rank per state, and the state's brand concentration.

    One row per month, state and brand. ``concentration`` is the sum of the squared shares; 1 means a single brand.
    """
    return rankings.compute_brand_shares(read_cars(spark, data_dir))


def model_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all combinations of model and build year by vehicle count, with their cumulative share.

    Has the same grain as the consolidated mart. Shows how many combinations a parts range must cover.
    """
    return rankings.compute_model_pareto(read_consolidated(spark, data_dir))


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles and models at municipality, state and national level, by brand and in total.

    ``level`` identifies the aggregation level, and a null brand means all brands. Model counts are not
    additive across places, so they are computed for each level.
    """
    return geography.rollup_by_place(read_cars(spark, data_dir))


def regional_model_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's share in each state with its national share.

    One row per month, state and model. An ``affinity`` of 2 means twice the model's national share.
    """
    return geography.compute_model_affinity(read_cars(spark, data_dir))


def calibrate_to_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale state-by-brand counts to the official state totals, preserving national brand shares.

    One row per month, state and brand. Use it when totals must reconcile with official ones despite unmatched names.
    """
    return geography.calibrate(
        read_cars(spark, data_dir), read_table(spark, data_dir, "official_totals")
    )


def fleet_age_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 90th percentile of car age in each municipality.

    One row per calendar month and place. Statistics are weighted by vehicle count, and the percentiles are exact.
    """
    return composition.compute_fleet_age_stats(read_cars(spark, data_dir))


def fuel_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lower and upper bounds on the number of cars per state and fuel.

    One row per month, state and fuel. The registry does not record which of a model's fuels a car uses, hence
    the bounds and an even split across the fuels.
    """
    layers = Layers.read(spark, data_dir)
    return composition.estimate_fuel_mix(layers.cars, layers.specs)


def powertrain_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's cars by fuel and engine size, parsed from the name or else from the closest catalog version.

    One row per month, state, fuel and engine. Gives a point estimate, whereas ``fuel_mix_by_state`` gives bounds.
    """
    layers = Layers.read(spark, data_dir)
    return composition.summarize_powertrains(layers.cars, layers.staged_catalog)


def build_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean power, model count and import share by build year.

    One row per month and build year, to show how the fleet differs by age.
    """
    layers = Layers.read(spark, data_dir)
    return composition.summarize_build_years(layers.cars, layers.specs)


def fleet_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month label with its date and the growth of the car fleet.

    Labels do not sort chronologically. Trial load labels do not identify a month, so their date is null.
    """
    return trends.compute_monthly_growth(
        Layers.read(spark, data_dir).months, read_cars(spark, data_dir)
    )


def monthly_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in vehicle count per state and model.

    One row per month, state and model. Each month is a full snapshot, so changes are derived by comparing months.
    """
    return trends.compute_model_changes(read_cars(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly net loss of vehicles by brand and age.

    Pools all pairs of consecutive months to measure the rate at which a brand's cars leave the fleet.
    """
    return trends.compute_attrition(read_cars(spark, data_dir))


def forecast_model_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet trend and next month's forecast for each state and model.

    One row per state and model, from a linear fit over all its months. Use it for planning or to validate a delivery.
    """
    return trends.forecast_linear_trend(read_cars(spark, data_dir))


def tyre_demand_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many cars in each state use each tyre size.

    One row per month, state and size. Cars with several sizes are counted both in full and split evenly across sizes.
    """
    sizes = aggregate_sizes_by_model_year(read_table(spark, data_dir, "wheel_fitments"))
    return tyres.estimate_tyre_demand(read_cars(spark, data_dir), sizes)


def tyre_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten tyre sizes per state, each fitting the most cars not yet covered.

    One row per month, state and pick. The ten most common sizes would cover fewer, as they often fit the same cars.
    """
    sizes = aggregate_sizes_by_model_year(read_table(spark, data_dir, "wheel_fitments"))
    return tyres.select_greedy_assortment(read_cars(spark, data_dir), sizes)


def approx_name_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raw names and places in each delivery.

    Per month, at state and national level, with about 1% error. Profiles a delivery without shuffling names.
    """
    return sketches.estimate_name_cardinality(
        read_table(spark, data_dir, "fleet_landed")
    )


def approx_model_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of places per model and month, and use the sketches to estimate distinct places per model.

    One row per model and month, plus one with a null month for all months. Any range of months can be estimated
    later without reading the mart again.
    """
    reach_sketches = sketches.build_reach_sketches(
        read_municipality_mart(spark, data_dir)
    )
    return sketches.estimate_model_reach(
        Warehouse(spark, output_dir).store(
            "model_reach_sketches", reach_sketches, by_month=True
        )
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the reported quantities per state and month, for setting plausibility thresholds.

    Each percentile is the lowest reported value with at least that share of rows at or below it (nearest rank).
    """
    return sketches.compute_quantity_quantiles(
        read_table(spark, data_dir, "fleet_landed")
    )


def approx_heavy_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent combinations of raw brand and model in each month's landed data.

    Finds those with at least 0.5% of the rows in bounded memory, before alias resolution or catalog matching.
    """
    return sketches.find_heavy_hitter_models(
        read_table(spark, data_dir, "fleet_landed")
    )
