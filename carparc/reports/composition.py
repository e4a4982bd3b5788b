"""Fleet composition reports: age, fuel, power and imports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    split,
    when,
)

from carparc.functions.aggregates import (
    LIST_SEPARATOR,
    is_below_percent,
    sum_where,
    weighted_mean,
)
from carparc.functions.months import label_year
from carparc.functions.versions import extract_engine_size, fuel, extract_power_cv
from carparc.matching.spellings import find_closest_versions
from carparc.models.marts import sum_vehicles_by
from carparc.operators.lookups import with_columns_once
from carparc.operators.scratch import materialize
from carparc.schemas import MODEL, MODEL_YEAR, MONTH, PLACE, PLACE_FINEST_FIRST


def compute_fleet_age_stats(cars: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of car age per place and calendar month.

    The percentiles are exact. They come from a histogram with one row per place and build year.
    """
    group_keys = [MONTH, *PLACE]
    build_year_counts = with_columns_once(
        sum_vehicles_by(cars, *group_keys, "ano"), year=label_year(col(MONTH))
    )
    age_window = Window.partitionBy(*PLACE_FINEST_FIRST, MONTH).orderBy(desc("ano"))
    total_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = build_year_counts.filter("year IS NOT NULL").withColumns(
        {
            "age": greatest(col("year") - col("ano"), lit(0)),
            "so_far": F.sum("vehicles").over(age_window),
            "total": F.sum("vehicles").over(total_window),
        }
    )
    age = col("age")
    percentiles = {
        name: F.min(when(~is_below_percent(col("so_far"), col("total"), percent), age))
        for name, percent in (("median_age", 50), ("p90_age", 90))
    }
    return histogram.groupBy(*group_keys).agg(
        F.sum("vehicles").alias("vehicles"),
        weighted_mean(age, col("vehicles")).alias("mean_age"),
        *[value.alias(name) for name, value in percentiles.items()],
    )


def estimate_fuel_mix(cars: DataFrame, specs: DataFrame) -> DataFrame:
    """Estimate cars per state and fuel as min/max bounds and an even split, since a model can have several fuels."""
    model_fuels = specs.select(
        *MODEL, split("combustiveis", LIST_SEPARATOR).alias("fuels")
    )
    vehicles = col("vehicles")
    fuel_count = array_size("fuels")
    return (
        sum_vehicles_by(cars, MONTH, "uf", *MODEL)
        .join(model_fuels, list(MODEL), "left")
        .withColumn("fuels", coalesce("fuels", lit(["unknown"])))
        .withColumn("fuel", explode("fuels"))
        .groupBy(MONTH, "uf", "fuel")
        .agg(
            sum_where(fuel_count == 1, vehicles).alias("min_vehicles"),
            F.sum(vehicles).alias("max_vehicles"),
            F.sum(vehicles / fuel_count).alias("split_vehicles"),
        )
    )


def summarize_powertrains(cars: DataFrame, staged_catalog: DataFrame) -> DataFrame:
    """Aggregate cars by month, state, fuel and engine size.

    Specs parsed from the registered name take precedence. Missing ones fall back to the closest catalog version,
    and ``mean_similarity`` measures the match quality. ``cars`` needs the name columns of ``Layers.cars``.
    """
    trims = materialize(
        sum_vehicles_by(cars, MONTH, "uf", *MODEL, "modelo_norm", "marca_modelo"),
        "trims",
    )
    vehicles = col("vehicles")
    name = col("marca_modelo")
    parsed_specs = {
        "motor": extract_engine_size(name),
        "combustivel": fuel(name),
        "potencia_cv": extract_power_cv(name),
    }
    return (
        trims.join(
            find_closest_versions(trims, staged_catalog), ["marca", "modelo_norm"]
        )
        .withColumns(
            {spec: coalesce(value, spec) for spec, value in parsed_specs.items()}
        )
        .groupBy(MONTH, "uf", "combustivel", "motor")
        .agg(
            F.sum(vehicles).alias("vehicles"),
            weighted_mean(col("potencia_cv"), vehicles).alias("mean_power_cv"),
            weighted_mean(col("similarity"), vehicles).alias("mean_similarity"),
        )
    )


def summarize_build_years(cars: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute vehicle count, model count, import share and mean power per month and build year.

    ``cars`` needs the ``imported`` column of ``Layers.cars``, which the mart does not keep.
    """
    quantity = col("qtd_veiculos")
    vehicles = col("vehicles")
    power = col("potencia_cv_mediana")
    model_counts = cars.groupBy(MONTH, *MODEL_YEAR).agg(
        F.sum(quantity).alias("vehicles"),
        sum_where(col("imported"), quantity).alias("imports"),
    )
    return (
        model_counts.join(specs, list(MODEL), "left")
        .groupBy(MONTH, "ano")
        .agg(
            F.sum(vehicles).alias("vehicles"),
            count("*").alias("models"),
            (F.sum("imports") / F.sum(vehicles)).alias("imported_share"),
            sum_where(power.isNotNull(), vehicles).alias("vehicles_with_power"),
            weighted_mean(power, vehicles).alias("mean_power_cv"),
        )
    )
