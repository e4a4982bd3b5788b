"""Reports on the geographic distribution of the fleet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, row_number, when

from carparc.models.marts import sum_vehicles_by
from carparc.operators.scratch import materialize
from carparc.quality.coverage import light_vehicle_totals
from carparc.schemas import MODEL, MONTH, PLACE


def rollup_by_place(cars: DataFrame) -> DataFrame:
    """Count vehicles and distinct models at municipality, state and national level; a null brand means all brands.

    No distinct aggregate is needed. Pre-aggregation leaves one row per model and municipality, and at
    state and national level the model stays in the grouping key until the final aggregation.
    """
    brand_keys = [MONTH, "marca"]
    model_keys = [MONTH, *MODEL]
    is_municipality = grouping("municipio") == 0
    level = (
        when(is_municipality, "municipality")
        .when(grouping("uf") == 0, "state")
        .otherwise("national")
    )
    model_count = when(is_municipality, count("*")).otherwise(1)
    level_counts = (
        sum_vehicles_by(cars, *model_keys, *PLACE)
        .groupingSets(
            [[*brand_keys, *PLACE], [*model_keys, "uf"], model_keys],
            *model_keys,
            *PLACE
        )
        .agg(
            level.alias("level"),
            F.sum("vehicles").alias("vehicles"),
            model_count.alias("models"),
        )
    )
    place_keys = [MONTH, "level", *PLACE]
    return level_counts.groupingSets(
        [[*place_keys, "marca"], place_keys], *place_keys, "marca"
    ).agg(F.sum("vehicles").alias("vehicles"), F.sum("models").alias("models"))


def compute_model_affinity(cars: DataFrame) -> DataFrame:
    """Compute the ratio of each model's state share to its national share; above 1 means over-represented."""
    counts = materialize(sum_vehicles_by(cars, MONTH, "uf", *MODEL), "state-models")
    state_total = F.sum("vehicles").over(Window.partitionBy(MONTH, "uf"))
    model_total = F.sum("vehicles").over(Window.partitionBy(MONTH, *MODEL))
    return (
        counts.join(counts.groupBy(MONTH).agg(F.sum("vehicles").alias("total")), MONTH)
        .withColumns(
            {
                "state_share": col("vehicles") / state_total,
                "national_share": model_total / col("total"),
            }
        )
        .withColumn("affinity", col("state_share") / col("national_share"))
        .drop("total")
    )


def calibrate(
    cars: DataFrame, official_totals: DataFrame, iterations: int = 20
) -> DataFrame:
    """Scale state-by-brand counts to the official state totals while preserving national brand shares.

    Uses iterative proportional fitting. A month has one cell per official state and catalog brand,
    regardless of fleet size, so the cells are repartitioned by month once and no step needs another shuffle.
    """
    targets = (
        light_vehicle_totals(official_totals)
        .groupBy(MONTH, "uf")
        .agg(F.sum("quantidade").alias("state_target"))
    )
    cells = sum_vehicles_by(cars, MONTH, "uf", "marca").join(
        targets.filter("state_target > 0"), [MONTH, "uf"]
    )

    month_window, state_window, brand_window = (
        Window.partitionBy(MONTH, *keys) for keys in ([], ["uf"], ["marca"])
    )
    state_target = col("state_target")
    fitted = col("calibrated_vehicles")
    first_row_target = when(
        row_number().over(state_window.orderBy("marca")) == 1, state_target
    )
    brand_share = F.sum("vehicles").over(brand_window) / F.sum("vehicles").over(
        month_window
    )
    cells = (
        cells.repartition(MONTH)
        .withColumn("counted_target", first_row_target)
        .withColumn(
            "brand_target", brand_share * F.sum("counted_target").over(month_window)
        )
        .withColumn("calibrated_vehicles", col("vehicles").cast("double"))
    )
    scaling_steps: list[Column] = [
        fitted * col("brand_target") / F.sum(fitted).over(brand_window),
        fitted * state_target / F.sum(fitted).over(state_window),
    ]
    for step in scaling_steps * iterations:
        cells = cells.withColumn("calibrated_vehicles", step)
    return cells.select(MONTH, "uf", "marca", "vehicles", "calibrated_vehicles")
