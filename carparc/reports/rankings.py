"""Model and brand rankings.

Here and in the other reports, ``cars`` is the municipality mart or the rows it is aggregated from.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, row_number

from carparc.models.marts import sum_vehicles_by
from carparc.operators.ordering import with_running_totals, top_n_per_group
from carparc.schemas import MODEL, MODEL_YEAR, MONTH, PLACE, PLACE_FINEST_FIRST


def top_models(consolidated: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's most common combinations of brand, model and build year, with fuel and power."""
    top_models = top_n_per_group(
        consolidated, [MONTH], [desc("qtd_veiculos"), *MODEL_YEAR], top_n
    )
    return top_models.select(
        MONTH,
        "position",
        *MODEL_YEAR,
        "qtd_veiculos",
        "combustiveis",
        "potencia_cv_mediana"
    )


def get_top_models_per_place(cars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most common models per place and month, with their share of the place's cars.

    Rows are aggregated by model first, so even the largest city's window partition is bounded by the catalog size.
    """
    rank_window = Window.partitionBy(*PLACE_FINEST_FIRST, MONTH).orderBy(
        desc("vehicles"), *MODEL
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(rank_window).alias("position")
    share = (col("vehicles") / F.sum("vehicles").over(total_window)).alias("share")
    ranked = sum_vehicles_by(cars, MONTH, *PLACE, *MODEL).select(
        MONTH, *PLACE, position, *MODEL, "vehicles", share
    )
    return ranked.filter(col("position") <= top_n)


def compute_brand_shares(cars: DataFrame) -> DataFrame:
    """Compute each brand's share and rank per state and month, and the state's sum of squared shares (HHI)."""
    state_window = Window.partitionBy(MONTH, "uf")
    share = col("share")
    return (
        sum_vehicles_by(cars, MONTH, "uf", "marca")
        .withColumn("share", col("vehicles") / F.sum("vehicles").over(state_window))
        .withColumn("brand_rank", rank().over(state_window.orderBy(desc("vehicles"))))
        .withColumn("concentration", F.sum(share * share).over(state_window))
    )


def compute_model_pareto(consolidated: DataFrame) -> DataFrame:
    """Rank each month's combinations of model and build year by descending vehicle count, with cumulative share."""
    counts = consolidated.select(MONTH, *MODEL_YEAR, "qtd_veiculos")
    vehicles = col("qtd_veiculos")
    sort_keys = [vehicles.desc(), *MODEL_YEAR]
    ranked = with_running_totals(
        counts, [MONTH], sort_keys, position=lit(1), cumulative_vehicles=vehicles
    )
    share = col("cumulative_vehicles") / col("cumulative_vehicles_total")
    return ranked.select(
        *counts.columns,
        "position",
        "cumulative_vehicles",
        share.alias("cumulative_share")
    )
