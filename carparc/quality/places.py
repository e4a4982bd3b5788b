"""Reconcile the mart's places with the official list, allowing for spelling differences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from carparc.functions.aggregates import percent
from carparc.functions.text import normalize
from carparc.models.marts import sum_vehicles_by
from carparc.operators.lookups import with_columns_once
from carparc.quality.coverage import light_vehicle_totals
from carparc.schemas import MONTH, PLACE

_PLACE_KEY = ("uf_key", "municipio_key")


def _with_place_key(places: DataFrame) -> DataFrame:
    return with_columns_once(
        places,
        **{key: normalize(col(column)) for key, column in zip(_PLACE_KEY, PLACE)},
    )


def find_unknown_places(cars: DataFrame, official_totals: DataFrame) -> DataFrame:
    """Return places in ``cars`` that are not in the official list, with the official spelling if unambiguous."""
    official_places = official_totals.select(*PLACE).dropna().distinct()
    is_unique_match = count("*") == 1
    candidates = (
        _with_place_key(official_places)
        .groupBy(*_PLACE_KEY)
        .agg(
            count("*").alias("candidates"),
            *[
                when(is_unique_match, F.min(column)).alias(f"official_{column}")
                for column in PLACE
            ],
        )
    )
    return (
        _with_place_key(
            sum_vehicles_by(cars, MONTH, *PLACE).join(
                official_places, list(PLACE), "left_anti"
            )
        )
        .join(candidates, list(_PLACE_KEY), "left")
        .fillna({"candidates": 0})
        .select(
            MONTH, *PLACE, "vehicles", "candidates", "official_uf", "official_municipio"
        )
    )


def compute_municipality_coverage(
    cars: DataFrame, official_totals: DataFrame
) -> DataFrame:
    """Compare each municipality's official monthly light vehicle total with its cars across all ``spellings``.

    State-level coverage hides individual municipalities that are missing, duplicated or poorly matched.
    """
    light_vehicles = light_vehicle_totals(official_totals).dropna(subset=PLACE)
    join_keys = [MONTH, *_PLACE_KEY]
    official_counts = (
        _with_place_key(
            light_vehicles.groupBy(MONTH, *PLACE).agg(
                F.sum("quantidade").alias("vehicles")
            )
        )
        .groupBy(*join_keys)
        .agg(
            F.min(struct(*PLACE)).alias("place"),
            F.sum("vehicles").alias("official_vehicles"),
        )
    )
    classified_counts = (
        _with_place_key(sum_vehicles_by(cars, MONTH, *PLACE))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("spellings"),
            F.sum("vehicles").alias("classified_vehicles"),
        )
    )
    return (
        official_counts.join(classified_counts, join_keys, "left")
        .select(
            MONTH, "place.*", "spellings", "classified_vehicles", "official_vehicles"
        )
        .fillna(0)
        .withColumn(
            "coverage_pct",
            percent(col("classified_vehicles"), col("official_vehicles")),
        )
    )
