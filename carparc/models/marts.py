"""The two marts: cars per municipality, and the national fleet with its specs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carparc.schemas import MODEL, MODEL_YEAR, MONTH, PLACE, SPECS

MUNICIPALITY_MART = "municipality_mart"
CONSOLIDATED_MART = "consolidated_mart"

MUNICIPALITY_COLUMNS = (*MODEL_YEAR, *PLACE, "qtd_veiculos", MONTH)
CONSOLIDATED_COLUMNS = (*MODEL_YEAR, "qtd_veiculos", *SPECS, MONTH)


def sum_vehicles_by(
    cars: DataFrame, *keys: Column | str, name: str = "vehicles"
) -> DataFrame:
    """Sum ``qtd_veiculos`` by the given keys. With partial aggregation, a hot key shuffles only one row per task."""
    return cars.groupBy(*keys).agg(F.sum("qtd_veiculos").alias(name))


def municipality_mart(cars: DataFrame) -> DataFrame:
    """Aggregate vehicle counts by brand, model, build year, location and month."""
    return sum_vehicles_by(
        cars, *MODEL_YEAR, *PLACE, MONTH, name="qtd_veiculos"
    ).select(*MUNICIPALITY_COLUMNS)


def consolidated_mart(cars: DataFrame, specs: DataFrame) -> DataFrame:
    """Aggregate national vehicle counts by brand, model, build year and month, and left join the model specs.

    ``cars`` can be the municipality mart or its unaggregated input rows.
    """
    national_totals = sum_vehicles_by(cars, *MODEL_YEAR, MONTH, name="qtd_veiculos")
    return national_totals.join(specs, list(MODEL), "left").select(
        *CONSOLIDATED_COLUMNS
    )
