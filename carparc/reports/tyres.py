"""Tyre demand per state. ``sizes`` is the result of ``aggregate_sizes_by_model_year``."""

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode_outer,
    greatest,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carparc.models.marts import sum_vehicles_by
from carparc.operators.lookups import broadcast_if_small
from carparc.schemas import MODEL_YEAR, MONTH

_PICK_SCHEMA = "mes_referencia string, uf string, pick int, pneu string, added bigint, served bigint, total bigint"


def sum_vehicles_by_tyre_set(cars: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sum vehicles by month, state and set of compatible ``tyres``. The set is empty if the fitment is unknown."""
    with_tyres = cars.join(
        broadcast_if_small(sizes.select(*MODEL_YEAR, "tyres")), list(MODEL_YEAR), "left"
    )
    return sum_vehicles_by(
        with_tyres, MONTH, "uf", coalesce("tyres", array()).alias("tyres")
    )


def estimate_tyre_demand(cars: DataFrame, sizes: DataFrame) -> DataFrame:
    """Count the vehicles each tyre size fits, both in full and split evenly across each vehicle's sizes."""
    num_sizes = greatest(array_size("tyres"), lit(1))
    return (
        sum_vehicles_by_tyre_set(cars, sizes)
        .withColumn("pneu", explode_outer("tyres"))
        .groupBy(MONTH, "uf", "pneu")
        .agg(
            F.sum("vehicles").alias("fitting_vehicles"),
            F.sum(col("vehicles") / num_sizes).alias("split_vehicles"),
        )
    )


def select_greedy_assortment(
    cars: DataFrame, sizes: DataFrame, max_picks: int = 10
) -> DataFrame:
    """Select tyre sizes per month and state by repeatedly picking the one that fits the most uncovered vehicles.

    The fleet is pre-aggregated by size set, so each group's row count is bounded by the distinct sets in
    the fitment table regardless of fleet size, and all of its picks can be made in a single UDF call.
    """

    def greedy_max_coverage(group: pa.Table) -> pa.Table:
        uncovered = group["vehicles"].to_numpy().copy()
        total = int(uncovered.sum())
        covered = 0
        picks = []
        row_indices = pc.list_parent_indices(group["tyres"]).to_numpy()
        size_names, size_indices = np.unique(
            pc.list_flatten(group["tyres"]).to_numpy(), return_inverse=True
        )
        while len(picks) < max_picks and uncovered[row_indices].any():
            gains = np.zeros(len(size_names), dtype=np.int64)
            np.add.at(gains, size_indices, uncovered[row_indices])
            best = gains.argmax()
            uncovered[row_indices[size_indices == best]] = 0
            covered += int(gains[best])
            picks.append(
                {
                    "pick": len(picks) + 1,
                    "pneu": size_names[best],
                    "added": gains[best],
                    "served": covered,
                }
            )
        group_fields = {MONTH: group[MONTH][0], "uf": group["uf"][0], "total": total}
        return pa.Table.from_pylist(
            [group_fields | pick for pick in picks], schema=arrow_schema
        )

    arrow_schema = to_arrow_schema(StructType.fromDDL(_PICK_SCHEMA))
    picked = (
        sum_vehicles_by_tyre_set(cars, sizes)
        .groupBy(MONTH, "uf")
        .applyInArrow(greedy_max_coverage, _PICK_SCHEMA)
    )
    coverage_exprs = [
        "added AS added_vehicles",
        "served AS served_vehicles",
        "served / total AS served_share",
    ]
    return picked.selectExpr(MONTH, "uf", "pick", "pneu", *coverage_exprs)
