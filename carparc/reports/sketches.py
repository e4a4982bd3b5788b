"""Approximate aggregations using bounded-size sketches, which need a single pass and minimal shuffling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    substring_index,
    when,
    xxhash64,
)

from carparc.functions.numbers import parse_quantity
from carparc.models.names import split_names, with_model_key
from carparc.operators.lookups import with_columns_once
from carparc.operators.ordering import with_running_totals
from carparc.operators.scratch import materialize
from carparc.rules import STANDARD, Rules
from carparc.schemas import MODEL, MONTH, PLACE

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, and a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def _build_hll_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of the value combinations in ``columns``, skipping rows where any is null."""
    all_not_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def estimate_name_cardinality(fleet: DataFrame) -> DataFrame:
    """Estimate the number of distinct raw names and places per month, at state and national level."""
    state_sketches = fleet.groupBy(MONTH, "uf").agg(
        count("*").alias("row_count"),
        _build_hll_sketch("marca_modelo").alias("names"),
        _build_hll_sketch(*PLACE).alias("places"),
    )
    estimates = state_sketches.groupingSets([[MONTH, "uf"], [MONTH]], MONTH, "uf").agg(
        when(grouping("uf") == 0, "state").otherwise("national").alias("level"),
        F.sum("row_count").alias("row_count"),
        _estimate_distinct_count("names").alias("names"),
        _estimate_distinct_count("places").alias("places"),
    )
    return estimates.select(MONTH, "level", "uf", "row_count", "names", "places")


def build_reach_sketches(municipality_mart: DataFrame) -> DataFrame:
    """Build a sketch of distinct places per model and month. Sketches can be merged across any months."""
    return municipality_mart.groupBy(*MODEL, MONTH).agg(
        count("*").alias("mart_rows"), _build_hll_sketch(*PLACE).alias("place_sketch")
    )


def estimate_model_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct places per model and month from ``build_reach_sketches`` output; a null month means all."""
    return sketches.groupingSets([[*MODEL, MONTH], list(MODEL)], *MODEL, MONTH).agg(
        F.sum("mart_rows").alias("mart_rows"),
        _estimate_distinct_count("place_sketch").alias("places"),
    )


def compute_quantity_quantiles(fleet: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile of the positive reported quantities per state and month.

    Quantities have low cardinality, so their histogram is as small as a sketch and gives exact results.
    """
    quantities = with_columns_once(
        fleet, quantity=parse_quantity(col("qtd_veiculos"))
    ).filter("quantity > 0")
    histogram = materialize(
        quantities.groupBy(MONTH, "uf", "quantity").count(), "quantities"
    )
    cumulative = with_running_totals(
        histogram, [MONTH, "uf"], ["quantity"], reached=col("count")
    )
    return cumulative.groupBy(MONTH, "uf").agg(
        F.sum("count").alias("row_count"),
        F.max("quantity").alias("max_quantity"),
        *[
            expr(
                f"min(quantity) FILTER (WHERE 100 * reached >= {p} * reached_total) AS p{p}"
            )
            for p in (50, 90, 99)
        ],
    )


def find_heavy_hitter_models(
    fleet: DataFrame,
    min_share: float = 0.005,
    tolerance: float = 0.001,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Find the combinations of raw brand and model that make up at least ``min_share`` of a month's raw rows.

    A frequent-items sketch estimates each share to within half the tolerance, so there are no false
    negatives, and no reported item is more than ``tolerance`` below ``min_share``.
    """
    keyed_fleet = with_model_key(split_names(fleet, rules), rules)
    share_threshold = min_share - tolerance / 2
    # The sketch's error is at most 3.5 / capacity of the total row count.
    capacity = math.ceil(3.5 / (tolerance / 2))
    top_k = math.ceil(1 / (min_share - tolerance))
    frequent_items = expr(
        f"approx_top_k(concat(marca_bruta, '/', modelo_base), {top_k}, {max(capacity, top_k)})"
    )
    return (
        keyed_fleet.filter("marca_bruta <> '' AND modelo_base <> ''")
        .groupBy(MONTH)
        .agg(count("*").alias("total_rows"), frequent_items.alias("frequent"))
        .select(MONTH, "total_rows", inline("frequent"))
        .filter(col("count") >= share_threshold * col("total_rows"))
        .select(
            MONTH,
            substring_index("item", "/", 1).alias("marca_bruta"),
            substring_index("item", "/", -1).alias("modelo_base"),
            "total_rows",
            col("count").alias("estimated_rows"),
        )
    )
