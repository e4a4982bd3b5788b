"""Compact repeated snapshots into validity periods (SCD Type 2 history)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carparc.functions.months import month_start
from carparc.models.calendar import with_month_number
from carparc.operators.ordering import (
    find_consecutive_runs,
    merge_runs,
    with_running_totals,
)
from carparc.operators.partitioning import salted_join
from carparc.schemas import MODEL_YEAR, PLACE, PLACE_FINEST_FIRST
from carparc.sources.responses import calls_and_lists, response_entries

# Number of a brand's responses that one task processes when detecting consecutive runs.
RESPONSES_PER_BUCKET = 4096


def build_fleet_count_history(municipality_mart: DataFrame) -> DataFrame:
    """Return one row per run of consecutive months with an unchanged count for a model, year and location."""
    run_keys = [*PLACE_FINEST_FIRST, *MODEL_YEAR, "qtd_veiculos"]
    first_month = col("first_step")
    last_month = col("last_step")
    return find_consecutive_runs(
        with_month_number(municipality_mart), run_keys, "month"
    ).select(
        *MODEL_YEAR,
        *PLACE,
        month_start(first_month).alias("first_month"),
        month_start(last_month).alias("last_month"),
        (last_month - first_month + 1).alias("months"),
        "qtd_veiculos",
    )


def build_catalog_version_history(
    responses: DataFrame, bucket_size: int = RESPONSES_PER_BUCKET
) -> DataFrame:
    """Return one row per run of a brand's consecutive valid responses that list a version under the same name.

    Consecutive calls with identical payloads are merged first, so versions are only processed when
    the payload changes.
    """
    calls, version_lists = calls_and_lists(responses)
    calls = with_running_totals(
        calls, ["marca_codigo"], ["fetched_at", "response_id"], call_no=lit(1)
    )
    payload_runs = find_consecutive_runs(
        calls, ["marca_codigo", "digest"], "call_no", bucket_size
    )
    versions_by_digest = (
        response_entries(version_lists)
        .filter("modelo_codigo IS NOT NULL")
        .groupBy("digest", "modelo_codigo")
        .agg(F.max("modelo_nome").alias("modelo_nome"))
    )
    run_keys = ["marca_codigo", "modelo_codigo", "modelo_nome"]
    version_runs = merge_runs(
        salted_join(payload_runs, versions_by_digest, ["digest"]), run_keys, bucket_size
    )
    run_starts = calls.selectExpr(
        "marca_codigo",
        "call_no AS first_step",
        "response_id AS first_response_id",
        "fetched_at AS valid_from",
    )
    run_ends = calls.selectExpr(
        "marca_codigo", "call_no - 1 AS last_step", "fetched_at AS valid_to"
    )
    return (
        version_runs.join(run_starts, ["marca_codigo", "first_step"])
        .join(run_ends, ["marca_codigo", "last_step"], "left")
        .select(
            "marca_codigo",
            "modelo_codigo",
            "first_response_id",
            "modelo_nome",
            "valid_from",
            "valid_to",
            (col("last_step") - col("first_step") + 1).alias("responses"),
        )
    )
