"""Tests that optimizations for large, skewed tables appear in the core query plans and do not change results."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from carparc.models import sql
from carparc.models.layers import Layers
from carparc.operators.lookups import BROADCAST_LIMIT_SETTING
from carparc.plans import queries as plans
from carparc.quality import queries as quality
from carparc.quality.sql import REPAIRED_MUNICIPALITY_MART
from carparc.reports import queries as reports
from carparc.reports.sql import BRAND_SHARES
from tests.comparison import assert_matches_sql, plan_of


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    return Layers.read(spark, small_dir)


def test_staging_and_scoping_scan_once_without_shuffle_or_python_udfs(layers):
    for plan in map(plan_of, (layers.staged_fleet, layers.in_scope)):
        assert plan.count("fleet_landed.parquet") == 1
        assert not re.search(
            "Exchange (hash|range|Single)|Python|Arrow|NestedLoop", plan
        )


def test_mart_is_partially_aggregated_before_its_only_shuffle(layers):
    _, pre_shuffle_plan = plan_of(layers.municipality_mart).split(
        "Exchange hashpartitioning"
    )
    assert "partial_sum" in pre_shuffle_plan


def test_consolidated_mart_prunes_municipality_column(layers):
    assert "municipio" not in plan_of(layers.consolidated_mart, "formatted")


def test_top_models_uses_partial_window_group_limit(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(reports.top_models(spark, small_dir))
    )


def test_skewed_name_and_municipality_stay_evenly_partitioned(spark, awkward_dir):
    fleet_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "'VZ' AS uf",
        "'PORTO' AS municipio",
        "if(id % 100 = 0, 'ARVO/LUMO ' || id, 'ARVO/LUMO') AS marca_modelo",
        "'2010' AS ano_fabricacao",
        "'1.0' AS qtd_veiculos",
        "'maio_2026' AS mes_referencia",
    )
    lookups = Layers.read(spark, awkward_dir)
    in_scope_df = Layers(fleet_df, lookups.aliases, lookups.catalog).in_scope
    assert [
        row["count"]
        for row in in_scope_df.groupBy(spark_partition_id()).count().collect()
    ] == [10_000] * 8


@pytest.mark.parametrize("limit", [0, 5000])
def test_layers_are_unchanged_when_name_lookup_exceeds_broadcast_limit(
    spark, awkward_dir, setting, limit
):
    setting(BROADCAST_LIMIT_SETTING, limit)
    limited_layers = Layers.read(spark, awkward_dir)
    assert set(re.findall(r"\w+Join", plan_of(limited_layers.in_scope))) == {
        "BroadcastHashJoin"
    }
    assert_matches_sql(limited_layers.staged_fleet, sql.STAGED_FLEET, awkward_dir)
    assert_matches_sql(
        limited_layers.consolidated_mart, sql.CONSOLIDATED_MART, awkward_dir
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            quality.repaired_municipality_mart, REPAIRED_MUNICIPALITY_MART, id="repairs"
        ),
    ],
)
def test_results_are_unchanged_when_broadcast_is_disabled(
    spark, awkward_dir, setting, query, statement
):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)
