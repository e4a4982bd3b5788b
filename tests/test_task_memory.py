"""Tests that task memory stays bounded regardless of the session config, and that the config is restored."""

from contextlib import ExitStack

import pytest
from pyspark.sql.functions import col, input_file_name

from carparc.models.fleet import with_typed_values
from carparc.models.layers import Layers
from carparc.operators import task_memory
from carparc.operators.task_memory import small_scans, write_partitioned
from carparc.quality import volumes
from carparc.quality.queries import repaired_municipality_mart
from tests import awkward_tables
from tests.comparison import rows
from tests.probes import fail_if_partition_exceeds, fail_if_fully_buffered

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def large_fleet(spark, setting, monkeypatch, tmp_path):
    """Return a duplicated month that Spark would scan in one task; it fails if a task reads over half the rows."""
    spark.range(0, 8000, 1, 8).selectExpr(
        "'VZ' AS uf",
        "'PORTO' AS municipio",
        "'ARVO/LUMO ' || id % 4000 AS marca_modelo",
        "'2010' AS ano_fabricacao",
        "'1.0' AS qtd_veiculos",
        "'maio_2026' AS mes_referencia",
    ).write.parquet(f"{tmp_path}/fleet")
    setting("spark.sql.files.minPartitionNum", 1)
    monkeypatch.setattr(task_memory, "_SCAN_BYTES", 16_000)
    return fail_if_partition_exceeds(spark.read.parquet(f"{tmp_path}/fleet"), 4000)


@pytest.fixture
def many_places_dir(spark, setting, monkeypatch, tmp_path):
    """Write a landed and a raw month with one car in each of 4,000 municipalities; set shuffle partitions to 1."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, 1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(task_memory, "_SCAN_BYTES", 4_000)
    yield awkward_tables.write(
        tmp_path,
        brand_aliases=[("ARVO", "ARVO")],
        catalog_versions=[("1", "Arvo", "1", "Lumo 1.0")],
        fleet_landed=[
            ("VZ", f"PORTO {n}", "ARVO/LUMO", "2010", "1", "abril_2026")
            for n in range(4000)
        ],
        dump_records=[
            ("a.txt", "maio_2026", n + 2, f"VZ;PORTO {n};ARVO/LUMO;2010;1")
            for n in range(4000)
        ],
    )
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def assert_aggregation_is_distributed(month_df):
    """Assert that no task processed over half of the 4,000 municipalities. Each task writes its own file."""
    rows_per_task = [
        count for _, count in rows(month_df.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_task) == 4000
    assert max(rows_per_task) <= 2000


@pytest.mark.parametrize("values", [3, 40])
def test_partitioned_write_does_not_buffer_all_rows(spark, setting, tmp_path, values):
    setting(MAX_FILE_WRITERS_KEY, 0)
    numbers_df = spark.range(0, 120_000, 1, 1).withColumn("part", col("id") % values)
    write_partitioned(
        fail_if_fully_buffered(numbers_df, tmp_path), "part", f"{tmp_path}/out"
    )
    counts_df = spark.read.parquet(f"{tmp_path}/out").groupBy("part").count()
    assert rows(counts_df) == [
        (partition, 120_000 // values) for partition in range(values)
    ]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_replace_by_month_does_not_buffer_all_rows(spark, warehouse, setting, tmp_path):
    setting(MAX_FILE_WRITERS_KEY, 0)
    numbers_df = spark.range(0, 120_000, 1, 1).selectExpr(
        "id", "string(id % 2) AS mes_referencia"
    )
    write_result = warehouse.replace(
        "numbers", fail_if_fully_buffered(numbers_df, tmp_path), by_month=True
    )
    assert (write_result.rows, write_result.months) == (120_000, ("0", "1"))


@pytest.mark.parametrize(
    "own, used", [("1GB", 16 << 20), ("2m", 2 << 20), ("500", 500)]
)
def test_overlapping_small_scans_share_config_and_restore_it_on_last_exit(
    spark, setting, own, used
):
    setting(MAX_PARTITION_BYTES_KEY, own)
    with ExitStack() as first_scope, ExitStack() as second_scope:
        first_scope.enter_context(small_scans(spark))
        second_scope.enter_context(small_scans(spark))
        first_scope.close()
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(used)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_duplicated_month_is_detected_with_small_scan_partitions(large_fleet):
    assert rows(volumes.detect_delivery_faults(large_fleet)) == [
        ("VZ", "PORTO", "maio_2026", "doubled", 8000, 8000.0, "maio_2026", 2)
    ]


def test_duplicated_month_is_repaired_with_small_scan_partitions(
    spark, awkward_dir, warehouse, large_fleet
):
    matched_df = with_typed_values(Layers.read(spark, awkward_dir).match(large_fleet))
    repaired_df = volumes.build_repaired_mart(
        matched_df, volumes.detect_delivery_faults(large_fleet)
    )
    assert rows(warehouse.store("repaired", repaired_df, by_month=True)) == [
        ("ARVO", "LUMO", 2010, "VZ", "PORTO", 4000, "maio_2026", "doubled")
    ]


def test_refreshed_month_is_aggregated_with_small_scan_partitions(
    warehouse, large_fleet
):
    warehouse.replace_months(
        "counts", large_fleet.groupBy("mes_referencia", "marca_modelo").count()
    )
    assert [count for _, _, count in rows(warehouse.read("counts"))] == [2] * 4000


def test_repaired_mart_scales_shuffle_partitions_with_data_size(spark, many_places_dir):
    assert_aggregation_is_distributed(
        repaired_municipality_mart(spark, many_places_dir)
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"


def test_stored_month_dictionary_encodes_high_cardinality_names(spark, warehouse):
    num_names, name_bytes = 40_000, 64
    name_expr = f"sha2(string(pmod(hash(id), {num_names})), 256) AS marca_modelo"
    warehouse.replace_months(
        "names",
        spark.range(0, 300_000, 1, 1).selectExpr(
            name_expr, "'maio_2026' AS mes_referencia"
        ),
    )
    assert warehouse.read("names").count() == 300_000
    assert (warehouse.root / "names").size() < 2 * num_names * name_bytes
