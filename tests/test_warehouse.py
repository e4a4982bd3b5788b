"""Tests for atomic table writes and month partition overwrites in the warehouse."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id

from carparc.sources import warehouse as warehouse_module
from tests.comparison import plan_of, rows


def create_monthly_df(spark, *records):
    return spark.createDataFrame(records, "mes_referencia string, value int")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).filter(
        assert_true(col("id") < 90, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace("numbers", failing_df)
    assert rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_it(spark, warehouse):
    snapshot_df = warehouse.store("numbers", spark.range(2))
    assert (
        warehouse.replace("numbers", snapshot_df.selectExpr("id + 10 AS id")).rows == 2
    )
    assert rows(snapshot_df) == [(0,), (1,)]
    assert rows(warehouse.read("numbers")) == [(10,), (11,)]
    (superseded_folder,) = warehouse.superseded_folders("numbers")
    assert all(superseded_folder in uri for uri in snapshot_df.inputFiles())


def test_replace_months_does_not_rewrite_other_partitions(spark, warehouse):
    warehouse.replace(
        "counts",
        create_monthly_df(spark, ("kept", 1), ("replaced", 2), ("emptied", 3)),
        by_month=True,
    )
    original_files = warehouse.read("counts", ["kept"]).inputFiles()
    write_result = warehouse.replace_months(
        "counts", create_monthly_df(spark, ("replaced", 4), ("added", 5)), ["emptied"]
    )
    assert set(write_result.months) == {"replaced", "added"}
    assert rows(warehouse.read("counts")) == [
        ("added", 5),
        ("kept", 1),
        ("replaced", 4),
    ]
    assert warehouse.read("counts", ["kept"]).inputFiles() == original_files


def test_month_partition_values_can_be_arbitrary_strings(spark, warehouse):
    labels = ["", "007", "a/b=c", "março 2026", "100%41+", "*", "..", "{a,b}"]
    warehouse.replace(
        "counts",
        create_monthly_df(spark, *[(label, 1) for label in labels]),
        by_month=True,
    )
    assert [rows(warehouse.read("counts", [label])) for label in labels] == [
        [(label, 1)] for label in labels
    ]


def test_month_filter_prunes_partitions_across_writes(spark, warehouse):
    warehouse.replace(
        "counts", create_monthly_df(spark, ("abril_2026", 1)), by_month=True
    )
    warehouse.replace_months("counts", create_monthly_df(spark, ("março 2026", 2)))
    month_df = warehouse.read("counts").filter("mes_referencia = 'março 2026'")
    assert rows(month_df) == [("março 2026", 2)]
    assert "PartitionFilters: []" not in plan_of(
        month_df
    ) and "DataFilters: []" in plan_of(month_df)


def test_append_accumulates_rows_and_records_last_batch_id(spark, warehouse):
    for batch_id, size in enumerate([2, 0, 1]):
        warehouse.append("numbers", spark.range(size), batch_id)
    assert rows(warehouse.read("numbers")) == [(0,), (0,), (1,)]
    assert warehouse.last_batch("numbers") == 2


def test_append_is_idempotent_for_replayed_batch(spark, warehouse):
    for batch_id in (0, 1, 1):
        warehouse.append("numbers", spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_reading_incremental_sums_scales_partitions_with_data_size(
    spark, warehouse, monkeypatch
):
    sums_df = spark.range(5000).selectExpr(
        "'abril_2026' AS mes_referencia", "id", "1L AS amount"
    )
    for batch_id in range(2):
        warehouse.add_sums("sums", sums_df, "amount", batch_id)
    monkeypatch.setattr(warehouse_module, "_SUMS_PER_TASK_BYTES", 2000)
    totals_df = warehouse.read("sums")
    _, pre_shuffle_plan = plan_of(totals_df).split("Exchange hashpartitioning")
    assert "Aggregate" not in pre_shuffle_plan
    assert rows(totals_df) == [("abril_2026", key, 2) for key in range(5000)]
    assert (
        max(count for _, count in rows(totals_df.groupBy(spark_partition_id()).count()))
        < 500
    )


def test_missing_or_unpartitioned_table_raises_clear_error(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="no table counts"):
        warehouse.read("counts")
    warehouse.replace("counts", create_monthly_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="not kept by month"):
        warehouse.replace_months("counts", create_monthly_df(spark, ("a", 2)))


def test_published_file_is_never_overwritten(warehouse):
    warehouse.root.publish_json("version.json", 1)
    with pytest.raises(FileExistsError):
        warehouse.root.publish_json("version.json", 2)
    assert Path(warehouse.path("version.json")).read_text() == "1"
