"""Each data quality test must flag exactly the rows it is meant to catch."""

import pytest
from carparc.quality.mart_tests import check_fuel_coverage, find_mart_failures
from carparc.quality.queries import staging_quality_tests
from carparc.rules import Rules
from tests.comparison import rows

BASE_SCHEMA = "mes_referencia string, marca string, modelo_base string, ano int, qtd_veiculos bigint"
NATIONAL_SCHEMA = f"{BASE_SCHEMA}, combustiveis string, potencia_cv_mediana double"


def labels(spark, *months):
    return spark.createDataFrame(
        [(month,) for month in months], "mes_referencia string"
    )


def test_coverage_check_compares_unrounded_value_and_rounds_half_up(spark):
    vehicle_counts = {
        "at floor": (70, 30),
        "just under": (69_999, 30_001),
        "half": (1, 1_999),
        "huge": (9 * 10**18, 1),
    }
    mart_rows = [
        (month, "A", "X", 2010, known, "Flex", None)
        for month, (known, _) in vehicle_counts.items()
    ]
    mart_rows += [
        (month, "A", "Y", 2010, unknown, None, None)
        for month, (_, unknown) in vehicle_counts.items()
    ]
    mart_rows += [("no fuel", "A", "Y", 2010, 5, None, None)]
    coverage_df = check_fuel_coverage(
        labels(spark, *vehicle_counts, "no fuel", "empty"),
        spark.createDataFrame(mart_rows, NATIONAL_SCHEMA),
    )
    assert rows(
        coverage_df.select("mes_referencia", "cobertura_pct", "passed", "passed_strict")
    ) == [
        ("at floor", 70.0, True, True),
        ("empty", None, True, False),
        ("half", 0.1, False, False),
        ("huge", 100.0, True, True),
        ("just under", 70.0, False, False),
        ("no fuel", None, True, False),
    ]


@pytest.mark.parametrize("strict, failures", [(False, 0), (True, 1)])
def test_month_without_fuel_data_fails_only_in_strict_mode(spark, strict, failures):
    mart_df = spark.createDataFrame(
        [("month", "A", "X", 2010, 5, None, None)], NATIONAL_SCHEMA
    )
    assert (
        find_mart_failures(mart_df, mart_df, Rules(strict_coverage=strict)).count()
        == failures
    )


def test_stored_staging_failures_match_report_counts(spark, warehouse, awkward_dir):
    report_df = staging_quality_tests(spark, awkward_dir, warehouse.root.path)
    stored_counts_df = (
        warehouse.read("staging_test_failures")
        .groupBy("mes_referencia", "test_name")
        .count()
    )
    assert rows(stored_counts_df) == rows(
        report_df.filter("NOT passed").select("mes_referencia", "test_name", "failures")
    )
