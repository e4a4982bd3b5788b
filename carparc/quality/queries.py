"""Entry points for coverage metrics and delivery checks. Each reads from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from carparc.models.layers import (
    Layers,
    read_cars,
    read_consolidated,
    read_municipality_mart,
)
from carparc.models.marts import consolidated_mart
from carparc.models.wheels import aggregate_sizes_by_model_year, with_wheel_sizes
from carparc.operators.lookups import apply_per_distinct_value
from carparc.operators.scratch import materialize
from carparc.operators.task_memory import small_tasks
from carparc.quality import mart_tests, places, staging_tests, volumes
from carparc.sources.dump_records import parse_data_records, to_landing_rows
from carparc.sources.tables import read_table
from carparc.sources.warehouse import Warehouse


def spec_coverage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether at least 70 percent of the fleet has a known fuel in each month.

    Broken matching raises no error, but it lowers coverage. ``passed_strict`` also fails months
    with null coverage.
    """
    return mart_tests.check_fuel_coverage(
        Layers.read(spark, data_dir).months, read_consolidated(spark, data_dir)
    )


def staging_quality_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the staged fleet, store the failing rows and return the report.

    Returns one row per month and test. The marts exclude invalid rows, so they can only be counted in staging.
    """
    layers = Layers.read(spark, data_dir)
    report, failures = staging_tests.run_staging_tests(
        layers.staged_fleet, layers.specs
    )
    Warehouse(spark, output_dir).replace(
        "staging_test_failures", failures, by_month=True
    )
    return report


def coverage_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classified fleet with each municipality's official totals, joining on normalized names.

    Returns one row per month and official municipality, exposing local gaps that state-level coverage hides.
    """
    return places.compute_municipality_coverage(
        read_cars(spark, data_dir), read_table(spark, data_dir, "official_totals")
    )


def municipality_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag municipalities whose monthly delivery appears to be missing, truncated or duplicated.

    Returns one row per place and month whose row count is far from the place's median.
    """
    return volumes.detect_volume_anomalies(read_table(spark, data_dir, "fleet_landed"))


def delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicated or truncated municipality deliveries, each with its fallback month.

    Returns one row per faulty place and month; ``repaired_municipality_mart`` applies the repairs. In very
    small deliveries the same patterns can occur by chance, so those are only marked ``suspected``.
    """
    return volumes.detect_delivery_faults(read_table(spark, data_dir, "fleet_landed"))


def repaired_municipality_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the municipality mart, halving duplicated months and filling truncated ones from the last complete month.

    Repaired rows are tagged with their ``fault``. This keeps bad deliveries from distorting trends.
    """
    layers = Layers.read(spark, data_dir)
    repaired = volumes.build_repaired_mart(
        layers.matched_fleet, volumes.detect_delivery_faults(layers.fleet)
    )
    with small_tasks(layers.fleet):
        return Warehouse(spark, output_dir).store(
            "repaired_municipality_mart", repaired, by_month=True
        )


def fleet_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect municipality counts that spike tenfold for a single month, which are likely data entry errors.

    Returns one row per affected mart row, with the counts for the previous and next months.
    """
    return volumes.detect_count_spikes(read_municipality_mart(spark, data_dir))


def unknown_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places in the mart that are missing from the official list, with their likely official spelling.

    Returns one row per month and place. The mart keeps the source spelling, so joins on the name miss these cars.
    """
    return places.find_unknown_places(
        read_cars(spark, data_dir), read_table(spark, data_dir, "official_totals")
    )
