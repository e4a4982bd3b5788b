"""The ten data quality tests run on every mart build, evaluated per month."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from carparc.functions.aggregates import is_below_percent
from carparc.quality.row_tests import (
    RowTest,
    failing_rows,
    in_range,
    not_null,
    with_passed_flag,
)
from carparc.rules import STANDARD, Rules
from carparc.schemas import MODEL_YEAR, MONTH


def _build_municipality_tests(rules: Rules) -> list[RowTest]:
    not_null_tests = [not_null(column) for column in (*MODEL_YEAR, "qtd_veiculos")]
    return [
        *not_null_tests,
        in_range("ano", rules.min_year, rules.max_year),
        in_range("qtd_veiculos", 1),
    ]


def _build_consolidated_tests(rules: Rules) -> list[RowTest]:
    power_range_test = in_range(
        "potencia_cv_mediana",
        rules.min_power_cv,
        rules.max_power_cv,
        name="power_range",
    )
    return [not_null("qtd_veiculos"), power_range_test]


def fuel_coverage(consolidated: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute each month's percentage of vehicles with a known fuel and whether it meets the threshold.

    Low coverage indicates broken matching. A month with no known fuel has null coverage, in which
    case ``passed`` is true and ``passed_strict`` is false.
    """
    total_vehicles = col("frota_total")
    covered_vehicles = col("frota_com_spec")
    monthly_totals = consolidated.groupBy(MONTH).agg(
        F.sum("qtd_veiculos").alias("frota_total"),
        F.sum(when(isnotnull("combustiveis"), col("qtd_veiculos"))).alias(
            "frota_com_spec"
        ),
    )
    # Integer arithmetic gives exact half-up rounding, which doubles would not.
    pct_tenths = expr(
        "(frota_com_spec * 2000BD + frota_total) DIV nullif(frota_total * 2BD, 0)"
    )
    meets_threshold = ~is_below_percent(
        covered_vehicles, nullif(total_vehicles, lit(0)), rules.coverage_floor_pct
    )
    return monthly_totals.withColumns(
        {
            "cobertura_pct": pct_tenths / 10,
            "passed": coalesce(meets_threshold, lit(True)),
            "passed_strict": coalesce(meets_threshold, lit(False)),
        }
    )


def check_fuel_coverage(
    months: DataFrame, consolidated: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return ``fuel_coverage`` results for all ``months``, including those with no rows in the mart."""
    coverage = fuel_coverage(consolidated, rules)
    return months.join(coverage, MONTH, "left").fillna(
        {"passed": True, "passed_strict": False}
    )


def _find_low_coverage_months(
    consolidated: DataFrame, rules: Rules, months: DataFrame | None
) -> DataFrame:
    if not rules.strict_coverage:
        return fuel_coverage(consolidated, rules).filter("NOT passed")
    coverage = (
        fuel_coverage(consolidated, rules)
        if months is None
        else check_fuel_coverage(months, consolidated, rules)
    )
    return coverage.filter("NOT passed_strict")


def find_mart_failures(
    municipality: DataFrame,
    consolidated: DataFrame,
    rules: Rules = STANDARD,
    months: DataFrame | None = None,
) -> DataFrame:
    """Return each test's failures: invalid mart rows, duplicate keys or months below the coverage threshold.

    If the landed ``months`` are provided, strict rules also fail any month with no rows in the marts.
    """
    duplicate_keys = (
        consolidated.groupBy(MONTH, *MODEL_YEAR)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    low_coverage_months = _find_low_coverage_months(consolidated, rules, months).select(
        MONTH, "cobertura_pct"
    )
    mart_failures = [
        ("municipality", failing_rows(municipality, _build_municipality_tests(rules))),
        ("consolidated", failing_rows(consolidated, _build_consolidated_tests(rules))),
        ("consolidated", duplicate_keys.withColumn("test_name", lit("unique_key"))),
        (
            "consolidated",
            low_coverage_months.withColumn("test_name", lit("fuel_coverage")),
        ),
    ]
    labelled_failures = [
        df.select(lit(mart).alias("mart"), "*") for mart, df in mart_failures
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_failures,
    )


def mart_test_report(
    months: DataFrame, failures: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Count the ``find_mart_failures`` results per test, returning ten rows for each month in ``months``."""
    tests = [
        *[("municipality", test.name) for test in _build_municipality_tests(rules)],
        *[("consolidated", test.name) for test in _build_consolidated_tests(rules)],
        ("consolidated", "unique_key"),
        ("consolidated", "fuel_coverage"),
    ]
    test_array = array(
        *[
            struct(lit(mart).alias("mart"), lit(name).alias("test_name"))
            for mart, name in tests
        ]
    )
    keys = [MONTH, "mart", "test_name"]
    counts = failures.groupBy(*keys).agg(count("*").alias("failures"))
    return with_passed_flag(
        months.select(MONTH, inline(test_array))
        .join(counts, keys, "left")
        .fillna({"failures": 0})
    )


class MartTestsFailed(Exception):
    """Raised when at least one data quality test on the marts has failed."""


@dataclass(frozen=True, eq=False)
class MartTestResult:
    """The report for all mart tests and the rows that failed them."""

    report: DataFrame
    failures: DataFrame

    @cached_property
    def failed_tests(self) -> list[str]:
        """The sorted names of the tests that failed in any month (at most ten)."""
        test_names = sort_array(collect_set(concat_ws(".", "mart", "test_name")))
        return self.report.filter("NOT passed").agg(test_names).first()[0]

    @property
    def passed(self) -> bool:
        """Whether every test passed in every month."""
        return not self.failed_tests

    def raise_if_failed(self) -> None:
        """Raise ``MartTestsFailed`` if any test failed, for callers that must abort on failure."""
        if self.failed_tests:
            raise MartTestsFailed(", ".join(self.failed_tests))
