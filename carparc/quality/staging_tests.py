"""Data tests on the staged fleet, which still contains the rows that the marts filter out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carparc.operators.lookups import broadcast_if_small
from carparc.quality.row_tests import (
    RowTest,
    get_failing_rows,
    failing_rows,
    in_range,
    not_null,
    with_passed_flag,
)


def _build_staging_tests() -> list[RowTest]:
    return [
        *[
            not_null(column)
            for column in ("uf", "municipio", "marca_padrao", "ano", "qtd_veiculos")
        ],
        RowTest(
            "modelo_base_not_empty", expr("modelo_base IS NULL OR modelo_base = ''")
        ),
        in_range("qtd_veiculos", 1),
        RowTest(
            "marca_in_catalog",
            expr("marca_padrao IS NOT NULL AND catalog_brand IS NULL"),
        ),
    ]


def run_staging_tests(
    staged: DataFrame, specs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a report with one row per month and test, and the failing rows tagged with the test name."""
    brands = broadcast_if_small(
        specs.select(col("marca").alias("catalog_brand")).distinct()
    )
    joined = staged.join(brands, col("marca_padrao") == col("catalog_brand"), "left")
    tests = _build_staging_tests()
    return with_passed_flag(get_failing_rows(joined, tests)), failing_rows(
        joined, tests
    ).drop("catalog_brand")
