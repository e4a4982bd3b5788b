"""Helpers for listing month labels and converting them to calendar month numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carparc.functions.aggregates import collect_sorted_set
from carparc.functions.months import month_number
from carparc.operators.lookups import with_columns_once
from carparc.operators.scratch import materialize_with_metrics
from carparc.schemas import MONTH


def collect_month_labels(df: DataFrame) -> list[str]:
    """Collect the distinct month labels in sorted order. There is one per delivery, regardless of data volume."""
    return sorted(row[MONTH] for row in df.select(MONTH).distinct().collect())


def with_month_number(df: DataFrame) -> DataFrame:
    """Add the month number as ``month`` and drop rows whose label is not a valid calendar month."""
    return with_columns_once(df, month=month_number(col(MONTH))).filter(
        "month IS NOT NULL"
    )


def materialize_dated_rows(df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Materialise the output of ``with_month_number`` and return it with its distinct month numbers.

    The list has one entry per calendar month, so it stays small regardless of data volume.
    """
    materialized, metrics = materialize_with_metrics(
        with_month_number(df), "calendar", months=collect_sorted_set("month")
    )
    return materialized, list(metrics["months"])
