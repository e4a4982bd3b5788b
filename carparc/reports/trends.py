"""Month-over-month fleet trends. Labels that do not parse as calendar months are excluded from comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, greatest, lit, when

from carparc.functions.aggregates import percent, sum_where
from carparc.functions.months import month_label, month_number, month_start
from carparc.models.calendar import materialize_dated_rows
from carparc.models.marts import sum_vehicles_by
from carparc.operators.scratch import materialize
from carparc.schemas import MODEL, MODEL_YEAR, MONTH


def compute_monthly_growth(months: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the start date, vehicle count and month-over-month growth for each landed month label."""
    totals = months.join(sum_vehicles_by(cars, MONTH), MONTH, "left").fillna(
        {"vehicles": 0}
    )
    totals = materialize(totals.withColumn("month", month_number(col(MONTH))), "months")
    previous_totals = totals.selectExpr(
        "month + 1 AS month", "vehicles AS previous_vehicles"
    )
    previous = col("previous_vehicles")
    return totals.join(previous_totals, "month", "left").select(
        MONTH,
        month_start(col("month")).alias("month_start"),
        "vehicles",
        previous,
        percent(col("vehicles") - previous, previous).alias("growth_pct"),
    )


def _aggregate_with_previous_month(cars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``vehicles`` and ``previous_vehicles`` per key for each ``month`` whose previous month also has data.

    Each count is exploded into its own month and the next, which takes one shuffle instead of a join's two.
    """
    counts, months = materialize_dated_rows(sum_vehicles_by(cars, MONTH, *keys))
    exploded = counts.withColumn("lag", explode(lit([0, 1]))).withColumn(
        "month", col("month") + col("lag")
    )
    return (
        exploded.filter(
            col("month").isin([month for month in months if month - 1 in months])
        )
        .groupBy("month", *keys)
        .agg(
            sum_where(col("lag") == 0, col("vehicles")).alias("vehicles"),
            sum_where(col("lag") == 1, col("vehicles")).alias("previous_vehicles"),
        )
    )


def compute_model_changes(cars: DataFrame) -> DataFrame:
    """Compute the month-over-month change in vehicle count per state and model."""
    curr = col("vehicles")
    prev = col("previous_vehicles")
    status = (
        when(prev == 0, "new")
        .when(curr == 0, "gone")
        .when(curr > prev, "up")
        .when(curr < prev, "down")
    )
    return _aggregate_with_previous_month(cars, ["uf", *MODEL]).select(
        month_label(col("month")).alias(MONTH),
        "uf",
        *MODEL,
        curr,
        prev,
        (curr - prev).alias("net_change"),
        status.otherwise("same").alias("status"),
    )


def compute_attrition(cars: DataFrame) -> DataFrame:
    """Compute the net month-over-month vehicle loss rate by brand and age."""
    previous_month_year = floor((col("month") - 1) / 12).cast("int")
    before = col("vehicles_before")
    after = col("vehicles_after")
    return (
        _aggregate_with_previous_month(cars, MODEL_YEAR)
        .filter("previous_vehicles > 0")
        .groupBy(
            "marca", greatest(previous_month_year - col("ano"), lit(0)).alias("age")
        )
        .agg(
            count("*").alias("observations"),
            F.sum("previous_vehicles").alias("vehicles_before"),
            F.sum("vehicles").alias("vehicles_after"),
        )
        .withColumn("net_loss_rate", (before - after) / before)
    )


def forecast_linear_trend(cars: DataFrame) -> DataFrame:
    """Forecast next month's vehicle count per state and model with a least-squares linear fit.

    All series cover the same months, so slope and intercept are weighted sums and months without
    vehicles need no zero-filling. The weights are integers, so a flat series has a slope of exactly 0.
    """
    counts, months = materialize_dated_rows(sum_vehicles_by(cars, MONTH, "uf", *MODEL))
    months = months or [0]
    num_months = len(months)
    month_sum = sum(months)
    last_month = months[-1]
    denominator = num_months * sum(month * month for month in months) - month_sum**2

    vehicles = col("vehicles")
    month = col("month")
    weight = (month.cast("bigint") * num_months - month_sum).cast("decimal(18,0)")
    slope = F.sum(weight * vehicles).cast("double") / max(denominator, 1)
    forecast = F.sum(vehicles) / num_months + slope * (
        last_month + 1 - month_sum / num_months
    )
    return counts.groupBy("uf", *MODEL).agg(
        sum_where(month == last_month, vehicles).alias("last_vehicles"),
        slope.alias("monthly_trend"),
        month_start(lit(last_month + 1)).alias("forecast_month"),
        greatest(forecast, lit(0.0)).alias("forecast_vehicles"),
    )
