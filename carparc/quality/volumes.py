"""Detect anomalies in monthly row volumes and vehicle counts, and build a mart with delivery faults repaired."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    percentile,
    struct,
    when,
)

from carparc.functions.months import month_label
from carparc.models.calendar import materialize_dated_rows, with_month_number
from carparc.models.fleet import select_car_rows
from carparc.models.marts import MUNICIPALITY_COLUMNS, sum_vehicles_by
from carparc.operators.lookups import broadcast_if_small, join_null_safe
from carparc.operators.task_memory import small_tasks
from carparc.schemas import LANDED_KEY, MODEL_YEAR, MONTH, PLACE, PLACE_FINEST_FIRST

# Below this row count, a place's volume is too noisy to confirm a fault.
MIN_ROWS = 10


def _build_place_month_grid(delivery_counts: DataFrame) -> DataFrame:
    """Return one row per place and calendar month, with ``row_count`` (0 if missing) and ``median_rows``."""
    counts, months = materialize_dated_rows(delivery_counts)
    grid = (
        counts.select(*PLACE)
        .distinct()
        .withColumn("month", explode(lit(months).cast("array<int>")))
    )
    return (
        join_null_safe(grid, counts, [*PLACE, "month"], "left")
        .fillna({"row_count": 0})
        .withColumn(MONTH, month_label(col("month")))
        .withColumn(
            "median_rows", percentile("row_count", 0.5).over(Window.partitionBy(*PLACE))
        )
    )


def detect_volume_anomalies(
    fleet: DataFrame,
    min_rows: int = MIN_ROWS,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Return the months in which a place's row count is far below or above its median, including empty months."""
    row_count = col("row_count")
    median_rows = col("median_rows")
    return (
        _build_place_month_grid(
            fleet.groupBy(*PLACE, MONTH).agg(count("*").alias("row_count"))
        )
        .withColumn(
            "alert",
            when(row_count < min_ratio * median_rows, "low").when(
                row_count > max_ratio * median_rows, "high"
            ),
        )
        .filter((median_rows >= min_rows) & isnotnull("alert"))
        .select(*PLACE, MONTH, row_count, median_rows, "alert")
    )


def detect_delivery_faults(
    fleet: DataFrame, min_rows: int = MIN_ROWS, min_ratio: float = 0.5
) -> DataFrame:
    """Return each place's duplicated (``doubled``) or truncated (``cut_short``) months and how to repair them.

    A month is duplicated if at least half of its expected rows arrived twice, i.e. at least two thirds of its rows
    form identical pairs. A repair takes the rows of ``source_month`` and keeps one in every ``copies`` identical
    rows. A duplicated month is its own source; a truncated one uses the place's last complete month, or null if
    there is none yet. Below ``min_rows``, either signal may be noise, so the month is only marked ``suspected``.
    """
    duplicate_counts = fleet.groupBy(*LANDED_KEY, "qtd_veiculos").count()
    delivery_counts = duplicate_counts.groupBy(*PLACE, MONTH).agg(
        F.sum("count").alias("row_count"), expr("sum(count - count % 2) AS paired_rows")
    )
    # The grouping key is nearly unique, so each task holds its entire input in memory.
    with small_tasks(fleet):
        place_months = _build_place_month_grid(delivery_counts)
    row_count = col("row_count")
    median_rows = col("median_rows")
    copies = col("copies")
    looks_duplicated = 3 * col("paired_rows") >= 2 * row_count
    looks_truncated = row_count / copies < min_ratio * median_rows
    is_truncated = looks_truncated & (median_rows >= min_rows)
    complete_month = when(
        ~is_truncated, struct(col(MONTH).alias("source_month"), copies)
    )
    fault = (
        when(is_truncated, "cut_short")
        .when(copies > 1, "doubled")
        .when(looks_duplicated | looks_truncated, "suspected")
    )
    return (
        place_months.withColumn(
            "copies", when(looks_duplicated & (row_count >= min_rows), 2).otherwise(1)
        )
        .withColumn(
            "source",
            last(complete_month, ignorenulls=True).over(
                Window.partitionBy(*PLACE).orderBy("month")
            ),
        )
        .withColumn("fault", fault)
        .filter("fault IS NOT NULL")
        .select(*PLACE, MONTH, "fault", row_count, median_rows, "source.*")
    )


def build_repaired_mart(matched_fleet: DataFrame, faults: DataFrame) -> DataFrame:
    """Build the municipality mart with the row-level repairs from ``detect_delivery_faults``, flagged in ``fault``.

    A row without a duplicate still counts in full. Suspected months are flagged but left unchanged.
    """
    repairs = broadcast_if_small(faults.filter("source_month IS NOT NULL"))
    landed = matched_fleet.select(
        *LANDED_KEY, "qtd_veiculos", "ano", "modelo_base", "catalog_brands"
    )
    unchanged = join_null_safe(landed, repairs, [*PLACE, MONTH], "left_anti")
    source_rows = join_null_safe(
        landed.withColumnRenamed(MONTH, "source_month"),
        repairs,
        [*PLACE, "source_month"],
    )
    repaired = source_rows.groupBy(*source_rows.columns).count()
    repaired = repaired.withColumn(
        "qtd_veiculos", expr("qtd_veiculos * ((count + copies - 1) DIV copies)")
    )
    cars = select_car_rows(repaired.unionByName(unchanged, allowMissingColumns=True))
    mart = sum_vehicles_by(
        cars, *MODEL_YEAR, *PLACE, MONTH, "fault", name="qtd_veiculos"
    )
    return mart.select(*MUNICIPALITY_COLUMNS, "fault")


def detect_count_spikes(
    municipality_mart: DataFrame, factor: int = 10, min_excess: int = 20
) -> DataFrame:
    """Return counts at least ``factor`` times those of both adjacent months, which are likely data entry errors."""
    series_window = Window.partitionBy(*PLACE_FINEST_FIRST, *MODEL_YEAR).orderBy(
        "month"
    )
    vehicles = col("qtd_veiculos")
    month = col("month")

    def get_vehicles_at_offset(offset: int) -> Column:
        return when(
            lead(month, offset).over(series_window) == month + offset,
            lead(vehicles, offset).over(series_window),
        )

    adjacent_columns = ["previous_vehicles", "next_vehicles"]
    baseline = greatest(*adjacent_columns)
    return (
        with_month_number(municipality_mart)
        .withColumns(
            dict(
                zip(
                    adjacent_columns,
                    [get_vehicles_at_offset(-1), get_vehicles_at_offset(1)],
                )
            )
        )
        .dropna(subset=adjacent_columns)
        .withColumn("excess_vehicles", vehicles - baseline)
        .filter(
            (vehicles / factor >= baseline) & (col("excess_vehicles") >= min_excess)
        )
        .drop("month")
    )
