"""All layers from the landing tables to the marts, for one set of inputs and rules."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carparc.models.catalog import model_specs, stage_catalog
from carparc.models.fleet import (
    select_car_rows,
    select_in_scope_rows,
    match_fleet,
    select_staged_rows,
    with_typed_values,
)
from carparc.models.marts import (
    CONSOLIDATED_MART,
    MUNICIPALITY_MART,
    consolidated_mart,
    municipality_mart,
)
from carparc.models.names import match_names, count_rows_by_name
from carparc.rules import STANDARD, Rules
from carparc.schemas import MONTH
from carparc.sources.tables import read_table
from carparc.sources.warehouse import Warehouse

LANDING_TABLES = ("fleet_landed", "brand_aliases", "catalog_versions")


@dataclass(frozen=True, eq=False)
class Layers:
    """The landed fleet, the alias list and the landed catalog, and every layer derived from them.

    Layers are lazy DataFrames. The first access to a layer that needs row-level fleet data triggers one
    Spark job to resolve the distinct names; the other layers reuse its result.
    """

    fleet: DataFrame
    aliases: DataFrame
    catalog: DataFrame
    rules: Rules = STANDARD

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rules: Rules = STANDARD
    ) -> "Layers":
        """Create the layers from the input tables in ``data_dir``."""
        return cls(
            *[read_table(spark, data_dir, table) for table in LANDING_TABLES], rules
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Resolve the ``marca_modelo`` column of ``df`` against this instance's aliases and catalog."""
        return match_names(df, self.aliases, self.staged_catalog, self.rules)

    @cached_property
    def months(self) -> DataFrame:
        """The distinct month labels of the landed fleet."""
        return self.fleet.select(MONTH).distinct()

    @cached_property
    def staged_catalog(self) -> DataFrame:
        """Catalog versions with model key, engine, power and fuel."""
        return stage_catalog(self.catalog, self.rules)

    @cached_property
    def specs(self) -> DataFrame:
        """One row per catalog model; both the car whitelist and the source of specs."""
        return model_specs(self.staged_catalog)

    @cached_property
    def names(self) -> DataFrame:
        """Distinct registered names with their match results and landed row counts."""
        return self.match(count_rows_by_name(self.fleet))

    @cached_property
    def matched_fleet(self) -> DataFrame:
        """One typed row per landed row, with its name resolved."""
        return match_fleet(self.fleet, self.aliases, self.staged_catalog, self.rules)

    @cached_property
    def staged_fleet(self) -> DataFrame:
        """One typed row per landed row and matching alias."""
        return select_staged_rows(self.matched_fleet)

    @cached_property
    def in_scope(self) -> DataFrame:
        """Staged rows for cars and light commercial vehicles."""
        return select_in_scope_rows(self.matched_fleet)

    @cached_property
    def cars(self) -> DataFrame:
        """Input rows of the municipality mart. Reports at a coarser grain can aggregate these directly."""
        return select_car_rows(self.matched_fleet)

    @cached_property
    def municipality_mart(self) -> DataFrame:
        """Vehicle counts by brand, model, build year, location and month."""
        return municipality_mart(self.cars)

    @cached_property
    def consolidated_mart(self) -> DataFrame:
        """National vehicle counts by brand, model, build year and month, with specs."""
        return consolidated_mart(self.cars, self.specs)

    def create_views(self) -> None:
        """Register the layers that are not stored as temporary views.

        The views resolve names row by row, so they run no jobs until queried and month filters can prune partitions.
        """
        matched = with_typed_values(self.match(self.fleet), self.rules)
        select_staged_rows(matched).createOrReplaceTempView("staged_fleet")
        self.staged_catalog.createOrReplaceTempView("staged_catalog")
        self.specs.createOrReplaceTempView("model_specs")
        select_in_scope_rows(matched).createOrReplaceTempView("fleet_in_scope")


def _read_mart(
    spark: SparkSession,
    data_dir: str,
    mart_name: str,
    derive: Callable[[Layers], DataFrame],
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(mart_name)
        if warehouse.exists(mart_name)
        else derive(Layers.read(spark, data_dir))
    )


def read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the municipality mart from ``data_dir``, falling back to its unaggregated input rows."""
    return _read_mart(spark, data_dir, MUNICIPALITY_MART, lambda layers: layers.cars)


def read_municipality_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the municipality mart from ``data_dir``, or derive it from the input tables if it is missing."""
    return _read_mart(
        spark, data_dir, MUNICIPALITY_MART, lambda layers: layers.municipality_mart
    )


def read_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consolidated mart from ``data_dir``, or derive it from the input tables if it is missing."""
    return _read_mart(
        spark, data_dir, CONSOLIDATED_MART, lambda layers: layers.consolidated_mart
    )
