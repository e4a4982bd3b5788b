"""Entry points for the jobs that write tables. Each reads from a directory of input tables.

Output is written under ``output_dir``, which defaults to a session scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carparc.models.layers import Layers
from carparc.models.marts import CONSOLIDATED_MART
from carparc.plans import catalog_loads
from carparc.plans.catalog_loads import CATALOG_VERSIONS
from carparc.rules import REVISED
from carparc.schemas import MONTH
from carparc.sources.catalog import get_latest_versions
from carparc.sources.dump_files import write_dump_files
from carparc.sources.dump_records import sample_records
from carparc.sources.tables import read_table
from carparc.sources.warehouse import Warehouse


def sample_fleet_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, one_in: int = 300
) -> DataFrame:
    """Write every Nth record of the dump as sample files for trial runs, and return those records.

    Headers and malformed records are kept so that a trial hits the same data quality issues as a full run.
    Each run publishes a new versioned directory under ``sample``.
    """
    sample = sample_records(read_table(spark, data_dir, "dump_records"), one_in)
    (Warehouse(spark, output_dir).root / "sample").publish_version(
        lambda path: write_dump_files(sample, path)
    )
    return sample


def unwrap_brand_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the versions from archived API responses and quarantine the invalid responses.

    Returns one row per response and version entry. Responses can be throttled or truncated, even with HTTP 200.
    """
    return catalog_loads.unwrap_responses(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "brand_responses")
    )


def assemble_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and cache a catalog document from each brand's latest response, and return it flattened.

    The API responds per brand, but the loader expects a single document. An existing cache is reused as is.
    """
    warehouse = Warehouse(spark, output_dir)
    documents, responses = (
        read_table(spark, data_dir, name)
        for name in ("catalog_documents", "brand_responses")
    )
    return catalog_loads.assemble_catalog(
        warehouse, documents, responses, warehouse.path("catalog")
    )


def merge_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the catalog table if needed, then upsert the latest snapshot, keeping retired versions.

    Returns one row per version with its merge status. Overwriting the catalog instead would drop
    discontinued cars from the marts.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(CATALOG_VERSIONS):
        warehouse.replace(
            CATALOG_VERSIONS, read_table(spark, data_dir, "catalog_versions")
        )
    catalog_loads.merge_catalog(
        warehouse, get_latest_versions(read_table(spark, data_dir, "catalog_documents"))
    )
    return warehouse.read(CATALOG_VERSIONS)
