"""Readers for the Parquet input tables, stored as one file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carparc.schemas import INPUT_SCHEMAS
from carparc.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    ``data_dir`` may also be the output folder of the monthly job, in which case the warehouse table is read.

    Raises:
        FileNotFoundError: if the table exists in neither form.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.root.exists(f"{name}.parquet"):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
    return warehouse.read(name).select(StructType.fromDDL(INPUT_SCHEMAS[name]).names)


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the named table from Parquet files arriving in ``input_dir`` or its subfolders."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
