"""Read, write and reshape full catalog snapshots, each stored as one nested JSON document."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from carparc.functions.catalog_json import whole_catalog
from carparc.functions.text import null_if_empty
from carparc.operators.lookups import with_columns_once
from carparc.sources.files import Folder, read_delivered_files


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file at ``path`` as one document row.

    The fetch time and ID come from ``fetched_at=...`` and ``document_id=...`` partition folders,
    falling back to the file's modification time and a hash of its name.
    """
    files = read_delivered_files(spark, path, "text", wholetext=True)
    document_id = (
        col("document_id")
        if "document_id" in files.columns
        else xxhash64("_metadata.file_name")
    )
    fetched_at = col(
        "fetched_at"
        if "fetched_at" in files.columns
        else "_metadata.file_modification_time"
    )
    return files.select(
        document_id.cast("bigint").alias("document_id"),
        fetched_at.cast("timestamp_ntz").alias("fetched_at"),
        col("value").alias("body"),
    )


def write_catalog_file(catalog: DataFrame, path: str) -> None:
    """Atomically write a single-row catalog as a UTF-8 JSON document to a new folder at ``path``."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    folder = Folder(catalog.sparkSession, parent or ".")
    staging_name = f"_draft-{uuid.uuid4().hex}"
    catalog.select("marcas", "modelos").write.json(f"{folder.path}/{staging_name}")
    folder.rename(staging_name, name)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``marcas`` and ``modelos`` from each document, flagging it ``readable`` if it is complete and has both."""
    return with_columns_once(documents, catalog=whole_catalog(col("body"))).selectExpr(
        "document_id",
        "fetched_at",
        "catalog.marcas",
        "catalog.modelos",
        "catalog.marcas IS NOT NULL AND catalog.modelos IS NOT NULL AS readable",
    )


def get_latest_catalog(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched readable document, or an empty DataFrame if there is none."""
    return (
        parsed.filter("readable")
        .orderBy(desc("fetched_at"), desc("document_id"))
        .limit(1)
    )


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Flatten the catalog to one row per version. If a brand code has several names, use the last."""
    version_lists = catalog.select(
        "marcas", explode("modelos").alias("code", "versions")
    )
    brand = try_element_at(
        F.filter("marcas", lambda entry: entry["codigo"] == col("code")), lit(-1)
    )
    return (
        version_lists.select("code", brand["nome"].alias("brand_name"), "versions")
        .select("code", "brand_name", explode("versions").alias("version"))
        .select(
            null_if_empty(col("code")).alias("marca_codigo"),
            null_if_empty(col("brand_name")).alias("marca_nome"),
            null_if_empty(col("version.codigo")).alias("modelo_codigo"),
            null_if_empty(col("version.nome")).alias("modelo_nome"),
        )
    )


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Return the versions from the latest readable document, in the landed catalog schema."""
    return flatten_catalog(get_latest_catalog(parse_documents(documents)))


def explode_brands(catalog: DataFrame) -> DataFrame:
    """Explode ``marcas`` into one row per ``brand``, with its ``position`` and brand code."""
    brands = catalog.select(posexplode("marcas").alias("position", "brand"))
    return brands.withColumn("marca_codigo", col("brand.codigo"))


def nest_catalog(brands: DataFrame) -> DataFrame:
    """Build a single-row nested catalog from ``explode_brands`` rows with an added ``versions`` column.

    The row is the size of one snapshot, regardless of how many responses the version lists were selected from.
    """
    collected = brands.agg(
        sort_array(collect_list(struct("position", "brand", "versions"))).alias(
            "brands"
        )
    )
    with_versions = F.filter("brands", lambda entry: entry["versions"].isNotNull())
    map_entries = transform(
        with_versions, lambda entry: struct(entry["brand"]["codigo"], entry["versions"])
    )
    return collected.select(
        col("brands.brand").alias("marcas"),
        map_from_entries(array_distinct(map_entries)).alias("modelos"),
    )
