"""Load the catalog and the brand aliases into the warehouse."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from carparc.models.catalog import merge_versions
from carparc.operators.scratch import materialize
from carparc.sources.catalog import (
    flatten_catalog,
    get_latest_catalog,
    get_latest_versions,
    explode_brands,
    nest_catalog,
    parse_documents,
    read_catalog_files,
    write_catalog_file,
)
from carparc.sources.files import Folder
from carparc.sources.responses import (
    ENTRY_COLUMNS,
    calls_and_lists,
    latest_per_brand,
    parse_once,
    response_entries,
    unusable_responses,
    usable_responses,
)
from carparc.sources.warehouse import Warehouse, WriteResult

log = logging.getLogger(__name__)

BRAND_ALIASES = "brand_aliases"
CATALOG_VERSIONS = "catalog_versions"
UNREADABLE_DOCUMENTS = "unreadable_documents"
UNANSWERED_BRANDS = "unanswered_brands"
RESPONSE_QUARANTINE = "response_quarantine"

MERGE_STATUSES = ("inserted", "updated", "unchanged", "retired")


def load_aliases(warehouse: Warehouse, aliases: DataFrame) -> WriteResult:
    """Overwrite the alias table with the given aliases, unmodified."""
    write_result = warehouse.replace(BRAND_ALIASES, aliases)
    log.info("stored %d aliases", write_result.rows)
    return write_result


def load_catalog(warehouse: Warehouse, documents: DataFrame) -> WriteResult:
    """Overwrite the landed catalog with the latest parseable snapshot and record the malformed documents."""
    parsed = materialize(parse_documents(documents), "documents")
    malformed = parsed.filter("NOT readable").select("document_id", "fetched_at")
    malformed_result = warehouse.replace(UNREADABLE_DOCUMENTS, malformed)
    if malformed_result.rows:
        log.warning(
            "%d catalog documents are unreadable; see %s",
            malformed_result.rows,
            UNREADABLE_DOCUMENTS,
        )
    catalog_result = warehouse.replace(
        CATALOG_VERSIONS, flatten_catalog(get_latest_catalog(parsed))
    )
    log.info("landed %d catalog versions", catalog_result.rows)
    if not catalog_result.rows:
        log.warning("the catalog is empty, so no vehicle will count as a car")
    return catalog_result


def merge_catalog(warehouse: Warehouse, snapshot: DataFrame) -> dict[str, int]:
    """Upsert a flattened snapshot into the landed catalog and return the version count per merge status."""
    observation = Observation()
    merged = merge_versions(warehouse.read(CATALOG_VERSIONS), snapshot)
    status_counts = [
        count_if(col("status") == status).alias(status) for status in MERGE_STATUSES
    ]
    warehouse.replace(CATALOG_VERSIONS, merged.observe(observation, *status_counts))
    log.info("merged the catalog: %s", observation.get)
    return observation.get


def unwrap_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Quarantine invalid responses with their rejection reason and return the versions in the valid ones."""
    parsed = parse_once(responses)
    quarantine_result = warehouse.replace(
        RESPONSE_QUARANTINE, unusable_responses(parsed)
    )
    log.info("quarantined %d responses", quarantine_result.rows)
    return response_entries(usable_responses(parsed)).select(*ENTRY_COLUMNS)


def assemble_catalog(
    warehouse: Warehouse, documents: DataFrame, responses: DataFrame, cache_dir: str
) -> DataFrame:
    """Return the flattened catalog cached in ``cache_dir``, building it first on a cache miss.

    Each brand in the latest parseable document is joined to the versions in its latest valid
    response. Brands without a valid response are written to a separate table.
    """
    if Folder(warehouse.spark, cache_dir).exists():
        log.info("reusing the catalog cached in %s", cache_dir)
    else:
        calls, version_lists = calls_and_lists(responses)
        latest_versions = (
            latest_per_brand(calls)
            .join(version_lists, "digest")
            .select("marca_codigo", "versions")
        )
        brands = explode_brands(get_latest_catalog(parse_documents(documents)))
        brands = materialize(
            brands.join(latest_versions, "marca_codigo", "left"), "brand-lists"
        )
        unmatched_brands = (
            brands.filter("versions IS NULL").select("marca_codigo").distinct()
        )
        unmatched_result = warehouse.replace(UNANSWERED_BRANDS, unmatched_brands)
        if unmatched_result.rows:
            log.warning(
                "%d listed brands have no usable answer; see %s",
                unmatched_result.rows,
                UNANSWERED_BRANDS,
            )
        write_catalog_file(nest_catalog(brands), cache_dir)
    return get_latest_versions(read_catalog_files(warehouse.spark, cache_dir))
