"""The monthly job: ingest the source files, then build and test both marts.

Source directory layout:

    dumps/        the dump files as text, or
    archives/     the same files as zip archives
    sample/       a small sample of the dump, for trial runs
    catalog/      one or more catalog snapshots as JSON
    aliases.csv   the brand aliases
"""

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from carparc.operators.scratch import scratch_scope
from carparc.plans.catalog_loads import load_aliases, load_catalog
from carparc.plans.fleet_loads import load_fleet
from carparc.plans.mart_builds import (
    stored_layers,
    stored_rules,
    stored_test_result,
    update_mart_tests,
    update_marts,
)
from carparc.plans.run_log import RunLog
from carparc.quality.mart_tests import MartTestResult
from carparc.rules import STANDARD, Rules
from carparc.sources.aliases import read_alias_csv
from carparc.sources.catalog import read_catalog_files
from carparc.sources.dump_archives import read_dump_archives
from carparc.sources.dump_files import read_dump_files
from carparc.sources.files import Folder, read_delivered_files
from carparc.sources.warehouse import Warehouse

DUMP_SOURCES = ("dumps", "archives", "sample")
LOOKUPS = ("aliases", "catalog")

# Tasks within a stage run concurrently. A stage starts once all earlier stages have succeeded.
STAGES = {
    "landing": ("load_fleet", "load_catalog"),
    "aliases": ("load_aliases",),
    "models": ("build_marts",),
    "tests": ("test_marts",),
}


@dataclass(frozen=True)
class BuildResult:
    """The output warehouse, the tasks this invocation ran, and the test results (None with ``stop_after``)."""

    warehouse: Warehouse
    tasks_run: tuple[str, ...]
    tests: MartTestResult | None


def read_delivery(
    spark: SparkSession, source_dir: str, dump: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read the records from one of the ``DUMP_SOURCES`` in ``source_dir``. For samples, use the latest version."""
    folder = Folder(spark, source_dir) / dump
    reader = read_dump_archives if dump == "archives" else read_dump_files
    return reader(
        spark, (folder.latest_version() if dump == "sample" else folder).path, months
    )


def _load_lookup_table(warehouse: Warehouse, source_dir: str, lookup: str) -> None:
    if lookup == "aliases":
        load_aliases(
            warehouse, read_alias_csv(warehouse.spark, f"{source_dir}/aliases.csv")
        )
    else:
        load_catalog(
            warehouse, read_catalog_files(warehouse.spark, f"{source_dir}/catalog")
        )


def run_monthly_build(
    spark: SparkSession,
    months: Sequence[str] | None,
    source_dir: str,
    output_dir: str,
    *,
    dump: str = "dumps",
    by_header: bool = False,
    keep_other_months: bool = False,
    rules: Rules = STANDARD,
    retries: int = 2,
    retry_wait: float = 300,
    stop_after: str | None = None,
) -> BuildResult:
    """Ingest the sources, build and test both marts, and register the intermediate layers as views.

    When restarted with the same parameters and files, an unfinished run skips its completed tasks.

    Args:
        months: the month labels to load, or None for all delivered months.
        dump: which of ``DUMP_SOURCES`` to read; use "sample" for a trial run.
        by_header: resolve the dump's columns by header name to tolerate layout changes.
        keep_other_months: keep previously loaded months instead of overwriting the landing table.
            They are rebuilt and retested only if the aliases, the catalog or the rules have changed.
        retry_wait: seconds to wait before retrying a failed task.
        stop_after: one of ``STAGES`` to stop after, for example to inspect the landing tables first.
    """
    if dump not in DUMP_SOURCES:
        raise ValueError(f"dump must be one of {', '.join(DUMP_SOURCES)}")
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
    warehouse = Warehouse(spark, output_dir)

    def ingest_fleet() -> None:
        with scratch_scope(spark):
            records = read_delivery(spark, source_dir, dump, months)
            load_fleet(
                warehouse,
                records,
                by_header=by_header,
                keep_other_months=keep_other_months,
            )

    tasks = {
        "load_fleet": ingest_fleet,
        "load_catalog": lambda: _load_lookup_table(warehouse, source_dir, "catalog"),
        "load_aliases": lambda: _load_lookup_table(warehouse, source_dir, "aliases"),
        "build_marts": lambda: update_marts(warehouse, rules),
        "test_marts": lambda: update_mart_tests(warehouse),
    }
    parameters = (months and sorted(months), dump, by_header, keep_other_months, rules)
    run_log = RunLog(
        warehouse.root / "runs", _compute_fingerprint(spark, source_dir, parameters)
    )

    @inheritable_thread_target(spark)
    def run_task(task_name: str) -> bool:
        return run_log.run_once(task_name, tasks[task_name], retries, retry_wait)

    tasks_run: list[str] = []
    for stage, task_names in STAGES.items():
        with ThreadPoolExecutor(len(task_names)) as pool:
            tasks_run += [
                name
                for name, executed in zip(task_names, pool.map(run_task, task_names))
                if executed
            ]
        if stage == stop_after:
            return BuildResult(warehouse, tuple(tasks_run), None)

    stored_layers(warehouse, rules).create_views()
    run_log.finish()
    return BuildResult(warehouse, tuple(tasks_run), stored_test_result(warehouse))


def reload_lookup(
    spark: SparkSession, lookup: str, source_dir: str, output_dir: str
) -> MartTestResult:
    """Reload only the aliases or the catalog, then refresh and test both marts using their stored rules.

    This is routine maintenance after editing an alias. It does not read the dump or write the landed fleet.
    A reload with no changes triggers no rebuild, and an interrupted reload is safe to rerun.
    """
    if lookup not in LOOKUPS:
        raise ValueError(f"lookup must be one of {', '.join(LOOKUPS)}")
    warehouse = Warehouse(spark, output_dir)
    _load_lookup_table(warehouse, source_dir, lookup)
    update_marts(warehouse, stored_rules(warehouse))
    update_mart_tests(warehouse)
    return stored_test_result(warehouse)


def _compute_fingerprint(
    spark: SparkSession, source_dir: str, parameters: tuple
) -> str:
    """Hash the run parameters and the path, size and modification time of every source file."""
    files = read_delivered_files(
        spark, source_dir, "binaryFile", recursiveFileLookup=True
    )
    metadata_hash = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((parameters, metadata_hash)).encode()).hexdigest()[:16]
