"""The command line. Its exit status is 1 if a data test has failed, 2 if the job could not run, and else 0."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from carparc.learning import queries as learning
from carparc.matching import queries as matching
from carparc.models import queries as models
from carparc.plans import queries as plans
from carparc.plans.fleet_loads import quarantine_records
from carparc.plans.mart_builds import (
    RulesMismatch,
    refresh_marts,
    run_mart_tests,
    stored_layers,
    stored_rules,
)
from carparc.plans.monthly import (
    DUMP_SOURCES,
    LOOKUPS,
    STAGES,
    read_delivery,
    reload_lookup,
    run_monthly_build,
)
from carparc.quality import queries as quality
from carparc.quality.dump_checks import profile_dump_files
from carparc.quality.mart_tests import MartTestResult
from carparc.reports import queries as reports
from carparc.rules import REVISED, STANDARD, Rules
from carparc.session import get_spark
from carparc.sources.dump_files import write_dump_files
from carparc.sources.dump_records import sample_records
from carparc.sources.files import Folder
from carparc.sources.warehouse import Warehouse
from carparc.streaming.jobs import STREAMS, start_job

log = logging.getLogger(__name__)

RULES = {"standard": STANDARD, "revised": REVISED}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every function of the packages' ``queries`` modules, by name."""
    return {
        name: function
        for module in (models, plans, quality, matching, reports, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


def _show_test_results(tests: MartTestResult, rows: int) -> int:
    tests.report.orderBy("passed", *tests.report.columns).show(rows, truncate=False)
    return 0 if tests.passed else 1


def _deliver(result: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _read_records(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_delivery(spark, options.source, options.dump, options.months)


def _resolve_rules(spark: SparkSession, options: argparse.Namespace) -> Rules:
    return RULES.get(options.rules) or stored_rules(Warehouse(spark, options.output))


def build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the monthly job, or resume it where it stopped."""
    result = run_monthly_build(
        spark,
        options.months,
        options.source,
        options.output,
        dump=options.dump,
        by_header=options.by_header,
        keep_other_months=options.keep_other_months,
        rules=_resolve_rules(spark, options),
        retry_wait=options.retry_wait,
        stop_after=options.stop_after,
    )
    return _show_test_results(result.tests, options.rows) if result.tests else 0


def refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Land a new or corrected delivery, rebuild only its months in the marts and run the data tests."""
    warehouse = Warehouse(spark, options.output)
    layers = stored_layers(warehouse, _resolve_rules(spark, options))
    refresh_marts(
        warehouse,
        _read_records(spark, options),
        layers.aliases,
        layers.catalog,
        layers.rules,
        options.by_header,
    )
    return check(spark, options)


def reload(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load only the edited alias list, or only the catalog, then update both marts and run the data tests."""
    return _show_test_results(
        reload_lookup(spark, options.lookup, options.source, options.output),
        options.rows,
    )


def quarantine(spark: SparkSession, options: argparse.Namespace) -> int:
    """Store the records of a delivery that a load drops, and count them by file and reason."""
    rejected = quarantine_records(
        Warehouse(spark, options.output), _read_records(spark, options)
    )
    rejected.groupBy("file_name", "reason").count().orderBy("file_name", "reason").show(
        options.rows, truncate=False
    )
    return 0


def stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Keep a table current from the Parquet files that arrive in a folder."""
    warehouse = Warehouse(spark, options.output)
    lookups = options.lookups or options.output
    job = start_job(
        options.name,
        options.inbox,
        warehouse,
        lookups,
        _resolve_rules(spark, options),
        options.interval,
    )
    job.awaitTermination()
    return 0


def profile(spark: SparkSession, options: argparse.Namespace) -> int:
    """Describe dump files before they are loaded."""
    found = profile_dump_files(spark, options.folder, options.months)
    found.sizes.orderBy("file_name").show(options.rows, truncate=False)
    return _deliver(found.sections.orderBy("file_name", "section", "n"), options)


def sample(spark: SparkSession, options: argparse.Namespace) -> int:
    """Cut every Nth record of the dump into the source's sample folder."""
    chosen = sample_records(_read_records(spark, options), options.one_in)
    (Folder(spark, options.source) / "sample").publish_version(
        lambda path: write_dump_files(chosen, path)
    )
    return 0


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the data tests on the stored marts."""
    warehouse = Warehouse(spark, options.output)
    return _show_test_results(
        run_mart_tests(
            warehouse, stored_layers(warehouse).months, _resolve_rules(spark, options)
        ),
        options.rows,
    )


def superseded(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the folders of replaced or failed writes. They can be expired while no job is running."""
    warehouse = Warehouse(spark, options.output)
    for table in warehouse.tables():
        for folder in warehouse.superseded_folders(table):
            print(folder)
    return 0


def sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run Spark SQL over the stored tables and the views between them."""
    warehouse = Warehouse(spark, options.output)
    for table in warehouse.tables():
        warehouse.read(table).createOrReplaceTempView(table)
    stored_layers(warehouse, _resolve_rules(spark, options)).create_views()
    return _deliver(spark.sql(options.statement), options)


def query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query over a folder of input tables, or over the monthly job's output."""
    function = discover_queries()[options.name]
    stores_tables = "output_dir" in inspect.signature(function).parameters
    return _deliver(
        function(
            spark,
            options.data,
            **({"output_dir": options.output} if stores_tables else {}),
        ),
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    shown, saved, ruled, delivered, chosen, stored = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    shown.add_argument("--rows", type=int, default=50, help="how many rows to print")
    saved.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    ruled.add_argument(
        "--rules",
        choices=RULES,
        help="default: those of the stored marts, or else standard",
    )
    delivered.add_argument(
        "--months", nargs="+", metavar="LABEL", help="such as abril_2026; default: all"
    )
    chosen.add_argument("source", help="the folder with the delivered files")
    chosen.add_argument(
        "--dump",
        choices=DUMP_SOURCES,
        default="dumps",
        help="the subfolder to read the dump from",
    )
    stored.add_argument("output", help="the folder with the tables")

    parser = argparse.ArgumentParser(
        prog="carparc", description="The registered car fleet, as Spark jobs."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        function: Callable[..., int], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__, help=function.__doc__, parents=parents
        )
        added.set_defaults(run=function)
        return added

    monthly = command(build, chosen, stored, delivered, ruled, shown)
    monthly.add_argument(
        "--keep-other-months",
        action="store_true",
        help="keep months that were landed earlier",
    )
    monthly.add_argument("--retry-wait", type=float, default=300, metavar="SECONDS")
    monthly.add_argument("--stop-after", choices=STAGES)
    for loading in (monthly, command(refresh, chosen, stored, delivered, ruled, shown)):
        loading.add_argument(
            "--by-header",
            action="store_true",
            help="find the dump's columns by their names",
        )
    reloading = command(reload, shown)
    reloading.add_argument("lookup", choices=LOOKUPS)
    reloading.add_argument("source", help="the folder with the delivered files")
    reloading.add_argument("output", help="the folder with the tables")
    command(quarantine, chosen, stored, delivered, shown)
    command(profile, delivered, shown, saved).add_argument(
        "folder", help="a dump file, or a folder of them"
    )
    command(sample, chosen, delivered).add_argument(
        "--one-in", type=int, default=300, metavar="N"
    )
    command(check, stored, ruled, shown)
    command(superseded, stored)
    command(sql, stored, ruled, shown, saved).add_argument("statement")
    following = command(stream, ruled)
    following.add_argument("name", choices=STREAMS)
    following.add_argument("inbox", help="the folder in which the files arrive")
    following.add_argument(
        "output", help="the folder for the stream's table and checkpoint"
    )
    following.add_argument(
        "--lookups",
        metavar="FOLDER",
        help="where alias list and catalog are; default: output",
    )
    following.add_argument(
        "--interval",
        help='such as "1 minute"; without one, the stream ends once it has caught up',
    )
    named = command(query, shown, saved)
    named.formatter_class = argparse.RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name}: {run.__doc__.splitlines()[0]}"
        for name, run in discover_queries().items()
    )
    named.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those listed below",
    )
    named.add_argument("data", help="the folder with the input tables")
    named.add_argument(
        "--output",
        metavar="FOLDER",
        help="where to keep the tables and models that the query stores",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carparc").setLevel(logging.INFO)
    try:
        return options.run(get_spark(), options)
    except (FileNotFoundError, RulesMismatch) as refusal:
        log.error("%s", refusal)
    except Exception:
        log.exception("%s has failed", options.run.__name__)
    return 2
