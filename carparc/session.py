"""Spark session tuned for these jobs. The settings do not affect job results."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each task writes only a few month partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Sketches per state or model are small; keep them in a hash map instead of using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Names are already ASCII when upper-cased, so skip loading the ICU tables, which takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Jobs share most of their generated code, and cached classes avoid recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("carparc").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
