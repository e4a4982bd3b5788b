"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from carparc.sources.files import Folder

# Smaller than the Parquet default, so a file written by one task can be read by many in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024

_application_folders: dict[tuple[str, str | None], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = (
            Folder(spark, checkpoint_dir or tempfile.gettempdir())
            .new_scratch_folder()
            .path
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir`` that lasts as long as the application or the scope.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created in this context on exit, rather than at application shutdown."""
    with Folder(spark, _get_application_folder(spark)).temporary_folder() as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage and give Spark accurate size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
        ),
        label,
    )
    return materialized, observation.get
