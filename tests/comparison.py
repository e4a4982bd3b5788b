"""Helpers for comparing Spark results with DuckDB SQL over the same input tables."""

import io
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carparc.schemas import INPUT_SCHEMAS
from tests.awkward_tables import to_arrow_table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row = next(
                i
                for i, pair in enumerate(zip(actual[name], expected[name]))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} instead of {expected.slice(row, 1).to_pylist()}"
            )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a Spark result matches the reference SQL run over the tables in ``data_dir``."""
    try:
        assert_same_table(result.toArrow(), run_sql(sql, data_dir))
    except AssertionError as error:
        error.add_note(f"over the tables in {data_dir}")
        raise


def assert_matches_sql_on_datasets(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    data_dirs: Sequence[str],
) -> None:
    """Assert that a query matches its reference SQL on each dataset. They are small, so they run concurrently."""
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda data_dir: assert_matches_sql(
                    query(spark, data_dir), sql, data_dir
                ),
                data_dirs,
            )
        )


def rows(frame: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def plan_of(frame: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()


def create_input_df(
    spark: SparkSession, table: str, values: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, using the named input table's schema."""
    return spark.createDataFrame(to_arrow_table(table, values), INPUT_SCHEMAS[table])
