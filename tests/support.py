"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.tables import SCHEMAS, table_path

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<bigint>": "BIGINT[]"}


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_parquet(path: Path | str, rows: Iterable[Sequence], schema: str) -> None:
    """Write literal rows to a single Parquet file without using Spark."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to a data directory and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(table_path(str(data_dir), name), tables.get(name, []), schema)
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and with a 1e-9 tolerance for doubles."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual_df.dtypes
        ]
        assert columns == list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert_same_rows(actual_df, expected.fetchall())


def stop(*_arguments: object, **_keywords: object) -> None:
    """Raise ``InterruptedError``. Patch this over a job step to simulate a crash at that step."""
    raise InterruptedError("stopped by the test")


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows that differ in other columns."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        str(round(float(value), 6) + 0.0) if isinstance(value, float) else ""
        for value in row
    ]
