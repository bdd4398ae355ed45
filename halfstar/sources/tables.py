"""Schemas and readers for the Parquet tables of a rating service."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.store import VersionedTable

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

_RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "probe_ratings": _RATING_SCHEMA,
    "rating_feed": f"event_id bigint, {_RATING_SCHEMA}, logged_at timestamp",
    "movies": "item_id bigint, title string, genres string",
    "rating_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "rating_lines": "line_id bigint, raw_line string",
    "movie_lines": "line_id bigint, raw_line string",
    "triplet_lines": "file_id bigint, line_no bigint, raw_line string",
    "prediction_lines": "file_id bigint, line_no bigint, raw_line string",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "item_id bigint, features array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_input(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read plain Parquet or a versioned table and conform it to the named schema.

    A missing column raises an error, whereas reading with a declared schema would fill it with nulls.
    """
    table = VersionedTable(spark, path)
    df = table.read() if table.exists() else spark.read.parquet(path)
    schema = StructType.fromDDL(SCHEMAS[schema_name])
    return df.select(*schema.names).to(schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with known size statistics from literal rows, such as labels or a parameter grid."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
