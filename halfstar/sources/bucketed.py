"""Tables bucketed and sorted by key on disk, so that joins on the key avoid reshuffling them.

Spark only reads bucketing metadata from a catalog. Each read or write therefore registers the directory as a
uniquely named external table and drops it afterwards. Dropping the table leaves the data files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class BucketedTable(NamedTuple):
    """Metadata needed to read a bucketed table in a later session."""

    path: str
    schema: str
    key: str
    buckets: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its bucket spec, so Spark knows it is hash-partitioned by the key."""
        bucket_spec = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets:d} BUCKETS"
        escaped_path = self.path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


def write_bucketed(
    df: DataFrame, base_dir: str, key: str, num_buckets: int
) -> BucketedTable:
    """Write ``df`` to a new subdirectory of ``base_dir``, with one file per bucket."""
    table = BucketedTable(
        f"{base_dir}/{uuid.uuid4().hex}",
        df.schema.toNullable().toDDL(),
        key,
        num_buckets,
    )
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=table.path)
    return table


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
