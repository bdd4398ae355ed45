"""Staging tables for jobs that shuffle a corpus several times."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from halfstar.operators.sizing import estimated_bytes
from halfstar.session import settings
from halfstar.sources.scratch import materialize, new_scratch_path, scratch_scope

# By default Parquet checks the row group size only every 100 rows, which is too infrequent for multi-megabyte rows.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BLOOM_FILTER_WORDS = 2**18


def stage(rows: DataFrame, wide_rows: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and immediately clean up the upstream shuffle files."""
    with settings(rows.sparkSession, _get_write_conf(wide_rows)):
        return materialize(rows)


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], wide_rows: bool = False
) -> DataFrame:
    """Materialize the result of ``build`` like :func:`stage`, then delete the intermediate tables it staged."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = build()
        with settings(spark, _get_write_conf(wide_rows)):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_write_conf(wide_rows: bool) -> dict[str, str]:
    parquet_conf = (
        WIDE_ROW_OPTIONS | {"spark.sql.parquet.compression.codec": "zstd"}
        if wide_rows
        else {}
    )
    return _SHUFFLE_CLEANUP_CONF | parquet_conf


def coalesce_by_source_size(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to one partition per megabyte of the materialized ``source``, and at least one per core.

    The session's partition count is tuned for the full corpus. Iterating over a much smaller table would be
    dominated by task startup overhead and small files.
    """
    megabytes = min(estimated_bytes(source) // 1024**2, 2**31 - 1)
    return rows.coalesce(
        max(rows.sparkSession.sparkContext.defaultParallelism, megabytes)
    )


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter out most non-matching rows before a join on the 64-bit hash ``key``.

    The keys in ``keys_df`` populate a broadcast Bloom filter of at most 2^18 words. There are no false negatives,
    but the false positive rate grows with the number of keys.
    """
    return _join_bitmap(rows, _build_bitmap(keys_df, key), key, "left_semi")


def deduplicate_by_hash(staged_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a materialized table of wide rows on the 64-bit hash ``key``.

    Only rows with a potentially duplicated key are shuffled and rewritten. The rest are read in place.
    """
    duplicate_bitmap = stage(
        _build_bitmap(staged_df.groupBy(key).count().filter(col("count") > 1), key)
    )
    deduplicated_df = stage(
        _join_bitmap(staged_df, duplicate_bitmap, key, "left_semi").dropDuplicates(
            [key]
        ),
        wide_rows=True,
    )
    return _join_bitmap(staged_df, duplicate_bitmap, key, "left_anti").unionByName(
        deduplicated_df
    )


def _build_bitmap(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(_bitmap_word_index(key).alias("_word")).agg(
        bit_or(_bitmap_bit_mask(key)).alias("_bits")
    )


def _join_bitmap(rows: DataFrame, bitmap: DataFrame, key: str, how: str) -> DataFrame:
    is_bit_set = (_bitmap_word_index(key) == col("_word")) & (
        col("_bits").bitwiseAND(_bitmap_bit_mask(key)) != 0
    )
    return rows.join(broadcast(bitmap), is_bit_set, how)


def _bitmap_word_index(key: str) -> Column:
    return pmod(shiftright(key, 6), lit(_BLOOM_FILTER_WORDS))


def _bitmap_bit_mask(key: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key, lit(64)).cast("int")
    )
