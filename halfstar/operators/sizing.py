"""Broadcast and partitioning decisions based on Spark's size estimates. None of them triggers a job."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import settings, get_shuffle_partitions

# Spark's default minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 * 1024**2
# Target ratings per task, and their approximate size in a file or shuffle.
_TASK_RATINGS = 1_000_000
_TASK_BYTES = 8 * 1024**2


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes for a scan, and overestimates after a join."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to occupy half of the cores. Use before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if estimated_bytes(rows) < num_cores * _SMALLEST_SPLIT_BYTES / 2
        else rows
    )


def choose_num_partitions(table: DataFrame) -> int:
    """Size a repartition that AQE must not coalesce: the session's shuffle partitions, or fewer for a small table."""
    spark = table.sparkSession
    partitions_by_size = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(table) // _SMALLEST_SPLIT_BYTES,
    )
    return min(get_shuffle_partitions(spark), partitions_by_size)


def limit_task_size(
    spark: SparkSession, n_ratings: int
) -> AbstractContextManager[None]:
    """Return a context manager that caps task size, so more ratings produce more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes, which is too coarse for an aggregation that needs many times that in memory.
    """
    num_tasks = n_ratings // _TASK_RATINGS
    conf_overrides = {
        "spark.sql.shuffle.partitions": max(get_shuffle_partitions(spark), num_tasks),
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
    }
    return settings(spark, conf_overrides if num_tasks else {})
