"""Row numbering and top-N operators that avoid sorting a whole table in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
)

from halfstar.functions.literals import lookup_by_index
from halfstar.sources.scratch import materialize


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a bigint ``position`` that numbers all rows from 1 in the given order.

    Rows are range-partitioned, sorted and numbered within each partition. They are materialized to keep
    the partitioning stable, then one row per partition is collected to compute the global offsets.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy("_part").agg(F.min("_row"), count("*")).collect()
    offsets, next_position = {}, 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_position - min_row_id
        next_position += row_count
    return numbered.select(
        *df.columns,
        (col("_row") + lookup_by_index(offsets, col("_part"))).alias("position"),
    )


def with_chart_position(df: DataFrame, label_col: str, metric_col: str) -> DataFrame:
    """Add an int ``position`` that orders categories by ascending metric, then by label with nulls last."""
    ordered = with_position(df, metric_col, asc_nulls_last(label_col))
    return ordered.withColumn("position", col("position").cast("int"))


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order, with an int ``position`` as the first column.

    Each task keeps only its local top rows, so the window processes at most ``n`` rows.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).select(position.alias("position"), *df.columns)
    )


def top_n_with_ties(
    df: DataFrame, metric_col: str, n: int, lowest: bool = False
) -> DataFrame:
    """Return the rows whose ``rank`` by ``metric_col`` is at most ``n``. ``df`` is scanned twice.

    The number of ties is unbounded, so only the top values are ranked and then joined back.
    """
    order_by = asc_nulls_last(metric_col) if lowest else desc_nulls_last(metric_col)
    top_values = df.select(metric_col).orderBy(order_by).limit(n)
    ranks = top_values.withColumn(
        "rank", rank().over(Window.orderBy(order_by))
    ).distinct()
    return df.join(broadcast(ranks), metric_col).select(*df.columns, "rank")


def flag_best_row(grid_points: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``is_best``, true for the first row in the given order. Only for small inputs with one row per grid point."""
    return grid_points.withColumn(
        "is_best", row_number().over(Window.orderBy(*order_by)) == 1
    )
