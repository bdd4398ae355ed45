"""Tests for row numbering and top-N selection."""

from pyspark.sql.functions import col, desc

from halfstar.operators.ranking import (
    top_n_rows,
    with_chart_position,
    top_n_with_ties,
    with_position,
)
from halfstar.session import settings
from tests.support import assert_same_rows


def test_positions_are_consecutive_across_partitions(spark):
    shuffled_df = spark.range(5_000, numPartitions=7).select(
        (col("id") * 1_237 % 5_000).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_position(shuffled_df, desc("value"))
    assert len(ranked_df.inputFiles()) > 1
    assert_same_rows(ranked_df, [(value, 5_000 - value) for value in range(5_000)])


def test_chart_position_breaks_ties_by_code_point_with_nulls_last(table):
    df = table(
        "genre string, n int",
        [(None, 1), ("a", 1), ("B", 1), ("A", 2), ("\U0001f3ac", 1), ("\uff21", 1)],
    )
    ordered_df = with_chart_position(df, "genre", "n").orderBy("position")
    assert [row.genre for row in ordered_df.collect()] == [
        "B",
        "a",
        "\uff21",
        "\U0001f3ac",
        None,
        "A",
    ]


def test_top_n_with_ties_keeps_ties_and_top_n_rows_truncates(table):
    means_df = table(
        "name string, mean double",
        [("a", 5.0), ("b", 4.0), ("c", 4.0), ("d", 3.0), ("e", None)],
    )
    assert_same_rows(
        top_n_with_ties(means_df, "mean", 2),
        [("a", 5.0, 1), ("b", 4.0, 2), ("c", 4.0, 2)],
    )
    assert_same_rows(top_n_with_ties(means_df, "mean", 1, lowest=True), [("d", 3.0, 1)])
    assert_same_rows(
        top_n_rows(means_df, 2, desc("mean"), "name"), [(1, "a", 5.0), (2, "b", 4.0)]
    )
