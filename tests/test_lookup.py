"""Tests that lookup joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id, when

from halfstar.operators import lookup as lookups
from halfstar.operators.lookup import find_hot_keys, lookup_join
from halfstar.operators.sizing import will_broadcast
from halfstar.session import settings
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical and a sixth have a null join key."""
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 997)
    return spark.range(24_000, numPartitions=24).select(
        lit("row").alias("payload"), join_key.alias("item_id")
    )


@pytest.fixture
def names(spark):
    return spark.range(500).select(
        col("id").alias("item_id"), col("id").cast("string").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, without_broadcasts, how):
    actual_df = lookup_join(skewed, how, item_id=names)
    assert actual_df.columns[:2] == ["payload", "item_id"]
    assert_same_rows(
        actual_df, skewed.join(names, "item_id", how).select(*actual_df.columns)
    )


def test_hot_key_is_distributed_across_partitions(
    spark, skewed, names, without_broadcasts
):
    def get_max_partition_size(df):
        return max(
            size
            for _, size in df.groupBy(spark_partition_id())
            .agg(count("payload"))
            .collect()
        )

    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 24},
    ):
        assert get_max_partition_size(skewed.join(names, "item_id", "left")) >= 8_000
        assert get_max_partition_size(lookup_join(skewed, item_id=names)) < 3_000


def test_only_frequent_keys_are_hot(skewed):
    salt_counts = find_hot_keys(skewed, ["item_id"])["item_id"].ways
    assert set(salt_counts) == {7, None}
    assert salt_counts[7] == 2 * salt_counts[None]


@pytest.mark.parametrize("partitions", [8, 20_000])
@pytest.mark.parametrize("size", [0, 50, 300_000])
def test_unique_column_has_no_hot_keys(spark, partitions, size):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert not find_hot_keys(spark.range(size), ["id"])["id"].ways


def test_replication_is_bounded_by_small_multiple_of_partition_count(spark, names):
    zipf_df = spark.range(500_000).select(
        floor(F.pow(500, col("id") / 500_000)).alias("item_id")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        hot_keys = find_hot_keys(zipf_df, ["item_id"])["item_id"]
    assert 150 < len(hot_keys.ways) < 170
    assert 20_000 < hot_keys.replicate(names).count() < 10 * 20_000


def test_broadcast_depends_on_size(spark, names):
    assert will_broadcast(names)
    assert not will_broadcast(spark.range(10**9))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_small_input_with_large_lookup_table_matches_plain_join(
    spark, table, names, how
):
    df = table("item_id bigint", [(7,), (7,), (None,), (9_999,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        assert will_broadcast(df) and not will_broadcast(names)
        assert_same_rows(
            lookup_join(df, how, item_id=names), df.join(names, "item_id", how)
        )


def test_lookup_supports_additional_join_keys(table, without_broadcasts):
    df = table("fold int, item_id bigint", [(0, 1), (1, 1), (2, 1)])
    lookup_df = table(
        "fold int, item_id bigint, value string", [(0, 1, "a"), (1, 1, "b")]
    )
    assert_same_rows(
        lookup_join(df, "left", ["fold"], item_id=lookup_df),
        [(0, 1, "a"), (1, 1, "b"), (2, 1, None)],
    )


def test_stored_ratings_are_sketched_once_across_lookups(
    skewed, names, out, without_broadcasts, monkeypatch
):
    ratings_df = skewed.withColumn("user_id", lit(1))
    sketched_keys = []
    original_commonest = lookups._commonest
    expected = find_hot_keys(ratings_df, ["item_id"])

    def spy_commonest(df, keys, limit):
        sketched_keys.extend(keys)
        return original_commonest(df, keys, limit)

    monkeypatch.setattr(lookups, "_commonest", spy_commonest)
    out.make("ratings", lambda: ratings_df)
    stored_df = out.table("ratings").read()
    assert find_hot_keys(stored_df.filter("user_id = 1"), ["item_id"]) == expected
    for how in ("inner", "left_anti"):
        assert (
            lookup_join(stored_df, how, item_id=names).count()
            == ratings_df.join(names, "item_id", how).count()
        )
    assert sketched_keys == ["user_id", "item_id"]
