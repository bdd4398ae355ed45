"""Tests that memory-intensive aggregations scale their task count with input size, regardless of session config."""

import pytest
from halfstar.operators import sizing
from halfstar.plans.refresh import IncrementalBiasState
from halfstar.session import settings, get_shuffle_partitions


@pytest.fixture
def ratings(spark, monkeypatch):
    """Yield enough ratings for 20 tasks in a session configured with two shuffle partitions."""
    monkeypatch.setattr(sizing, "_TASK_RATINGS", 100)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield spark.range(2_000).selectExpr(
            "3 * id AS user_id", "id % 7 AS item_id", "3D AS rating", "0L AS ts"
        )
        assert get_shuffle_partitions(spark) == 2


def test_load_history_aggregates_pair_totals_in_bounded_partitions(ratings, out):
    IncrementalBiasState(out).load_history(ratings)
    pair_totals_df = out.table("folded_pair_totals").read()
    assert (len(pair_totals_df.inputFiles()), pair_totals_df.count()) == (20, 2_000)
