"""Tests for scoring and for which model version is served after a better, worse or interrupted retraining run."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, spark_partition_id
from halfstar.models.factors import FactorModel
from halfstar.queries import factors as queries
from halfstar.queries import inputs_sql
from halfstar.session import settings
from halfstar.sources.bucketed import write_bucketed
from halfstar.sources.tables import RATING_COLUMNS
from tests.support import assert_matches_sql, assert_same_rows, stop


def test_bucketed_scoring_avoids_vector_shuffle_and_distributes_hot_key(
    spark, out, without_broadcasts
):
    vectors_df = spark.range(2_000).select(
        "id", array("id", lit(1)).cast("array<float>").alias("features")
    )
    unbucketed_model = FactorModel.from_features(vectors_df, vectors_df, 2)
    users_df, items_df = (
        write_bucketed(df, out.path, df.columns[0], 16).read(spark)
        for df in (unbucketed_model.users, unbucketed_model.items)
    )
    requests_df = spark.range(24_000, numPartitions=6).selectExpr(
        "nullif(id % 2100, 5) AS user_id",
        "if(id % 3 = 0, 7, nullif(id % 2050, 6)) AS item_id",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scored_df = FactorModel(2, users_df, items_df, is_bucketed=True).estimate(
            requests_df
        )
        plan = scored_df._jdf.queryExecution().executedPlan().toString()
        partition_counts = (
            scored_df.groupBy(spark_partition_id()).agg(F.count("estimate")).collect()
        )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["_route", "_route"]
    assert plan.count("SelectedBucketsCount: 16 out of 16") == 2
    assert max(count for _, count in partition_counts) < 3_000
    assert_same_rows(scored_df, unbucketed_model.estimate(requests_df))
    assert not spark.catalog.listTables()


def test_live_and_candidate_models_outperform_their_baselines(spark, small_dir):
    comparison_df = queries.retraining_comparison(spark, small_dir)
    retraining_cte = "later AS (FROM history UNION ALL SELECT user_id, item_id, rating, ts FROM feed)"
    pdf, errors = comparison_df.toPandas(), {}
    for model, source in (("live", "history"), ("candidate", "later")):
        baseline_sql = f"""
            WITH {inputs_sql.HISTORY_CTE}, {inputs_sql.PROBE_CTE}, {inputs_sql.FEED_CTE}, {retraining_cte}, {inputs_sql.biases(source)}
            SELECT probe.*, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS {model}_baseline
            FROM probe LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id), overall"""
        assert_matches_sql(
            comparison_df.select(*RATING_COLUMNS, f"{model}_baseline"),
            baseline_sql,
            small_dir,
        )
        errors[model] = np.linalg.norm(pdf.rating - pdf[f"{model}_prediction"])
        assert errors[model] <= 0.95 * np.linalg.norm(
            pdf.rating - pdf[f"{model}_baseline"]
        )
    assert set(pdf.promoted) == {errors["candidate"] < errors["live"]}
