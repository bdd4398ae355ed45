"""End-to-end job tests covering output tables, resume behavior and prediction accuracy."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import raise_error
from halfstar.operators.splits import train_test_split
from halfstar.plans import exploration
from halfstar.queries import factors as queries
from halfstar.queries import inputs_sql
from halfstar.queries.inputs import read_catalogue, read_history, read_probe
from halfstar.queries.profiles_sql import EXPLORATION_REPORT, FEATURE_SPREAD_SUMMARY
from tests.plain_models import bias_rmse, select_bias_model_lambdas
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stop,
)


def get_table_versions(out):
    """Return the number of commits for each table in the output folder."""
    log_dirs = Path(out.path).rglob("_commits")
    return {
        str(log_dir.parent.relative_to(out.path)): len(list(log_dir.glob("0*")))
        for log_dir in log_dirs
    }


def test_resumed_exploration_writes_only_missing_tables(
    spark, small_dir, out, monkeypatch
):
    ratings_df = read_history(spark, small_dir)
    movies_df = read_catalogue(spark, small_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exploration, "box_statistics", stop)
        exploration.explore(ratings_df, movies_df, out)
    assert "feature_boxes" not in get_table_versions(out)

    unreadable_df = ratings_df.where(
        raise_error("the ratings were scanned again").isNull()
    )
    summary_df = exploration.explore(
        unreadable_df, movies_df, replace(out, resume=True)
    )

    assert list(get_table_versions(out).values()) == [1] * 20
    assert_matches_sql(summary_df, EXPLORATION_REPORT, small_dir)
    assert_matches_sql(
        out.table("feature_boxes").read(), FEATURE_SPREAD_SUMMARY, small_dir
    )
    outlier_counts_df = (
        out.table("feature_boxes")
        .read()
        .where("n_outliers > 0")
        .select("feature", "n_outliers")
    )
    assert_same_rows(
        out.table("feature_outliers").read().groupBy("feature").count(),
        outlier_counts_df,
    )


@pytest.mark.parametrize(
    ("query", "train", "test"),
    [
        (queries.model_hybrid, "train", "test"),
        (queries.final_validation, "history", "probe"),
    ],
)
def test_hybrid_model_outperforms_baseline(spark, small_dir, query, train, test):
    predictions_df = query(spark, small_dir)
    baseline_sql = f"""
        WITH {inputs_sql.HISTORY_CTE}, {inputs_sql.PROBE_CTE}, {inputs_sql.train_test_ctes("history")}, {inputs_sql.biases(train)}
        SELECT user_id, item_id, rating, ts, mu + b_i + b_u AS baseline FROM ({inputs_sql.residuals_sql(test)})"""
    assert_matches_sql(predictions_df.drop("prediction"), baseline_sql, small_dir)
    pdf = predictions_df.toPandas()
    assert np.linalg.norm(pdf.rating - pdf.prediction) <= 0.95 * np.linalg.norm(
        pdf.rating - pdf.baseline
    )
    assert (pdf.groupby(["user_id", "item_id"]).prediction.nunique() == 1).all()


@pytest.mark.parametrize(
    ("query", "is_tuned"), [(queries.full_study, False), (queries.tuned_study, True)]
)
def test_study_bias_rmse_matches_python_reference(
    spark, small_dir, out, monkeypatch, query, is_tuned
):
    monkeypatch.setattr(queries, "new_output", lambda _: out)
    results = query(spark, small_dir).orderBy("model").collect()

    train, test, dev, validation = (
        collect_sorted_rows(out.table(name).read())
        for name in ("train", "test", "dev", "validation")
    )
    lambdas = select_bias_model_lambdas(train, test)
    assert lambdas[-1] != (4.75, 4.75)
    lambdas += [lambdas[-1] if is_tuned else (4.75, 4.75)] * 2
    expected = [bias_rmse(train, test, *pair) for pair in lambdas[:8]] + [
        bias_rmse(dev, validation, *lambdas[8])
    ]
    assert [row.bias_rmse for row in results] == pytest.approx(expected, rel=1e-9)
    assert [row.rmse for row in results[:7]] == pytest.approx(expected[:7], rel=1e-9)
    if is_tuned:
        assert [(row.lam_item, row.lam_user) for row in results] == lambdas
        assert all(row.rmse <= 0.95 * row.bias_rmse for row in results[7:])
