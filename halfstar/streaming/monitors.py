"""Tables updated incrementally from the rating feed. Each job returns its table once it has caught up.

Aggregates are stored as counts and sums. Each micro-batch is aggregated the same way and added to the
matching rows, so late events count toward the correct day however late they are. :func:`read_metrics`
derives the monitoring metrics from the aggregates at any time, including while the job is running.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, unix_seconds

from halfstar.functions.dates import utc_date
from halfstar.functions.literals import double_literal
from halfstar.models.bias import SHARED_LAMBDA, BiasModel, regularized_mean
from halfstar.operators.features import by_genre, enrich_with_movies
from halfstar.operators.totals import (
    centered_sum,
    select_count_and_mean,
    mean_rating,
    compute_global_mean,
    compute_rating_totals,
    roll_up,
)
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.store import VersionedTable
from halfstar.sources.tables import SCHEMAS, create_literal_df
from halfstar.streaming.feed import Feed, validate_events

_GENRE_DAY_KEYS = ["rate_date", "genre"]


def ingest_feed(feed: Feed, movies_df: DataFrame, out: OutputFolder) -> DataFrame:
    """Append deduplicated valid events to ``events``, with title and genres, and invalid ones to ``rejected_events``."""
    events_table = out.table("events")
    quarantine_table = out.table("rejected_events")

    def enrich_valid_events(events_df: DataFrame) -> DataFrame:
        return enrich_with_movies(
            validate_events(events_df).accepted.drop("logged_at"), movies_df
        )

    def append_batch(events_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(validate_events(events_df).rejected, batch_id)
        events_table.append(enrich_valid_events(events_df), batch_id)

    feed.run(out, "events", append_batch)
    return (
        events_table.read()
        if events_table.exists()
        else enrich_valid_events(_empty_events_df(out))
    )


def track_item_biases(
    feed: Feed, out: OutputFolder, lam: float = SHARED_LAMBDA
) -> DataFrame:
    """Incrementally update ``item_totals`` and return each movie's rating count, mean and bias.

    Every bias depends on the global mean, so biases are computed at read time, using the ``lam`` stored alongside
    the totals.
    """
    lambda_table = _get_lambda_table(out.table("item_totals"))
    if not lambda_table.exists() or lambda_table.read().first().lam != lam:
        lambda_table.replace(create_literal_df(out.spark, [(lam,)], "lam double"))
    totals = _update_running_totals(
        feed,
        out,
        "item_totals",
        ["item_id"],
        lambda events_df: compute_rating_totals(events_df, "item_id"),
    )
    return _compute_item_biases(totals, lam)


def track_daily_genre_stats(
    feed: Feed, movies_df: DataFrame, out: OutputFolder
) -> DataFrame:
    """Incrementally update ``genre_days`` and return the rating count and mean per genre and rating date."""

    def aggregate_batch(events_df: DataFrame) -> DataFrame:
        movie_totals_df = compute_rating_totals(
            events_df, "item_id", utc_date(col("ts")).alias("rate_date")
        )
        return roll_up(
            by_genre(
                enrich_with_movies(
                    movie_totals_df, movies_df.select("item_id", "genres")
                )
            ),
            *_GENRE_DAY_KEYS,
        )

    return _compute_genre_means(
        _update_running_totals(
            feed, out, "genre_days", _GENRE_DAY_KEYS, aggregate_batch
        )
    )


def track_daily_error(feed: Feed, model: BiasModel, out: OutputFolder) -> DataFrame:
    """Incrementally update ``daily_error`` and return the model's coverage and RMSE per log date.

    Rising RMSE or falling coverage (``n_scored`` / ``n_events``) indicates that the model needs retraining.
    """

    def aggregate_batch(events_df: DataFrame) -> DataFrame:
        error = col("rating") - col("prediction")
        grouped_by_date = model.predict(events_df).groupBy(
            utc_date(unix_seconds("logged_at")).alias("log_date")
        )
        return grouped_by_date.agg(
            count("*").alias("n_events"),
            count(error).alias("n_scored"),
            F.sum(error * error).alias("squares"),
        )

    return _compute_daily_rmse(
        _update_running_totals(feed, out, "daily_error", ["log_date"], aggregate_batch)
    )


def read_metrics(table: VersionedTable) -> DataFrame:
    """Compute a monitor's metrics from its totals table as of the latest batch. Other tables are returned unchanged."""
    lambda_table = _get_lambda_table(table)
    item_biases_fn = partial(
        _compute_item_biases,
        lam=lambda_table.read().first().lam if lambda_table.exists() else SHARED_LAMBDA,
    )
    metric_fns = {
        "item_totals": item_biases_fn,
        "genre_days": _compute_genre_means,
        "daily_error": _compute_daily_rmse,
    }
    metric_fn = metric_fns.get(table.path.rpartition("/")[2])
    return metric_fn(table.read()) if metric_fn else table.read()


def _get_lambda_table(totals: VersionedTable) -> VersionedTable:
    return VersionedTable(totals.spark, f"{totals.path}_lambda")


def _compute_item_biases(totals: DataFrame, lam: float) -> DataFrame:
    bias = regularized_mean(
        centered_sum(double_literal(compute_global_mean(totals)[0])), "n_ratings", lam
    )
    return totals.select("item_id", "n_ratings", mean_rating(), bias.alias("b_i"))


def _compute_genre_means(totals: DataFrame) -> DataFrame:
    return select_count_and_mean(totals, *_GENRE_DAY_KEYS)


def _compute_daily_rmse(days: DataFrame) -> DataFrame:
    return days.select(
        "log_date",
        "n_events",
        "n_scored",
        sqrt(try_divide("squares", "n_scored")).alias("rmse"),
    )


def _update_running_totals(
    feed: Feed,
    out: OutputFolder,
    table_name: str,
    keys: list[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate each micro-batch's valid events, add the result to the named table, and return its rows."""
    table = out.keyed_table(table_name, *keys)
    feed.run(
        out,
        table_name,
        lambda events_df, batch_id: table.add(
            aggregate_fn(validate_events(events_df).accepted), batch_id
        ),
    )
    return table.read() if table.exists() else aggregate_fn(_empty_events_df(out))


def _empty_events_df(out: OutputFolder) -> DataFrame:
    return create_literal_df(out.spark, [], SCHEMAS["rating_feed"])
