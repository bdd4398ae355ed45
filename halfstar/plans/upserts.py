"""Idempotent upserts of incoming batches into stored tables. Only changed rows are written, so a replay writes none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from halfstar.sources.delimited import get_latest_movies
from halfstar.sources.keyed import UpsertTable
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.streaming.feed import Feed, validate_events

_MERGE_KEYS = ["user_id", "item_id"]


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie. A null ``ts`` sorts oldest; ties go to the higher rating."""
    latest_df = (
        validate_events(ratings)
        .accepted.groupBy(*_MERGE_KEYS)
        .agg(F.max(_recency_key()).alias("newest"))
    )
    return latest_df.select(*_MERGE_KEYS, "newest.rating", "newest.ts")


def _recency_key() -> Column:
    return struct("ts", "rating")


def merge_ratings(table: UpsertTable, batch: DataFrame) -> None:
    """Upsert a batch in one commit: insert new (user, movie) pairs and update those with a more recent rating."""
    with scratch_scope(batch.sparkSession):
        source_df = materialize(get_latest_ratings(batch))
        target_df = table.rows_for(source_df).select(
            *_MERGE_KEYS, _recency_key().alias("held")
        )
        changes_df = source_df.join(target_df, _MERGE_KEYS, "left").filter(
            col("held").isNull() | (_recency_key() > col("held"))
        )
        table.upsert(changes_df.select(*RATING_COLUMNS))


def maintain_latest_ratings(
    history: DataFrame, feed: Feed, out: OutputFolder
) -> DataFrame:
    """Load the history into ``latest_ratings`` on the first run, upsert the feed into it, and return the table."""
    table = out.keyed_table("latest_ratings", *_MERGE_KEYS)
    if not table.exists():
        table.replace(get_latest_ratings(history))
    feed.run(
        out,
        "latest_ratings",
        lambda events, _: merge_ratings(table, events),
        drop_repeats=False,
    )
    return table.read()


def merge_catalogue(table: UpsertTable, lines: DataFrame) -> DataFrame:
    """Upsert catalogue lines, deduplicated to the highest ``line_id`` per movie.

    Returns the full catalogue with each movie's change type for this batch: ``inserted``, ``updated`` or ``unchanged``.
    """
    attributes = struct("title", "genres")
    source_df = materialize(get_latest_movies(lines, "line_id"))
    target_df = table.rows_for(source_df).select("item_id", attributes.alias("held"))
    change_type = when(col("held").isNull(), "inserted").when(
        attributes != col("held"), "updated"
    )
    classified_df = source_df.join(target_df, "item_id", "left").select(
        *source_df.columns, change_type.alias("change")
    )
    changes_df = materialize(classified_df.filter(col("change").isNotNull()))
    table.upsert(changes_df.drop("change"))
    return (
        table.read()
        .join(changes_df.select("item_id", "change"), "item_id", "left")
        .fillna("unchanged", "change")
    )


def maintain_catalogue(
    movies: DataFrame, lines: DataFrame, out: OutputFolder
) -> DataFrame:
    """Load the movies into ``catalogue`` on the first run, then upsert ``lines`` with :func:`merge_catalogue`."""
    table = out.keyed_table("catalogue", "item_id")
    if not table.exists():
        table.replace(movies)
    return merge_catalogue(table, lines)
