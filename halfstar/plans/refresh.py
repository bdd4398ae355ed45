"""Incremental refresh of a persisted bias model. The result always matches a full refit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.models.bias import SHARED_LAMBDA, fit_item_biases, fit_user_biases
from halfstar.operators.lookup import lookup_join
from halfstar.operators.sizing import limit_task_size
from halfstar.operators.totals import as_totals, compute_rating_totals, roll_up
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.store import VersionedTable
from halfstar.streaming.feed import Feed, validate_events


class IncrementalBiasState:
    """State of an incrementally refreshed bias model, persisted in an output folder.

    The history is stored as totals per (user, movie) pair and per movie. Each batch appends only its new
    events to the recent events table, in one commit. After ``fold_after`` batches, the recent events are
    compacted into the totals and into one sorted table of event ids. Regardless of how many batches came
    before, a batch therefore reads few folders, and only the existing ids within its own id range. Any
    change to the global mean and the movie biases affects every user bias, so each refresh requires one
    scan of the pair totals.
    """

    def __init__(
        self, out: OutputFolder, lam: float = SHARED_LAMBDA, fold_after: int = 16
    ):
        self._pairs = out.table("folded_pair_totals")
        self._items = out.table("folded_movie_totals")
        self._ids = out.table("folded_event_ids")
        self._recent = out.table("recent_events")
        self.model = out.table("biases")
        self.lam = lam
        self.fold_after = fold_after

    def load_history(self, ratings: DataFrame) -> None:
        """Initialize the totals tables from historical ratings, skipping any table that already exists."""
        if not self._pairs.exists():
            with limit_task_size(ratings.sparkSession, ratings.count()):
                self._pairs.replace(
                    compute_rating_totals(
                        validate_events(ratings).accepted, "user_id", "item_id"
                    )
                )
        if not self._items.exists():
            self._items.replace(roll_up(self._pairs.read(), "item_id"))

    def merge(self, events: DataFrame) -> None:
        """Append valid events with an unseen ``event_id``, so the result is independent of batch boundaries."""
        self._fold_if_due()
        new_events = (
            validate_events(events)
            .accepted.select("event_id", "user_id", "item_id", "rating")
            .distinct()
        )
        if self._recent.exists():
            in_batch_range = col("event_id").between(
                *events.agg(F.min("event_id"), F.max("event_id")).first()
            )
            new_events = lookup_join(
                new_events,
                "left_anti",
                event_id=self._merged_ids().filter(in_batch_range),
            )
        self._recent.append(new_events)

    def refresh(self) -> DataFrame:
        """Refit and persist the model on all merged data if it is stale, and return the persisted table."""
        self._fold_if_due()
        events_version = self._recent.version()
        if self.model.has_batch(events_version):
            return self.model.read()
        pair_totals, item_totals = map(self._with_recent, (self._pairs, self._items))
        with scratch_scope(pair_totals.sparkSession), limit_task_size(
            pair_totals.sparkSession, pair_totals.count()
        ):
            refitted_model = fit_user_biases(
                pair_totals, fit_item_biases(item_totals, self.lam), self.lam
            )
            return self.model.replace(
                refitted_model.to_table(), partition_by="term", batch=events_version
            )

    def _fold_if_due(self) -> None:
        """Compact recent events if due. They are truncated last, so an interrupted compaction resumes before other work."""
        if len(self._recent.folders()) <= self.fold_after:
            return
        events_version = self._recent.version()
        compacted_by_table = {
            self._pairs: roll_up(self._with_recent(self._pairs), "user_id", "item_id"),
            self._items: roll_up(self._with_recent(self._items), "item_id"),
            self._ids: self._merged_ids().orderBy("event_id"),
        }
        with limit_task_size(self._pairs.spark, self._with_recent(self._pairs).count()):
            for table, df in compacted_by_table.items():
                if not table.has_batch(events_version):
                    table.replace(df, batch=events_version)
        self._recent.replace(self._recent.read().limit(0))

    def _merged_ids(self) -> DataFrame:
        recent_ids = self._recent.read().select("event_id")
        return (
            recent_ids.unionByName(self._ids.read())
            if self._ids.exists()
            else recent_ids
        )

    def _with_recent(self, table: VersionedTable) -> DataFrame:
        totals = table.read()
        if not self._recent.exists():
            return totals
        return totals.unionByName(
            as_totals(self._recent.read()).select(*totals.columns)
        )


def refresh_biases(
    history: DataFrame, feed: Feed, out: OutputFolder, lam: float = SHARED_LAMBDA
) -> DataFrame:
    """Update the model in ``out`` from the feed and return it. A continuous feed refreshes it after each micro-batch."""
    state = IncrementalBiasState(out, lam)
    state.load_history(history)

    def process_batch(events: DataFrame, _: int) -> None:
        state.merge(events)
        if feed.interval:
            state.refresh()

    feed.run(out, "merged_events", process_batch, drop_repeats=False)
    return state.refresh()
