"""Process the rating feed in micro-batches with exactly-once semantics.

Spark's checkpoint tracks the processed files and event IDs. On restart, Spark replays the unfinished
batch with the same batch ID, and the output tables skip IDs they have already committed. The
checkpoint is stored in the job's output directory, so it stays in sync with the tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.functions.scale import is_valid_rating
from halfstar.sources import files
from halfstar.sources.delimited import ValidationResult
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import SCHEMAS

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Feed:
    """A streaming source of rating events, read from a landing directory of Parquet files or a single file.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs indefinitely; without one, it processes the
    available data and returns. ``files_per_batch`` limits the size of a micro-batch.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = 1000

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the events as a streaming DataFrame."""
        path = self.path
        if files.is_file(spark, path):
            # The file source requires a directory or a glob, so build a glob that matches only this file.
            parent_dir, _, file_name = path.rpartition("/")
            escaped_name = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", file_name)
            path = f"{parent_dir or '.'}/{{{escaped_name}}}"
        reader = spark.readStream.schema(SCHEMAS["rating_feed"]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default the source skips files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(path)

    def run(
        self,
        out: OutputFolder,
        job_name: str,
        batch_handler: Callable[[DataFrame, int], None],
        drop_repeats: bool = True,
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and its ID, resuming from the job's checkpoint in ``out``.

        An event may be redelivered at any time, so deduplication uses no watermark and keeps every ID in state.
        If the handler tolerates duplicates, pass ``drop_repeats=False`` to avoid that cost.
        """
        spark = out.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                batch_handler(materialize(batch_df, spark), batch_id)

        events_df = self.read(spark)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            (_deduplicate_events(events_df) if drop_repeats else events_df)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", (out / "_checkpoints" / job_name).path)
            .trigger(**trigger)
        )
        query = _start_query(writer, spark)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate by event ID, first within each Arrow batch because streaming deduplication has no map-side step."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["event_id"].unique(), batch["event_id"]))

    return events_df.mapInArrow(
        deduplicate_arrow_batches, events_df.schema
    ).dropDuplicates(["event_id"])


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start the query, using RocksDB instead of the on-heap state store unless the session configures a provider."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def validate_events(events_df: DataFrame) -> ValidationResult:
    """Accept events that have a user ID, an item ID and a valid rating, and reject the rest."""
    reason = (
        when(col("user_id").isNull(), "user_id")
        .when(col("item_id").isNull(), "item_id")
        .when(col("rating").isNull(), "rating")
        .when(~is_valid_rating(col("rating")), "off_scale")
    )
    return ValidationResult(
        events_df.filter(reason.isNull()),
        events_df.withColumn("reason", reason).filter(reason.isNotNull()),
    )
