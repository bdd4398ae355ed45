"""Input readers and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.features import filter_valid_ratings
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import RATING_COLUMNS, read_table
from halfstar.streaming.feed import validate_events


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid (on-scale) historical ratings used for profiling and training."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def read_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid (on-scale) probe ratings, a separately collected set used for model evaluation."""
    return filter_valid_ratings(read_table(spark, data_dir, "probe_ratings"))


def read_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that arrived after the history by validating and deduplicating the feed events."""
    events = validate_events(read_table(spark, data_dir, "rating_feed")).accepted
    return events.select("event_id", *RATING_COLUMNS).distinct().drop("event_id")


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies table."""
    return read_table(spark, data_dir, "movies")


def new_output(spark: SparkSession) -> OutputFolder:
    """Create an empty temporary output folder scoped to the Spark application."""
    return OutputFolder(spark, new_scratch_path(spark))
