"""Headerless ``::``-separated text: ``user::movie::rating::time`` and ``movie::title::genres``.

The format has no quoting, and a title may hold quotes, backslashes and further separators, so lines
are read as text and cut here rather than by the CSV reader. The parsers take a ``raw_line`` column
and keep all other columns, such as the line's origin.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, max_by, size, struct, when

from halfstar.functions.fields import (
    split_fixed_fields,
    is_blank,
    parse_decimal,
    parse_id,
    split_fields,
)
from halfstar.functions.scale import is_valid_rating
from halfstar.sources.tables import RATING_COLUMNS


class ValidationResult(NamedTuple):
    """Input rows split into ``accepted`` (typed) and ``rejected`` (unchanged, with a ``reason`` column)."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into a ``raw_line`` column. Supports LF, CRLF and CR line endings."""
    return spark.read.schema("raw_line string").text(path)


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Add the four typed columns (null if unparseable) and a ``reason`` naming the first failed check.

    An invalid timestamp does not fail validation, because the models do not need it.
    """
    fields = col("_fields")
    parsers = dict(
        zip(RATING_COLUMNS, (parse_id, parse_id, parse_decimal, parse_id), strict=True)
    )
    typed_df = lines_df.withColumn(
        "_fields", split_fields(col("raw_line"))
    ).withColumns(
        {
            name: parse(get(fields, index))
            for index, (name, parse) in enumerate(parsers.items())
        }
    )
    reason = (
        when(is_blank(col("raw_line")), "empty")
        .when(size(fields) != len(parsers), "field_count")
        .when(col("user_id").isNull(), "user_id")
        .when(col("item_id").isNull(), "item_id")
        .when(col("rating").isNull(), "rating")
        .when(~is_valid_rating(col("rating")), "off_scale")
    )
    return typed_df.withColumn("reason", reason).drop("_fields")


def read_rating_text(spark: SparkSession, path: str) -> ValidationResult:
    """Read rating files permissively: accept any line with four fields, setting unparseable values to null."""
    parsed_df = parse_rating_lines(read_lines(spark, path))
    has_valid_field_count = size(split_fields(col("raw_line"))) == len(RATING_COLUMNS)
    return ValidationResult(
        parsed_df.filter(has_valid_field_count).select(*RATING_COLUMNS),
        parsed_df.filter(~has_valid_field_count).drop(*RATING_COLUMNS),
    )


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``item_id`` (null if unparseable) and the raw ``title`` and ``genres`` (empty if missing)."""
    item_id, title, genres = split_fixed_fields(col("raw_line"), 3)
    return lines_df.withColumns(
        {"item_id": parse_id(item_id), "title": title, "genres": genres}
    )


def read_movie_text(spark: SparkSession, path: str) -> DataFrame:
    """Read movie catalog files, returning one row per line."""
    return parse_movie_lines(read_lines(spark, path)).drop("raw_line")


def get_latest_movies(lines_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Parse movie lines and return the latest record for each valid ID, ordered by ``order_by``."""
    movies_df = parse_movie_lines(lines_df).filter(col("item_id").isNotNull())
    latest_record = max_by(struct("title", "genres"), struct(*order_by)).alias("entry")
    return movies_df.groupBy("item_id").agg(latest_record).select("item_id", "entry.*")
