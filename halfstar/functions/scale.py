"""The rating scale, with validation and conversion helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Valid ratings: 0.5 to 5 stars in half-star steps.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def is_valid_rating(rating: Column) -> Column:
    """Return whether the rating is in ``RATING_SCALE``. The result is never null."""
    return rating.isNotNull() & rating.isin(*RATING_SCALE)


def format_rating(rating: Column) -> Column:
    """Format a rating as a string with one decimal place, such as ``4.0``."""
    return rating.cast("decimal(2,1)").cast("string")


def to_half_stars(rating: Column) -> Column:
    """Convert a valid rating to an integer from 1 to 10."""
    return (rating * lit(2)).cast("int")
