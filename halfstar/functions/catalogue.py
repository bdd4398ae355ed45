"""Column expressions for parsing the title and genre strings of the movie catalogue."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, split

# Matches the suffix of a title such as "Name (1994)": one whitespace character and a year in parentheses.
_YEAR_SUFFIX = r"(?s)(?<=.)\s\(([0-9]{4})\)\z"


def strip_release_year(title: Column) -> Column:
    """Remove the trailing year from a title, if present."""
    return regexp_replace(title, _YEAR_SUFFIX, "")


def release_year(title: Column) -> Column:
    """Return the trailing year of a title, or null if it has none."""
    return regexp_extract(title, _YEAR_SUFFIX, 1).try_cast("int")


def split_genres(genres: Column) -> Column:
    """Split a string such as ``Comedy|Drama`` into unmodified labels, keeping empty and duplicate ones."""
    return split(genres, r"\|")
