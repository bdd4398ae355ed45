"""Convert epoch seconds to UTC calendar fields, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, when, year

_SECONDS_PER_DAY = 86_400
# The first second of year 1 and the last second of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def utc_date(seconds: Column) -> Column:
    """Return the UTC date, or null outside years 1 to 9999. The range check catches millisecond timestamps."""
    days = floor(seconds / _SECONDS_PER_DAY).try_cast("int")
    return when(seconds.between(_FIRST_SECOND, _LAST_SECOND), date_from_unix_date(days))


def utc_year(seconds: Column) -> Column:
    """Return the year of :func:`utc_date`."""
    return year(utc_date(seconds))
