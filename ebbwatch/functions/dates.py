"""Strict date parsing and tenure calculation, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.domain import AS_OF

DAYS_PER_YEAR = 365.25

# YYYY-MM-DD with an optional HH:MM:SS. Spark's cast alone would also accept '2015' or '2015-1-2x'.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD[ HH:MM:SS]` as `timestamp_ntz`; null for other formats or invalid dates."""
    text = text.cast("string")
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def is_invalid_date(text: Column) -> Column:
    """Check whether the value is non-null but cannot be parsed as a date."""
    return text.isNotNull() & parse_timestamp(text).isNull()


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def tenure_years(start: Column, as_of: date = AS_OF) -> Column:
    """Convert whole days from `start` to 00:00 on `as_of` to years; negative for later starts."""
    start_date = start.cast("date")
    started_after_midnight = start > start_date.cast("timestamp_ntz")
    days = F.datediff(start_of_day(as_of).cast("date"), start_date)
    return (days - started_after_midnight.cast("int")) / DAYS_PER_YEAR
