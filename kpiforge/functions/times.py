"""Timestamp parsing and time arithmetic that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A session time text: YYYY-MM-DD, then T or a space, then HH:MM:SS with an
# optional fraction of one to six digits.  No zone: the time is UTC.
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
SECONDS_PER_DAY = 86400


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO time text as a UTC instant; anything invalid gives null.

    The shape is checked by pattern first, then the text is cast with an explicit
    ``Z`` so the session time zone plays no part.  ``try_cast`` turns impossible
    calendar values (day 31 of November, hour 24) into null instead of failing.
    """
    return F.when(
        text.rlike(ISO_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def duration_minutes(start: Column, end: Column) -> Column:
    """Minutes from start to end, each first cut down to the whole second."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(60.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour that holds an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
