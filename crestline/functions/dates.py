"""Strict date and timestamp parsers, and calendar arithmetic.

A parser returns null unless the entire string matches its format and is a valid date or time in the
years 1 to 9999. Timestamps have no time zone, and nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    floor,
    last_day,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
    window,
)

from crestline.functions.text import matches_fully

LENIENT_TIMESTAMP_PATTERN = r"\d{4}-\d\d?-\d\d?\s+\d\d?:\d\d?:\d\d?"
STANDARD_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_PER_DAY = 24 * 60 * 60
_NOT_YEAR_ZERO = "(?!0000)"
_MONTH_FIRST_PATTERN = rf"(\d\d?)/(\d\d?)/{_NOT_YEAR_ZERO}(\d{{4}})"


def day_text(time: Column, separator: str = "T") -> Column:
    """Extract the substring before the first ``separator``, without validation."""
    return substring_index(time, separator, 1)


def month_text(date: Column) -> Column:
    """Extract the two month characters from a ``yyyyMMdd`` string, without validation."""
    return substring(date, 5, 2)


def month_number(date: Column) -> Column:
    """Extract the month (1 to 12) from a dash-separated date, without validating other parts."""
    return regexp_extract(date, r"\A[^-]*+-(0?[1-9]|1[0-2])(?:-|\z)", 1).try_cast("int")


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return when(
        matches_fully(text, _NOT_YEAR_ZERO + r"\d{4}-\d\d-\d\d"), text.try_cast("date")
    )


def iso_day(time: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` date before any ``T``, without validating the time of day."""
    return iso_date(day_text(time))


def compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(
        matches_fully(text, _NOT_YEAR_ZERO + r"\d{8}"), iso_text.try_cast("date")
    )


def month_first_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date, with or without zero padding."""
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_first = concat_ws("-", substring_index(text, "/", -1), month_day)
    return when(matches_fully(text, _MONTH_FIRST_PATTERN), year_first.try_cast("date"))


def update_time(text: Column) -> Column:
    """Parse a timestamp as ``M/d/yyyy H:mm`` or ``yyyy-MM-dd HH:mm:ss`` (space or ``T``)."""
    year_first = regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2")
    return (
        when(
            matches_fully(text, _NOT_YEAR_ZERO + r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"),
            text,
        )
        .when(matches_fully(text, _MONTH_FIRST_PATTERN + r" \d\d?:\d\d"), year_first)
        .try_cast("timestamp_ntz")
    )


def loose_time(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s``, with optional zero padding and any whitespace as the separator."""
    return (
        when(matches_fully(text, _NOT_YEAR_ZERO + STANDARD_TIMESTAMP_PATTERN), text)
        .when(
            matches_fully(text, _NOT_YEAR_ZERO + LENIENT_TIMESTAMP_PATTERN),
            regexp_replace(text, r"\s+", " "),
        )
        .try_cast("timestamp_ntz")
    )


def is_month_end(day: Column) -> Column:
    """Check whether ``day`` is the last day of its month, accounting for leap years."""
    return day == last_day(day)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole wall-clock seconds elapsed; ``timestamp_diff`` would apply the session's DST."""
    return (end - start).cast("bigint")


def time_bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing a whole-second ``time``, counted from the epoch."""
    return floor(seconds_between(expr(_EPOCH), time) / bucket_seconds)


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start time of the bucket with the given :func:`time_bucket_index`."""
    return timestamp_add("SECOND", bucket_index * bucket_seconds, expr(_EPOCH))


def interval_start(time: Column, interval_seconds: int) -> Column:
    """Return the start of the midnight-aligned interval containing ``time``.

    ``time`` must not be null. Intervals that divide a day evenly use Spark's tumbling windows,
    which need no calendar arithmetic.
    """
    if interval_seconds < 1:
        raise ValueError(
            f"An interval lasts at least one second, not {interval_seconds}."
        )
    if _SECONDS_PER_DAY % interval_seconds == 0:
        return window(time, f"{interval_seconds} seconds")["start"]
    midnight = time.cast("date").cast("timestamp_ntz")
    elapsed = seconds_between(midnight, time)
    return timestamp_add("SECOND", elapsed - elapsed % interval_seconds, midnight)
