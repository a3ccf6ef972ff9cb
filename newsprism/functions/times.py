"""Timestamp parsing and window arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 window bounds as written by the window job: 2018-08-06T00:30:00.000Z,
# fraction and zone optional (no zone means UTC).
WINDOW_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"

# Article times on the topic: 'yyyy-MM-dd HH:mm:ss', also with a T separator,
# fractional seconds and a trailing Z; always UTC.
# Digits beyond microseconds are cut off.
ARTICLE_TIME_SHAPE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d*)?Z?$"


def parse_window_time(text: Column) -> Column:
    """Window bound text to a timestamp, null when it cannot be read.

    A fraction of a second is brought to six digits first, whatever its length.
    """
    fraction = F.regexp_extract(text, r":\d{2}\.(\d+)", 1)
    padded = F.when(fraction == "", text).otherwise(F.replace(
        text, F.concat(F.lit("."), fraction), F.concat(F.lit("."), F.rpad(fraction, 6, "0"))))
    return F.try_to_timestamp(padded, F.lit(WINDOW_TIME_PATTERN))


def parse_article_time(text: Column) -> Column:
    """Article time text to a UTC timestamp, null when it is not in an accepted form."""
    normalised = F.regexp_replace(text, ARTICLE_TIME_SHAPE, "$1 $2+00:00")
    return F.when(
        text.rlike(ARTICLE_TIME_SHAPE),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
    )


def format_article_time(ts: Column) -> Column:
    """Timestamp to 'yyyy-MM-dd HH:mm:ss' in UTC, fractions of a second dropped."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                            ts.cast("timestamp_ntz")),
                         "yyyy-MM-dd HH:mm:ss")


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def floor_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / 1_000_000).cast("long")
