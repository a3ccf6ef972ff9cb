"""Closed-window JSON lines written by the window job, read back line by line.

Each line is one JSON object: ``window`` {start, end}, ``region``, ``entity`` and
two arrays paired by position, ``collect_list(sentiment)`` (polarity text) and
``collect_list(url)``. Lines are parsed independently, so a bad line is
quarantined without affecting the rest of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions.packed import polarity_of_field, shortest_decimal_text
from newsprism.functions.strict_json import parse_once
from newsprism.functions.times import parse_window_time

SENTIMENTS_FIELD = "collect_list(sentiment)"
URLS_FIELD = "collect_list(url)"

# Every top-level field is read as raw text so that only a line that is not a
# JSON object counts as corrupt; nested values are parsed one by one below.
_LINE_SCHEMA = (
    "window string, region string, entity string, "
    f"`{SENTIMENTS_FIELD}` string, `{URLS_FIELD}` string"
)

REJECT_REASONS = ("bad_json", "bad_window", "missing_field", "unequal_arrays", "empty_arrays")


def _reason(parsed: Column, start: Column, region: Column, entity: Column,
            sentiments: Column, urls: Column) -> Column:
    return (
        F.when(parsed.isNull(), F.lit("bad_json"))
        .when(start.isNull(), F.lit("bad_window"))
        .when(region.isNull() | entity.isNull() | sentiments.isNull() | urls.isNull(),
              F.lit("missing_field"))
        .when(F.size(sentiments) != F.size(urls), F.lit("unequal_arrays"))
        .when(F.size(urls) == 0, F.lit("empty_arrays"))
    )


def parse_lines(lines: DataFrame, *more: str) -> DataFrame:
    """Parse window lines (batch_id, file, line_no, line) into typed columns.

    Adds window_start, region, entity, sentiments (array<string>), urls
    (array<string>) and reject_reason (null for a usable line). ``more`` names columns to keep.
    """
    out = lines.select(
        "batch_id", "file", "line_no", *more,
        parse_once(F.col("line"), _LINE_SCHEMA).alias("_p"),
    ).select(
        "*", F.from_json(F.col("_p.window"), "start string, end string")["start"].alias("_start"),
    ).select(
        "batch_id", "file", "line_no", *more, "_p",
        parse_window_time(F.col("_start")).alias("window_start"),
        F.col("_p.region").alias("region"),
        F.col("_p.entity").alias("entity"),
        F.from_json(F.col("_p").getField(SENTIMENTS_FIELD), "array<string>").alias("sentiments"),
        F.from_json(F.col("_p").getField(URLS_FIELD), "array<string>").alias("urls"),
    )
    return out.withColumn(
        "reject_reason",
        _reason(F.col("_p"), F.col("window_start"), F.col("region"), F.col("entity"),
                F.col("sentiments"), F.col("urls")),
    ).drop("_p")


def lines_of(windows: DataFrame) -> DataFrame:
    """Closed windows with the fields of a window line; written as JSON, each row is one line."""
    def bound(name: str) -> Column:
        return F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")

    return windows.select(
        F.struct(bound("window_start").alias("start"), bound("window_end").alias("end")
                 ).alias("window"),
        "region", "entity",
        F.transform("mentions", lambda m: shortest_decimal_text(m["sentiment"])
                    ).alias(SENTIMENTS_FIELD),
        F.col("mentions.url").alias(URLS_FIELD))


def unzip_lines(lines: DataFrame) -> DataFrame:
    """One row per array position of every usable line.

    Columns: file, line_no, pos, batch_id, window_start, region, entity, url,
    sentiment. Lines repeated in several files each give rows.
    """
    return rows_of(parse_lines(lines))


def rows_of(parsed: DataFrame) -> DataFrame:
    """The rows that ``unzip_lines`` gives for lines that are parsed already."""
    usable = parsed.where(F.col("reject_reason").isNull())
    pairs = usable.select(
        "file", "line_no", "batch_id", "window_start", "region", "entity",
        F.posexplode(F.arrays_zip(F.col("urls").alias("url"),
                                  F.col("sentiments").alias("sentiment_text"))).alias("pos", "pair"),
    )
    return pairs.select(
        "file", "line_no", F.col("pos").cast("int").alias("pos"), "batch_id", "window_start",
        "region", "entity",
        F.col("pair.url").alias("url"),
        polarity_of_field(F.col("pair.sentiment_text")).alias("sentiment"),
    )


def reject_lines(lines: DataFrame) -> DataFrame:
    """One row per line that gives no mention rows, with the first reason that applies."""
    return rejects_of(parse_lines(lines))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """The rejects among lines that are parsed already."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "file", "line_no", "batch_id", F.col("reject_reason").alias("reason"))
