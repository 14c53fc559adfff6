"""Tracker archive lines: split, validate and build them.

A line holds the 31 tracker fields separated by tabs, with ``\\N`` for NULL.
Lines with any other number of fields are quarantined, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parse import nullify_hive_null, strict_timestamp
from tidewater.operators.tracker import TRACKER_FIELDS
from tidewater.sources.archive import ARCHIVE_PARTITIONS

FIELD_COUNT = len(TRACKER_FIELDS)
_SEPARATOR = "\t"
_HIVE_NULL = "\\N"
# Tabs and line breaks inside a value would break the line format.
_BREAKS = r"[\t\r\n]"


def _fields():
    return F.split(F.col("line"), _SEPARATOR, -1)


def archive_rows(lines: DataFrame) -> DataFrame:
    """Lines with exactly 31 fields as typed rows: the 31 fields (text), then the partitions."""
    parts = _fields()
    return (
        lines.select(*ARCHIVE_PARTITIONS, parts.alias("_f"))
        .where(F.size("_f") == FIELD_COUNT)
        .select(*[nullify_hive_null(F.col("_f")[i]).alias(name) for i, name in enumerate(TRACKER_FIELDS)],
                *ARCHIVE_PARTITIONS)
    )


def archive_rows_with_line(lines: DataFrame) -> DataFrame:
    """Like ``archive_rows``, keeping the original ``line`` text as a last column."""
    parts = _fields()
    return (
        lines.select(*ARCHIVE_PARTITIONS, "line", parts.alias("_f"))
        .where(F.size("_f") == FIELD_COUNT)
        .select(*[nullify_hive_null(F.col("_f")[i]).alias(name) for i, name in enumerate(TRACKER_FIELDS)],
                *ARCHIVE_PARTITIONS, "line")
    )


def archive_quarantine(lines: DataFrame) -> DataFrame:
    """Lines whose field count is not 31, with that count."""
    return (
        lines.select(*ARCHIVE_PARTITIONS, "line", F.size(_fields()).alias("n_fields"))
        .where(F.col("n_fields") != FIELD_COUNT)
    )


def refiled_lines(lines: DataFrame) -> DataFrame:
    """Lines of 31 fields under the slot of their own server time, each once.

    A line without a valid server time keeps its stored slot and appears once in each.
    """
    days, hours, ten_min = utc_slot(strict_timestamp(F.get(_fields(), 0)))
    return (lines.where(F.size(_fields()) == FIELD_COUNT)
            .select(F.coalesce(days, "days").alias("days"), F.coalesce(hours, "hours").alias("hours"),
                    F.coalesce(ten_min, "ten_min").alias("ten_min"), "line").distinct())


def archive_lines(records: DataFrame) -> DataFrame:
    """Build archive rows ``days, hours, ten_min, line`` from decoded tracker records.

    A record is filed under its server time when that is a valid
    ``yyyy-MM-dd HH:mm:ss``, else under its arrival time ``kafka_ts``.
    """
    filed = F.coalesce(strict_timestamp(F.col("servertime")), F.col("kafka_ts"))
    values = []
    for name in TRACKER_FIELDS:
        text = F.col(name).cast("string")
        values.append(F.coalesce(F.regexp_replace(text, _BREAKS, " "), F.lit(_HIVE_NULL)))
    days, hours, ten_min = utc_slot(filed)
    return records.select(
        days.alias("days"), hours.alias("hours"), ten_min.alias("ten_min"),
        F.concat_ws(_SEPARATOR, *values).alias("line"),
    )


def utc_slot(ts):
    """(``yyyyMMdd``, ``HH``, ten-minute ``MM``) of ``ts`` in UTC, from epoch arithmetic."""
    us = F.unix_micros(ts)
    day_us, hour_us, minute_us = 86_400_000_000, 3_600_000_000, 60_000_000
    of_day = F.pmod(us, F.lit(day_us))
    day = F.date_from_unix_date(((us - of_day) / F.lit(day_us)).cast("int"))
    hour = (of_day / F.lit(hour_us)).cast("int")
    minute = (F.pmod(of_day, F.lit(hour_us)) / F.lit(minute_us)).cast("int")
    return (
        F.date_format(day, "yyyyMMdd"),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lpad(((minute / 10).cast("int") * 10).cast("string"), 2, "0"),
    )
