"""Batch jobs over the tracker archive (stored as ``days, hours, ten_min, line`` rows)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parse import digits_bigint, strict_timestamp
from tidewater.functions.timing import event_time
from tidewater.operators.archive import archive_lines, archive_quarantine, archive_rows, refiled_lines
from tidewater.operators.tracker import app_id, decode_tracker
from tidewater.operators.windows import windowed_count
from tidewater.session import work_dir
from tidewater.sources.archive import read_archive_text, write_archive_text
from tidewater.sources.tables import read_table

APP_WINDOW_MS = 30_000
IP_WINDOW_MS = 60_000
DEFAULT_FIRST_DAY = "20240228"
DEFAULT_LAST_DAY = "20240229"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracker_archive")


def archive_day_range(spark: SparkSession, tables_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                      last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Typed archive rows for an inclusive range of days; other partitions are never read."""
    lines = _lines(spark, tables_dir).where(F.col("days").between(first_day, last_day))
    return archive_rows(lines)


def malformed_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that do not split into the 31 tracker fields."""
    return archive_quarantine(_lines(spark, tables_dir))


def archived_app_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: valid archived events per app in 30 s event-time windows."""
    rows = archive_rows(_lines(spark, tables_dir))
    events = rows.select(
        digits_bigint(F.col("fronttime")).alias("fronttime"), app_id(F.col("appid")).alias("appid"))
    events = events.where((F.col("fronttime") > 0) & (F.col("appid") > 0))
    events = events.withColumn("event_ts", event_time(F.col("fronttime"))).where(F.col("event_ts").isNotNull())
    return windowed_count(events, "event_ts", APP_WINDOW_MS, ["appid"], out="event_count")


def archived_ip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: hits per IP in 60 s windows of server receive time."""
    rows = archive_rows(_lines(spark, tables_dir))
    timed = rows.select("ip", strict_timestamp(F.col("servertime")).alias("server_ts"))
    return windowed_count(timed.where(F.col("server_ts").isNotNull()), "server_ts", IP_WINDOW_MS,
                          ["ip"], counted=F.col("ip"), out="hits")


def archive_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every decodable topic message to a new text archive in the work folder and return its lines."""
    path = f"{work_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archive_text(archive_lines(decode_tracker(read_table(spark, tables_dir, "tracker_messages"))), path)
    return read_archive_text(spark, path)


def repaired_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive anew, every line once and under its own server time, and return its lines.

    Lines without 31 fields go to ``quarantine`` beside it.  The stored archive
    is only read, so it serves readers until they switch to the new one.
    """
    root, lines = f"{work_dir(spark)}/archive-{uuid.uuid4().hex}", _lines(spark, tables_dir)
    write_archive_text(archive_quarantine(lines).drop("n_fields"), f"{root}/quarantine")
    write_archive_text(refiled_lines(lines), f"{root}/lines", by_size=True)
    return read_archive_text(spark, f"{root}/lines")
