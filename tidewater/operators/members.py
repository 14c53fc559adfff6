"""What members do over time: visits to their home store, and days on which they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MS = 600_000


def store_visits(fenced: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Longest runs of events inside the store's geofence per (``dt``, ``userid``), in order of client time.

    ``fenced`` has member events with ``distance_km`` and ``isornot``; those without a
    distance neither start nor end a visit.  Returns ``dt, userid, visit, storeid,
    start_ms, end_ms, events``.

    Events are first reduced to runs within slices of client time, then runs that meet
    are joined, so a very active member's day is never sorted by one task.
    """
    member, order = ["dt", "userid"], ["fronttime", "kafka_partition", "kafka_offset"]
    placed = fenced.where("distance_km is not null").withColumn("_slice", F.floor(F.col("fronttime") / slice_ms))
    within = Window.partitionBy(*member, "_slice").orderBy(*order)
    changed = F.coalesce(F.lag("isornot").over(within) != F.col("isornot"), F.lit(True)).cast("int")
    runs = (placed.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(within))
            .groupBy(*member, "_slice", "_run", "isornot")
            .agg(F.min("storeid").alias("storeid"), F.min("fronttime").alias("start_ms"), F.max("fronttime").alias("end_ms"), F.count("*").alias("events")))
    day = Window.partitionBy(*member).orderBy("_slice", "_run")
    starts = ((F.col("isornot") == 1) & (F.coalesce(F.lag("isornot").over(day), F.lit(0)) == 0)).cast("int")
    return (runs.withColumn("_starts", starts).withColumn("visit", F.sum("_starts").over(day).cast("int")).where("isornot = 1")
            .groupBy(*member, "visit")
            .agg(F.min("storeid").alias("storeid"), F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events")))


def retention(activity: DataFrame) -> DataFrame:
    """Members per first day and number of days later, from rows of ``userid`` and ``day`` (a date).

    Activity is reduced to one row per member and day before anything is compared.
    """
    days = activity.distinct()
    first = F.min("day").over(Window.partitionBy("userid"))
    return (days.withColumn("first_day", first)
            .groupBy(F.col("first_day").cast("string").alias("first_day"), F.date_diff("day", "first_day").alias("days_later"))
            .agg(F.count("*").alias("members")))
