"""Visits: a device's events without a longer pause than a given gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.presence import MIN_MEMBER_ID_LENGTH

GAP_MS = 300_000
ORDER = ("fronttime", "kafka_partition", "kafka_offset")


def with_session_start(events: DataFrame, key: str = "guid", gap_ms: int = GAP_MS, slice_ms: int = 3_600_000) -> DataFrame:
    """Add ``start_ms``, the first ``fronttime`` of the session that an event of ``key`` belongs to.

    Events are ordered within slices of time only, so a very active device's
    events spread over many tasks; one row per device and slice carries the last
    event and the last session start over to the slices after it.
    """
    sliced = events.withColumn("_slice", F.floor(F.col("fronttime") / slice_ms))
    ordered = Window.partitionBy(key, "_slice").orderBy(*ORDER)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (sliced.groupBy(key, "_slice").agg(F.max("fronttime").alias("_last"))
            .select(key, "_slice", F.max("_last").over(earlier).alias("_before")))
    before = F.coalesce(F.lag("fronttime").over(ordered), F.col("_before"))
    marked = (sliced.join(last, [key, "_slice"])
              .withColumn("_begins", F.when(before.isNull() | (F.col("fronttime") - before > gap_ms), F.col("fronttime"))))
    begun = (marked.groupBy(key, "_slice").agg(F.max("_begins").alias("_begun"))
             .select(key, "_slice", F.max("_begun").over(earlier).alias("_carried")))
    return (marked.join(begun, [key, "_slice"])
            .withColumn("start_ms", F.coalesce(F.max("_begins").over(ordered), F.col("_carried")))
            .drop("_slice", "_before", "_begins", "_carried"))


def device_sessions(events: DataFrame) -> DataFrame:
    """One row per visit of a device (``guid``): its span, events, pages and the member who signed in last.

    ``events`` needs ``guid``, ``fronttime``, ``curpageurl``, ``userid`` and the
    message's partition and offset.  Devices without an id are left out; a
    missing or empty page is passed over.
    """
    def seen(column, condition):
        return F.when(condition, F.struct(*ORDER, F.col(column).alias("value")))

    named = events.where(F.col("guid") != "")
    page = seen("curpageurl", F.col("curpageurl") != "")
    member = seen("userid", F.length("userid") >= MIN_MEMBER_ID_LENGTH)
    return with_session_start(named).groupBy("guid", "start_ms").agg(
        F.max("fronttime").alias("end_ms"), F.count(F.lit(1)).alias("events"), F.count_distinct(page["value"]).alias("pages"),
        F.min(page)["value"].alias("entry_page"), F.max(page)["value"].alias("exit_page"), F.max(member)["value"].alias("userid"))
