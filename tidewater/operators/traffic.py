"""Traffic metrics over decoded tracker records (batch or stream input)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parse import strict_timestamp
from tidewater.functions.text import word_tokens
from tidewater.functions.timing import window_end
from tidewater.operators.lateness import DEFAULT_SLICE_MS, mark_late
from tidewater.operators.tracker import valid_events, with_event_time
from tidewater.operators.windows import busiest_per_window, windowed_count

APP_WINDOW_MS = 30_000
OVERALL_WINDOW_MS = 20_000
IP_WINDOW_MS = 60_000
TOKEN_WINDOW_MS = 1_000
BOUNDED_DELAY_MS = 3_500
TOKEN_LABEL = "1s count"
DEFAULT_PLATFORM = "03"


def access_log(records: DataFrame) -> DataFrame:
    """Network and device fields with ``server_ts`` parsed strictly (NULL when bad; row kept)."""
    return records.select(
        "kafka_partition", "kafka_offset", "ip", "nettype", "devicetype", "coordinate",
        "platform", "servertime", strict_timestamp(F.col("servertime")).alias("server_ts"),
    )


def platform_only(records: DataFrame, code: str = DEFAULT_PLATFORM) -> DataFrame:
    """Records whose platform text equals ``code`` exactly (no trimming or number conversion)."""
    return records.where(F.col("platform") == F.lit(code))


def app_counts(records: DataFrame, size_ms: int = APP_WINDOW_MS) -> DataFrame:
    """Valid events per (appid, event-time window); every valid row counts, late or not."""
    events = with_event_time(valid_events(records))
    return windowed_count(events.where(F.col("event_ts").isNotNull()), "event_ts", size_ms,
                          ["appid"], out="event_count")


def overall_counts(records: DataFrame, size_ms: int = OVERALL_WINDOW_MS) -> DataFrame:
    """Per event-time window with a valid row, the valid rows that carry an IP."""
    events = with_event_time(valid_events(records))
    return windowed_count(events.where(F.col("event_ts").isNotNull()), "event_ts", size_ms, [],
                          counted=F.col("ip"), out="event_count")


def ip_hits(records: DataFrame, size_ms: int = IP_WINDOW_MS) -> DataFrame:
    """Hits per (ip, arrival-time window); the NULL-ip group is kept with 0 hits."""
    return windowed_count(records, "kafka_ts", size_ms, ["ip"], counted=F.col("ip"), out="hits")


def busiest_ip(records: DataFrame, size_ms: int = IP_WINDOW_MS) -> DataFrame:
    """Per arrival-time window, the non-NULL ip with the most hits (smallest ip on ties)."""
    counts = windowed_count(records.where(F.col("ip").isNotNull()), "kafka_ts", size_ms,
                            ["ip"], out="hits")
    return busiest_per_window(counts, "ip", "hits")


def message_tokens(topic: DataFrame) -> DataFrame:
    """Lower-case word tokens of every raw message value, one row per token occurrence."""
    return topic.select(
        "kafka_partition", "kafka_offset",
        F.posexplode(word_tokens(F.col("msg_value"))).alias("position", "token"),
    )


def token_throughput(topic: DataFrame, size_ms: int = TOKEN_WINDOW_MS) -> DataFrame:
    """Tokens of all messages arriving in each window, labelled ``'1s count'``.

    Counting with ``size()`` per message keeps it a per-row projection plus a
    partial aggregate: no token rows are materialised and the single
    constant key never concentrates rows in one task.
    """
    per_message = topic.select(
        window_end(F.col("kafka_ts"), size_ms).alias("window_end"),
        F.size(word_tokens(F.col("msg_value"))).alias("_n"),
    )
    return (
        per_message.groupBy("window_end")
        .agg(F.sum("_n").cast("bigint").alias("token_count"))
        .where(F.col("token_count") > 0)
        .select(F.lit(TOKEN_LABEL).alias("label"), "window_end", "token_count")
    )


def timed_valid_events(records: DataFrame) -> DataFrame:
    """Valid events with arrival columns and ``event_ts`` (rows without a representable time dropped)."""
    events = with_event_time(valid_events(records, keep=("kafka_partition", "kafka_offset", "kafka_ts")))
    return events.where(F.col("event_ts").isNotNull())


def on_time_app_counts(records: DataFrame, size_ms: int = APP_WINDOW_MS, delay_ms: int = 0,
                       slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Per (appid, event-time window), valid events that were not late on arrival."""
    marked = mark_late(timed_valid_events(records), size_ms, delay_ms, slice_ms)
    return (
        marked.where(~F.col("late"))
        .groupBy("appid", "window_end")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def late_rows(records: DataFrame, size_ms: int = APP_WINDOW_MS, delay_ms: int = 0,
              slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Valid events dropped as late, with how far past their window's end the stream had moved."""
    marked = mark_late(timed_valid_events(records), size_ms, delay_ms, slice_ms)
    lateness = (F.unix_micros("prior_max") - F.unix_micros("window_end")) / F.lit(1000)
    return marked.where("late").select(
        "kafka_partition", "kafka_offset", "kafka_ts", "appid", "event_ts", "window_end",
        F.floor(lateness).cast("bigint").alias("lateness_ms"),
    )
