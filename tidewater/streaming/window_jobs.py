"""Arrival-time window jobs: IP hits, sensor averages, word counts, token throughput.

Every micro-batch is counted by itself with the operators of the batch jobs.  Its
counts go to a results table with one row per window (``WindowResults``), which is
published when arrival passes the window's end and corrected by lines that come
later, so none is ever too late.  The ``*_so_far`` functions read the tables, windows
that have not ended included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timing import arrival_batch, window_end
from tidewater.operators.lines import line_words, parse_sensor_lines
from tidewater.operators.tracker import decoded_from, parse_messages, quarantined_from
from tidewater.operators.traffic import IP_WINDOW_MS, TOKEN_LABEL, access_log, ip_hits, platform_only, token_throughput
from tidewater.operators.windows import busiest_per_window, windowed_count
from tidewater.streaming.sinks import start_append, write_batch
from tidewater.streaming.window_results import WindowResults, clock_of

SENSOR_WINDOW_MS = 10_000
WORD_WINDOW_MS = 5_000

READ_BATCH_MS = 20_000


def _summed(keys: list[str], *values: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys, "window_end").agg(*(F.sum(v).alias(v) for v in values))


def _mean(rows: DataFrame) -> DataFrame:
    return rows.groupBy("room", "window_end").agg((F.sum("total") / F.sum("readings")).alias("avg_temp"))


def _corrected(rows: DataFrame) -> DataFrame:
    late = F.unix_millis("window_end") <= F.col("read_batch") * READ_BATCH_MS
    return rows.groupBy("ip", "window_end").agg(
        F.sum(F.when(late, 0).otherwise(F.col("hits"))).alias("first_hits"), F.sum("hits").alias("hits"),
        F.count_distinct(F.when(late, F.col("read_batch"))).alias("corrections"))


def ip_windows(root: str) -> WindowResults:
    """Hits per IP and minute."""
    return WindowResults(root, "ip string, window_end timestamp, hits bigint", _summed(["ip"], "hits"))


def corrected_ip_windows(root: str) -> WindowResults:
    """Hits per IP and minute, with those that were there when the minute ended and the number of later corrections."""
    return WindowResults(root, "ip string, window_end timestamp, read_batch bigint, hits bigint", _corrected)


def sensor_windows(root: str) -> WindowResults:
    """Mean temperature per room and 10 seconds."""
    return WindowResults(root, "room string, window_end timestamp, total double, readings bigint", _mean)


def word_windows(root: str) -> WindowResults:
    """Occurrences per word and 5 seconds."""
    return WindowResults(root, "word string, window_end timestamp, word_count bigint", _summed(["word"], "word_count"))


def token_windows(root: str) -> WindowResults:
    """Tokens per second."""
    return WindowResults(root, "window_end timestamp, token_count bigint", _summed([], "token_count"))


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_ip_traffic(topic: DataFrame, results: str, quarantine: str, checkpoint_root: str,
                     platform: str | None = None, trigger: dict | None = None, log: str | None = None):
    """Count hits per IP and minute, set undecodable messages aside and, with ``log``, keep an access log there."""
    def process(messages: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(messages).persist()
        try:
            records = decoded_from(parsed)
            counted = records if platform is None else platform_only(records, platform)
            ip_windows(results).add(ip_hits(counted), clock_of(parsed, "kafka_ts"), batch_id)
            write_batch(quarantined_from(parsed), quarantine, batch_id)
            if log:
                write_batch(access_log(records), log, batch_id)
        finally:
            parsed.unpersist()
    return [_start(topic, process, f"{checkpoint_root}/hits", trigger)]


def ip_hits_so_far(spark: SparkSession, results: str) -> DataFrame:
    """Hits per IP and minute."""
    return ip_windows(results).read(spark)


def busiest_ip_so_far(spark: SparkSession, results: str) -> DataFrame:
    """Per minute, the non-NULL IP with the most hits."""
    return busiest_per_window(ip_hits_so_far(spark, results).where(F.col("ip").isNotNull()), "ip", "hits")


def start_corrected_ip_traffic(topic: DataFrame, results: str, checkpoint_root: str, trigger: dict | None = None):
    """Publish hits per IP and minute when reading passes its end, and correct them when delayed messages are read.

    ``topic`` has ``read_ts``, when a message was read.  Rows without a message (see
    ``sources.topic.with_ticks``) only move the clock, so that minutes end on an idle topic too.
    """
    def process(messages: DataFrame, batch_id: int) -> None:
        records = decoded_from(parse_messages(messages, ("ip",)), ("kafka_ts", "read_ts"), ("ip",)).where("ip is not null")
        hits = (records.groupBy("ip", window_end(F.col("kafka_ts"), IP_WINDOW_MS).alias("window_end"),
                                arrival_batch(F.col("read_ts"), READ_BATCH_MS).alias("read_batch"))
                .agg(F.count("*").alias("hits")))
        corrected_ip_windows(results).add(hits, clock_of(messages, "read_ts"), batch_id)
    return [_start(topic, process, f"{checkpoint_root}/corrected", trigger)]


def start_sensor_averages(lines: DataFrame, results: str, quarantine: str, checkpoint_root: str,
                          trigger: dict | None = None):
    """Average temperatures per room and 10 seconds; lines that do not decode are set aside."""
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_sensor_lines(batch).persist()
        try:
            totals = (parsed.where("_decoded")
                      .groupBy("room", window_end(F.col("arrival_ts"), SENSOR_WINDOW_MS).alias("window_end"))
                      .agg(F.sum("temperature").alias("total"), F.count("temperature").alias("readings")))
            sensor_windows(results).add(totals, clock_of(parsed, "arrival_ts"), batch_id)
            write_batch(parsed.where(~F.col("_decoded")).select("seq", "arrival_ts", "line"), quarantine, batch_id)
        finally:
            parsed.unpersist()
    return [_start(lines, process, f"{checkpoint_root}/averages", trigger)]


def sensor_averages_so_far(spark: SparkSession, results: str) -> DataFrame:
    """Mean temperature per room and window."""
    return sensor_windows(results).read(spark)


def start_word_counts(lines: DataFrame, results: str, checkpoint_root: str, trigger: dict | None = None):
    """Count words per 5 seconds."""
    def process(batch: DataFrame, batch_id: int) -> None:
        words = line_words(batch, keep=("arrival_ts",))
        counts = windowed_count(words, "arrival_ts", WORD_WINDOW_MS, ["word"], out="word_count")
        word_windows(results).add(counts, clock_of(batch, "arrival_ts"), batch_id)
    return [_start(lines, process, f"{checkpoint_root}/words", trigger)]


def word_counts_so_far(spark: SparkSession, results: str) -> DataFrame:
    """Occurrences per word and window."""
    return word_windows(results).read(spark)


def start_raw_copy(topic: DataFrame, raw_copy: str, checkpoint_root: str, trigger: dict | None = None):
    """Keep every message with all its columns unchanged, once each, whatever stops the stream."""
    return [start_append(topic, raw_copy, f"{checkpoint_root}/raw", trigger=trigger)]


def start_token_throughput(topic: DataFrame, results: str, raw_copy: str, checkpoint_root: str,
                           trigger: dict | None = None):
    """Count word tokens per second of arrival and keep a raw copy: one source feeding two queries.

    The raw copy writes every message value unchanged (Parquet keeps line breaks
    inside values intact), once per message, through Spark's exactly-once file sink.
    """
    def process(messages: DataFrame, batch_id: int) -> None:
        token_windows(results).add(token_throughput(messages).drop("label"), clock_of(messages, "kafka_ts"), batch_id)
    counts = _start(topic, process, f"{checkpoint_root}/tokens", trigger)
    copy = start_append(topic.select("msg_value"), raw_copy, f"{checkpoint_root}/raw", trigger=trigger)
    return [counts, copy]


def tokens_so_far(spark: SparkSession, results: str) -> DataFrame:
    """Tokens per second, labelled ``'1s count'``."""
    return token_windows(results).read(spark).select(F.lit(TOKEN_LABEL).alias("label"), "window_end", "token_count")
