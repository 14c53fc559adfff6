"""Batch jobs over the stored tracking topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.geo import coordinate_clean
from tidewater.operators import sessions, traffic
from tidewater.operators.tracker import ARRIVAL_COLUMNS, TRACKER_FIELDS, TRAFFIC_FIELDS, decode_tracker, parse_messages, quarantine_tracker, rejected_from, valid_events
from tidewater.sources.tables import read_table


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracker_messages")


def _records(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = TRAFFIC_FIELDS) -> DataFrame:
    """Decoded messages, with just the fields that the job needs."""
    return decode_tracker(_topic(spark, tables_dir), ARRIVAL_COLUMNS, fields)


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable message as the full 31-field tracker record."""
    return _records(spark, tables_dir, TRACKER_FIELDS)


def quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not one JSON object, set aside unchanged."""
    return quarantine_tracker(_topic(spark, tables_dir))


def valid_traffic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven traffic fields of events with a client time and a usable app id."""
    return valid_events(_records(spark, tables_dir))


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access log: network and device fields with a strictly parsed server time."""
    return traffic.access_log(_records(spark, tables_dir, ("servertime", "ip", "platform", "devicetype", "nettype", "coordinate")))


def platform_events(spark: SparkSession, tables_dir: str, code: str = traffic.DEFAULT_PLATFORM) -> DataFrame:
    """Events of one platform code, compared as text."""
    records = traffic.platform_only(_records(spark, tables_dir, ("ip", "userid", "platform")), code)
    return records.select("kafka_partition", "kafka_offset", "platform", "ip", "userid", "kafka_ts")


def message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every raw message, with their positions."""
    return traffic.message_tokens(_topic(spark, tables_dir))


def app_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per app in 30 s event-time windows, late rows included."""
    return traffic.app_counts(_records(spark, tables_dir))


def overall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events carrying an IP per 20 s event-time window."""
    return traffic.overall_counts(_records(spark, tables_dir))


def ip_hits_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per client IP in 60 s arrival-time windows over the whole topic."""
    return traffic.ip_hits(_records(spark, tables_dir, ("ip",)))


def platform_ip_hits(spark: SparkSession, tables_dir: str, code: str = traffic.DEFAULT_PLATFORM) -> DataFrame:
    """Hits per client IP in 60 s arrival-time windows for one platform code."""
    return traffic.ip_hits(traffic.platform_only(_records(spark, tables_dir, ("ip", "platform")), code))


def busiest_ip_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute, the client IP with the most hits."""
    return traffic.busiest_ip(_records(spark, tables_dir, ("ip",)))


def token_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of all raw messages per second of arrival."""
    return traffic.token_throughput(_topic(spark, tables_dir))


def on_time_app_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and 30 s event-time window, valid events not late on arrival (no allowed delay)."""
    return traffic.on_time_app_counts(_records(spark, tables_dir))


def bounded_delay_app_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and 30 s event-time window, valid events arriving at most 3.5 s out of order."""
    return traffic.on_time_app_counts(_records(spark, tables_dir), delay_ms=traffic.BOUNDED_DELAY_MS)


def late_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events that arrived after their 30 s window had closed (audit side output)."""
    return traffic.late_rows(_records(spark, tables_dir))


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events that no app traffic window can count, with the reason and what the client sent."""
    return rejected_from(parse_messages(_topic(spark, tables_dir), ("appid", "platform", "appversion")))


def cleaned_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded message's coordinate text, kept or blanked."""
    records = _records(spark, tables_dir, ("coordinate",))
    return records.select("kafka_partition", "kafka_offset", "coordinate",
                          coordinate_clean(F.col("coordinate")).alias("coordinate_clean"))


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every device: valid events without a pause of over five minutes."""
    records = _records(spark, tables_dir, (*TRAFFIC_FIELDS, "curpageurl"))
    valid = valid_events(records.withColumn("_page", F.col("curpageurl")), keep=("kafka_partition", "kafka_offset", "_page"))
    return sessions.device_sessions(valid.withColumnRenamed("_page", "curpageurl"))
