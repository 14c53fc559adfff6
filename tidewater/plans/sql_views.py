"""The window queries written in Spark SQL over named views.

``register_views`` names decoded tracker records, valid events and sensor
readings as temporary views; the constants below are Spark SQL over those
names.  Views can be built over stored tables or over streaming DataFrames:
``spark.sql`` over a view of a stream returns a streaming DataFrame, which is
then written with ``writeStream`` like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.lines import decode_sensor_lines
from tidewater.operators.tracker import decode_tracker, valid_events, with_event_time
from tidewater.sources.tables import read_table

# Valid events per app in 30 s event-time windows.
APP_COUNTS = """
SELECT appid, window(event_ts, '30 seconds').end AS window_end, count(appid) AS event_count
FROM valid_events
WHERE event_ts IS NOT NULL
GROUP BY window(event_ts, '30 seconds'), appid
"""

# Hits per client IP in 60 s arrival-time windows; the NULL-ip group counts 0.
IP_HITS = """
SELECT ip, window(kafka_ts, '60 seconds').end AS window_end, count(ip) AS hits
FROM tracker_records
GROUP BY window(kafka_ts, '60 seconds'), ip
"""

# Mean temperature per room in 10 s ingestion-time windows.
SENSOR_AVERAGES = """
SELECT room, window(arrival_ts, '10 seconds').end AS window_end, avg(temperature) AS avg_temp
FROM sensor_readings
GROUP BY window(arrival_ts, '10 seconds'), room
"""

# IPs that were the busiest of some minute, with all they did; ties go to the smallest IP.
ATTACK_IPS = """
WITH leaders AS (
  SELECT min(struct(-hits AS rank, ip)).ip AS ip FROM minute_hits GROUP BY window_end
), tops AS (
  SELECT ip, count(*) AS minutes_on_top FROM leaders GROUP BY ip
), peaks AS (
  SELECT ip, max(hits) AS peak_hits FROM minute_hits GROUP BY ip
), totals AS (
  SELECT ip, count(*) AS hits,
         count(DISTINCT CASE WHEN guid <> '' THEN guid END) AS devices,
         count(DISTINCT CASE WHEN length(userid) >= 10 THEN userid END) AS members,
         min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
  FROM tracker_records LEFT SEMI JOIN tops USING (ip) GROUP BY ip
)
SELECT ip, minutes_on_top, peak_hits, hits, devices, members, first_seen, last_seen
FROM tops JOIN peaks USING (ip) JOIN totals USING (ip)
"""


def register_views(topic: DataFrame | None = None, sensor_lines: DataFrame | None = None) -> None:
    """Name ``tracker_records``, ``valid_events`` and ``sensor_readings`` for SQL."""
    if topic is not None:
        records = decode_tracker(topic)
        records.createOrReplaceTempView("tracker_records")
        events = with_event_time(valid_events(records, keep=("kafka_partition", "kafka_offset", "kafka_ts")))
        events.createOrReplaceTempView("valid_events")
    if sensor_lines is not None:
        decode_sensor_lines(sensor_lines).createOrReplaceTempView("sensor_readings")


def sql_app_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App counts through Spark SQL over the named views of the stored topic."""
    register_views(topic=read_table(spark, tables_dir, "tracker_messages"))
    return spark.sql(APP_COUNTS)


def sql_ip_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IP hits per minute through Spark SQL over the named views of the stored topic."""
    register_views(topic=read_table(spark, tables_dir, "tracker_messages"))
    return spark.sql(IP_HITS)


def attack_ip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk report on the IPs that led some minute, over the views ``tracker_records`` and ``minute_hits``."""
    sql_ip_hits(spark, tables_dir).where("ip IS NOT NULL").createOrReplaceTempView("minute_hits")
    return spark.sql(ATTACK_IPS)


def sql_sensor_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor averages through Spark SQL over the named view of the stored sensor lines."""
    register_views(sensor_lines=read_table(spark, tables_dir, "sensor_lines"))
    return spark.sql(SENSOR_AVERAGES).select("room", "window_end", F.col("avg_temp"))
