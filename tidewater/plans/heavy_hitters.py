"""Approximate busiest client IPs per arrival minute, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timing import window_end
from tidewater.operators.heavy_hitters import heavy_hitters
from tidewater.operators.tracker import ARRIVAL_COLUMNS, decode_tracker
from tidewater.operators.traffic import IP_WINDOW_MS
from tidewater.sources.tables import read_table


def ip_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60 s arrival window, IPs with at least 1% of hits (none under 0.9%), estimates within 0.1%."""
    records = decode_tracker(read_table(spark, tables_dir, "tracker_messages"), ARRIVAL_COLUMNS, ("ip",))
    items = records.where(F.col("ip").isNotNull()).select(
        window_end(F.col("kafka_ts"), IP_WINDOW_MS).alias("window_end"), F.col("ip").alias("item"))
    return heavy_hitters(items).select("window_end", F.col("item").alias("ip"), "est_hits")
