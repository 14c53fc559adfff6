"""Batch jobs over stored sensor and text line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.lines import decode_sensor_lines, line_words, quarantine_sensor_lines
from tidewater.operators.windows import windowed_count, windowed_mean
from tidewater.sources.tables import read_table

SENSOR_WINDOW_MS = 10_000
WORD_WINDOW_MS = 5_000


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded ``room,temperature`` readings."""
    return decode_sensor_lines(read_table(spark, tables_dir, "sensor_lines"))


def quarantined_sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor lines that do not decode, set aside unchanged."""
    return quarantine_sensor_lines(read_table(spark, tables_dir, "sensor_lines"))


def sensor_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per room in 10 s ingestion-time windows."""
    readings = sensor_readings(spark, tables_dir)
    return windowed_mean(readings, "arrival_ts", SENSOR_WINDOW_MS, ["room"], "temperature", out="avg_temp")


def text_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every text line, split at single white-space characters."""
    return line_words(read_table(spark, tables_dir, "text_lines"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in 5 s arrival-time windows."""
    words = line_words(read_table(spark, tables_dir, "text_lines"), keep=("arrival_ts",))
    return windowed_count(words, "arrival_ts", WORD_WINDOW_MS, ["word"], out="word_count")
