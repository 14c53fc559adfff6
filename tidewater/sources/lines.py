"""Newline-delimited text streams (sensor readings, free text).

A line stream has ``seq`` (arrival order), ``arrival_ts`` (ingestion time) and
``line``.  Stored replays carry ``arrival_ts``; live sources stamp it with
``current_timestamp()`` when the line is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import TABLE_SCHEMAS

LINE_SCHEMA = TABLE_SCHEMAS["sensor_lines"]


def line_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream stored line records (``seq, arrival_ts, line``) landed as Parquet files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def raw_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw text files, one record per line, stamped with ingestion time.

    Raw files carry no arrival sequence, so ``seq`` is NULL here.
    """
    return (
        spark.readStream.text(path)
        .select(
            F.lit(None).cast("bigint").alias("seq"),
            F.current_timestamp().alias("arrival_ts"),
            F.col("value").alias("line"),
        )
    )
