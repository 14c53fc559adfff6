"""Stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Declared schemas of the stored inputs.  Reading with a declared schema avoids
# inference and fails fast when a table drifts.
TABLE_SCHEMAS: dict[str, StructType] = {
    "tracker_messages": StructType([
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
    ]),
    "topic_catchup": StructType([
        StructField("read_seq", LongType()),
        StructField("read_ts", TimestampType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("msg_value", StringType()),
    ]),
    "tracker_archive": StructType(_strings("days", "hours", "ten_min", "line")),
    "sensor_lines": StructType([
        StructField("seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("line", StringType()),
    ]),
    "text_lines": StructType([
        StructField("seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("line", StringType()),
    ]),
    "member_profiles": StructType(_strings(
        "usrid", "fmanager", "phonenumber", "fmemberlevel", "fuserlevel", "fphoto",
        "fsbabyage", "fcostscoreaccountpoints", "storeid", "fnickname")),
    "store_sites": StructType(_strings("storeid", "latitude", "longitude", "storename")),
    "presence_history": StructType(
        _strings("userid", "fmanager", "phonenumber", "fmemberlevel", "fphoto",
                 "fcostscoreaccountpoints", "storeid", "time")
        + [StructField("isornot", IntegerType()), StructField("state", IntegerType())]
        + _strings("usertyper", "fuserlevel", "dt", "fnickname")),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_or_none(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """Read Parquet at ``path``; None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
