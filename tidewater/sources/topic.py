"""The tracking topic as a DataFrame of Kafka records.

All jobs consume the same six columns, whatever the transport:
``topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value``.
Kafka offsets order messages only within a partition, so the arrival order
used everywhere is ``(kafka_ts, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.tables import TABLE_SCHEMAS

TOPIC_SCHEMA = TABLE_SCHEMAS["tracker_messages"]
ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka source's columns onto the topic columns (values as UTF-8 text)."""
    return records.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest", min_partitions: int | None = None,
                       max_offsets_per_trigger: int | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` and return the topic columns as a streaming DataFrame.

    Offsets are tracked by the streaming checkpoint, not by consumer-group
    auto-commit, so a restarted query resumes exactly where it stopped.
    ``min_partitions`` splits each micro-batch's offset ranges over at least
    that many tasks, so decoding is not limited to one task per topic
    partition; ``max_offsets_per_trigger`` bounds a micro-batch after a
    backlog (for example on restart) so it fits its trigger interval.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(int(min_partitions)))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka_records(reader.load())


def with_ticks(topic: DataFrame, clock: str = "read_ts") -> DataFrame:
    """The topic with a row every second that holds only the time, in ``clock``: micro-batches run without messages too."""
    ticks = topic.sparkSession.readStream.format("rate").load().select(F.col("timestamp").alias(clock))
    return topic.unionByName(ticks, allowMissingColumns=True)


def topic_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      schema: StructType = TOPIC_SCHEMA) -> DataFrame:
    """Stream topic records landed as Parquet files (declared schema, no inference)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
