"""Idempotent micro-batch output.

Streaming results are written per micro-batch into a ``batch_id`` partition
with dynamic partition overwrite: a batch that is re-run after a failure
replaces exactly its own partition and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidewater.sources.tables import read_or_none

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id=<batch_id>`` of ``path``, replacing only that partition."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """All rows written by ``write_batch``, with their ``batch_id``.

    A batch with no rows leaves no partition folder, and a table may have no
    rows at all; ``schema`` (without ``batch_id``) is what it reads as then.
    """
    if schema is None:
        return spark.read.parquet(path)
    full = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema.fields))
    full = full.add(BATCH_COLUMN, LongType())
    rows = read_or_none(spark, path, full)
    return spark.createDataFrame([], full) if rows is None else rows


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType | str) -> DataFrame:
    """Rows of one batch (empty when that batch wrote none)."""
    rows = read_or_none(spark, f"{path}/{BATCH_COLUMN}={int(batch_id)}", schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def start_append(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: dict | None = None, name: str | None = None):
    """Append a stream to files with Spark's exactly-once file sink."""
    writer = (
        stream.writeStream.format(fmt).outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
