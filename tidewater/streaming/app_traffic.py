"""Event-time app traffic on a stream, with the exact per-row late rule.

A valid event is late when any valid event that arrived before it already
carried an event time at or after its window's end (plus the allowed delay).
Spark's own watermark advances once per micro-batch, so rows earlier in the
same micro-batch would not count; this job keeps its own high-water mark and
applies the rule row by row inside each micro-batch with the same operator
the batch replay uses (``operators.lateness.mark_late``).

Per micro-batch ``n`` (``foreachBatch``):

* undecodable messages go to the quarantine table, events that no window can
  count (no usable client time or app id) to the rejects table, late events to
  the late table;
* on-time counts are merged with the open windows left by batch ``n - 1``;
* windows whose end plus delay is at or below the new high-water mark can no
  longer change: they are appended to the windows table as closed (final
  results); the rest are written as open, this batch's state, next to the new
  high-water mark.

Every output is a ``batch_id`` partition written with dynamic overwrite, and
batch ``n`` reads only state written by batch ``n - 1``, so a batch re-run
after a failure produces exactly the same files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType, TimestampType

from tidewater.operators.lateness import DEFAULT_SLICE_MS, mark_late
from tidewater.operators.tracker import decoded_from, parse_messages, quarantined_from, rejected_from
from tidewater.operators.traffic import APP_WINDOW_MS, timed_valid_events
from tidewater.sources.topic import TOPIC_SCHEMA
from tidewater.streaming.sinks import BATCH_COLUMN, read_batch, read_batches, write_batch

# In microseconds, since client times may lie beyond the years that Python has.
_MARK_SCHEMA = StructType([StructField("high_mark", LongType())])
_LATE_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("appid", LongType()),
    StructField("event_ts", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("lateness_ms", LongType()),
])
_REJECT_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_ts timestamp, reason string, fronttime string, appid string, "
                  "platform string, appversion string")
_OPEN_SCHEMA = StructType([
    StructField("appid", LongType()),
    StructField("window_end", TimestampType()),
    StructField("event_count", LongType()),
])
_WINDOW_SCHEMA = StructType(_OPEN_SCHEMA.fields + [StructField("closed", BooleanType())])


@dataclass
class AppTrafficStream:
    """Paths and parameters of one app-traffic job; ``root`` is a shared folder it owns."""

    root: str
    size_ms: int = APP_WINDOW_MS
    delay_ms: int = 0
    slice_ms: int = DEFAULT_SLICE_MS

    @property
    def windows(self) -> str:
        return f"{self.root}/windows"

    @property
    def late(self) -> str:
        return f"{self.root}/late_events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def marks(self) -> str:
        return f"{self.root}/state/high_water_mark"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _previous_state(self, spark: SparkSession, batch_id: int):
        if batch_id == 0:
            return None, spark.createDataFrame([], _OPEN_SCHEMA)
        prev = batch_id - 1
        high = read_batch(spark, self.marks, prev, _MARK_SCHEMA).first()["high_mark"]
        still_open = read_batch(spark, self.windows, prev, _WINDOW_SCHEMA).where(~F.col("closed"))
        return high, still_open.drop("closed")

    def process(self, messages: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of topic rows (the ``foreachBatch`` body)."""
        spark = messages.sparkSession
        parsed = parse_messages(messages).persist()
        events = marked = None
        try:
            write_batch(quarantined_from(parsed), self.quarantine, batch_id)
            write_batch(rejected_from(parsed), self.rejects, batch_id)
            high, open_rows = self._previous_state(spark, batch_id)
            events = timed_valid_events(decoded_from(parsed)).persist()
            marked = mark_late(events, self.size_ms, self.delay_ms, self.slice_ms,
                               carried=F.timestamp_micros(F.lit(high).cast("bigint")), keep_input=False).persist()
            lateness = (F.unix_micros("prior_max") - F.unix_micros("window_end")) / F.lit(1000)
            write_batch(
                marked.where("late").select(
                    "kafka_partition", "kafka_offset", "kafka_ts", "appid", "event_ts", "window_end",
                    F.floor(lateness).cast("bigint").alias("lateness_ms")),
                self.late, batch_id)

            batch_high = marked.agg(F.unix_micros(F.max("event_ts")).alias("m")).first()["m"]
            new_high = max([t for t in (high, batch_high) if t is not None], default=None)
            counts = (
                marked.where(~F.col("late"))
                .groupBy("appid", "window_end").agg(F.count(F.lit(1)).alias("event_count"))
                .unionByName(open_rows)
                .groupBy("appid", "window_end").agg(F.sum("event_count").cast("bigint").alias("event_count"))
            )
            if new_high is None:
                closed = F.lit(False)
            else:
                closes_at = F.unix_micros("window_end") + F.lit(self.delay_ms * 1000)
                closed = closes_at <= F.lit(new_high)
            # Closed windows are final results; open ones are this batch's state.  One write holds both.
            write_batch(counts.withColumn("closed", closed), self.windows, batch_id)
            write_batch(spark.createDataFrame([(new_high,)], _MARK_SCHEMA), self.marks, batch_id)
        finally:
            for df in (marked, events, parsed):
                if df is not None:
                    df.unpersist()

    def start(self, topic: DataFrame, trigger: dict | None = None):
        """Start the streaming query over topic rows (Kafka or landed files)."""
        writer = (
            topic.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def window_counts(self, spark: SparkSession, include_open: bool = True) -> DataFrame:
        """Closed windows appended so far, plus (at end of input) the still-open ones."""
        windows = read_batches(spark, self.windows, _WINDOW_SCHEMA)
        closed = windows.where(F.col("closed")).select("appid", "window_end", "event_count")
        if not include_open:
            return closed
        last = read_batches(spark, self.marks, _MARK_SCHEMA).agg(F.max(BATCH_COLUMN)).first()[0]
        if last is None:
            return closed
        still_open = windows.where((F.col(BATCH_COLUMN) == F.lit(last)) & ~F.col("closed"))
        return closed.unionByName(still_open.select("appid", "window_end", "event_count"))

    def late_events(self, spark: SparkSession) -> DataFrame:
        """Late events written to the side table so far."""
        return read_batches(spark, self.late, _LATE_SCHEMA).drop(BATCH_COLUMN)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Decoded events that no window can count, with the reason."""
        return read_batches(spark, self.rejects, _REJECT_SCHEMA).drop(BATCH_COLUMN)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Undecodable messages written to the quarantine table so far."""
        schema = StructType([TOPIC_SCHEMA[c] for c in ("kafka_partition", "kafka_offset", "kafka_ts", "msg_value")])
        return read_batches(spark, self.quarantine, schema).drop(BATCH_COLUMN)
