"""Heavy-hitter client IPs per arrival minute on a stream, without a state store.

Misra-Gries summaries merge associatively, so every micro-batch only appends
the summaries of its own rows (at most ``k + 1`` counters per window and
task) to the summaries table; a report merges whatever has been appended so
far.  The error bound of one pass over all rows, ``N / (k + 1)`` per window,
holds for the merged result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timing import window_end
from tidewater.operators.heavy_hitters import (
    DEFAULT_COUNTERS, DEFAULT_REPORT_SHARE, SUMMARY_SCHEMA, report, summarize,
)
from tidewater.operators.tracker import ARRIVAL_COLUMNS, decode_tracker
from tidewater.operators.traffic import IP_WINDOW_MS
from tidewater.streaming.sinks import BATCH_COLUMN, read_batches, write_batch


@dataclass
class TopIpStream:
    """Paths and parameters of one heavy-hitter job; ``root`` is a shared folder it owns."""

    root: str
    k: int = DEFAULT_COUNTERS
    report_share: float = DEFAULT_REPORT_SHARE

    @property
    def summaries(self) -> str:
        return f"{self.root}/summaries"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def process(self, messages: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: summarize this micro-batch's IPs per arrival minute."""
        records = decode_tracker(messages, ARRIVAL_COLUMNS, ("ip",))
        items = records.where(F.col("ip").isNotNull()).select(
            window_end(F.col("kafka_ts"), IP_WINDOW_MS).alias("window_end"), F.col("ip").alias("item"))
        write_batch(summarize(items, self.k), self.summaries, batch_id)

    def start(self, topic: DataFrame, trigger: dict | None = None):
        writer = topic.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def heavy_hitters(self, spark: SparkSession) -> DataFrame:
        """Reported IPs so far: ``window_end, ip, est_hits``."""
        summaries = read_batches(spark, self.summaries, SUMMARY_SCHEMA).drop(BATCH_COLUMN)
        return report(summaries, self.report_share).select(
            "window_end", F.col("item").alias("ip"), "est_hits")
