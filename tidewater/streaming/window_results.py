"""A results table with one row per key and window, published on time and corrected later.

Each micro-batch adds what it counted as partial rows.  A window is published
once the stream's clock passes its end; partial rows that come later correct its
row.  Windows are grouped in slots of time, and a micro-batch writes only the slots
anew that it touches or whose windows have ended, each from its own partial rows.
So a batch that is run again writes the same, no state store is needed, and the
cost does not grow with the age of the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_or_none
from tidewater.streaming.sinks import BATCH_COLUMN, read_batch, write_batch

SLOT_MS = 600_000
_CLOCK = "clock_us bigint, open_slots array<bigint>"


@dataclass
class WindowResults:
    """A table under ``root``: ``partial`` is the schema of partial rows, ``merged`` makes final rows of them."""

    root: str
    partial: str
    merged: Callable[[DataFrame], DataFrame]
    slot_ms: int = SLOT_MS

    def _partials(self, spark: SparkSession, slots: list[int]) -> DataFrame:
        found = [read_or_none(spark, f"{self.root}/partials/slot={slot}", self.partial) for slot in slots]
        return reduce(DataFrame.union, (df.drop(BATCH_COLUMN) for df in found if df is not None), spark.createDataFrame([], self.partial))

    def _slot(self) -> Column:
        """A slot holds the windows that end after its start, up to its end."""
        return F.floor((F.unix_micros("window_end") - 1) / (self.slot_ms * 1000)).cast("bigint")

    def _write(self, rows: DataFrame, name: str, *partitions: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(f"{self.root}/{name}"))

    def add(self, counted: DataFrame, clock: int | None, batch_id: int) -> None:
        """Add the partial rows of a micro-batch that saw the stream's ``clock`` (epoch microseconds) reach this time.

        ``clock`` is None if it saw no time at all.  The clock never goes back.
        """
        spark = counted.sparkSession
        before = read_batch(spark, f"{self.root}/clock", batch_id - 1, _CLOCK).first()
        clock = max((c for c in (clock, before and before.clock_us) if c is not None), default=None)
        counted = counted.withColumn("slot", self._slot()).persist()
        try:
            self._write(counted.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), "partials", "slot", BATCH_COLUMN)
            touched = {r.slot for r in counted.select("slot").distinct().collect()} | set(before.open_slots if before else ())
        finally:
            counted.unpersist()
        if clock is not None and touched:
            ended = self._partials(spark, sorted(touched)).where(F.unix_micros("window_end") <= clock)
            self._write(self.merged(ended).withColumn("slot", self._slot()), "windows", "slot")
        still_open = sorted(s for s in touched if clock is None or (s + 1) * self.slot_ms * 1000 > clock)
        write_batch(spark.createDataFrame([(clock, still_open)], _CLOCK), f"{self.root}/clock", batch_id)

    def read(self, spark: SparkSession, include_open: bool = True) -> DataFrame:
        """One row per key and window: the published ones and, unless told otherwise, those that have not ended."""
        empty = self.merged(spark.createDataFrame([], self.partial))
        published = read_or_none(spark, f"{self.root}/windows", empty.schema)
        published = empty if published is None else published.drop("slot")
        clocks = read_or_none(spark, f"{self.root}/clock", f"{_CLOCK}, {BATCH_COLUMN} bigint")
        if not include_open or clocks is None:
            return published
        last = clocks.orderBy(F.desc(BATCH_COLUMN)).first()
        waiting = self._partials(spark, list(last.open_slots))
        if last.clock_us is not None:
            waiting = waiting.where(F.unix_micros("window_end") > last.clock_us)
        return published.unionByName(self.merged(waiting))


def clock_of(rows: DataFrame, column: str) -> int | None:
    """The latest time of ``column``, in epoch microseconds; None without rows."""
    return rows.agg(F.max(F.unix_micros(column))).first()[0]
