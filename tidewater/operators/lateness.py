"""Late-row detection in arrival order, without funnelling rows through one task.

A row is late when some row that arrived earlier already carried an event time
at or after the end of the row's window (plus an allowed delay).  That needs,
for every row, the largest event time among all earlier arrivals: a prefix
maximum over a global order.  A single unpartitioned window would put every
row in one task, so the prefix is computed in levels:

1. rows are cut into arrival-time slices of a second; each slice's maximum is
   a small partial aggregate (one row per slice);
2. ``SPAN`` slices make a span (68 minutes), whose maximum is the largest of theirs.
   An exclusive running maximum over the spans, and one over the slices of each
   span, give the maximum before each slice.  Only the spans meet in one task:
   under 8,000 rows for a year of arrivals, however many events these hold;
3. inside each slice a running maximum over arrival order finishes the job, so
   even a micro-batch of 20 s is sorted by many tasks.

The slice table is joined back; adaptive execution broadcasts it when its
measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timing import arrival_batch, window_end
from tidewater.sources.topic import ARRIVAL_ORDER

DEFAULT_SLICE_MS = 1_000
SPAN = 4096  # slices of a span


def _before_slices(slices: DataFrame) -> DataFrame:
    """``_slice`` and ``_before``, the largest ``_slice_max`` of all earlier slices."""
    slices = slices.withColumn("_span", F.shiftright("_slice", SPAN.bit_length() - 1))
    earlier_spans = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    earlier_slices = Window.partitionBy("_span").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    spans = slices.groupBy("_span").agg(F.max("_slice_max").alias("_span_max"))
    spans = spans.select("_span", F.max("_span_max").over(earlier_spans).alias("_before_span"))
    within = slices.withColumn("_in_span", F.max("_slice_max").over(earlier_slices))
    return within.join(spans, "_span", "left").select("_slice", F.greatest("_before_span", "_in_span").alias("_before"))


def with_prior_max(df: DataFrame, value_col: str, out: str = "prior_max",
                   order: tuple[str, ...] = ARRIVAL_ORDER, slice_ms: int = DEFAULT_SLICE_MS,
                   carried: Column | None = None, keep_input: bool = True) -> DataFrame:
    """Add ``out``: max of ``value_col`` over rows strictly earlier in ``order``.

    ``order[0]`` must be a timestamp (the arrival time) used for slicing.
    ``carried`` is a maximum from rows before this DataFrame (a stream's earlier
    micro-batches); NULL means none.  ``keep_input=False`` leaves caching to the
    caller (a stream that already holds its micro-batch rows).
    """
    # Both branches (per-slice maxima and the running maximum inside each slice)
    # read the same rows.  Keeping the narrow input rows (memory, spilling to
    # disk) means the raw messages are scanned and decoded once, not twice; lost
    # blocks are recomputed from lineage.
    sliced = df.withColumn("_slice", arrival_batch(F.col(order[0]), slice_ms))
    if keep_input:
        sliced = sliced.persist(StorageLevel.MEMORY_AND_DISK)
    slice_max = sliced.groupBy("_slice").agg(F.max(value_col).alias("_slice_max"))
    earlier_rows = (
        Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = sliced.withColumn("_within", F.max(value_col).over(earlier_rows))
    joined = within.join(_before_slices(slice_max), "_slice", "left")
    parts = [F.col("_before"), F.col("_within")] + ([carried] if carried is not None else [])
    return joined.withColumn(out, F.greatest(*parts)).drop("_slice", "_before", "_within")


def mark_late(events: DataFrame, size_ms: int, delay_ms: int = 0, slice_ms: int = DEFAULT_SLICE_MS,
              carried: Column | None = None, keep_input: bool = True) -> DataFrame:
    """Add ``window_end``, ``prior_max`` and ``late`` to events with ``event_ts`` and arrival columns.

    ``late`` is true when ``prior_max >= window_end + delay_ms``.
    """
    marked = with_prior_max(
        events.withColumn("window_end", window_end(F.col("event_ts"), size_ms)),
        "event_ts", slice_ms=slice_ms, carried=carried, keep_input=keep_input,
    )
    deadline_us = F.unix_micros(F.col("window_end")) + F.lit(int(delay_ms) * 1000)
    late = F.coalesce(F.unix_micros(F.col("prior_max")) >= deadline_us, F.lit(False))
    return marked.withColumn("late", late)
