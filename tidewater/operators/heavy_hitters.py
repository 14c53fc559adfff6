"""Approximate heavy hitters per window with mergeable Misra-Gries summaries.

A summary with ``k`` counters over ``N`` items under-counts each item by at
most ``N / (k + 1)`` and never over-counts.  The same holds for the added
counters of several summaries and all their items together, so summaries merge
by plain addition (Agarwal et al., "Mergeable Summaries", PODS 2012, cut the sum
back to ``k`` counters, which only a merge that must stay small needs).

Plan:

1. ``mapInPandas``: each task folds its rows, one Arrow batch at a time, into
   one summary per window; it holds ``HELD_WINDOWS`` of them at most and hands
   all on when more windows come, so its memory has a bound however many
   windows it meets;
2. counters are added per window and item, partially before the shuffle and
   spread over all tasks: no task sees a whole window;
3. an item is reported when its estimate is at least ``report_share * N``.

With ``k = 1000`` and ``report_share = 0.009`` every item holding at least 1%
of a window is reported, none holding less than 0.9% is, and every estimate
is within 0.1% of the window's count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.session import ship_package

DEFAULT_COUNTERS = 1000
DEFAULT_REPORT_SHARE = 0.009
HELD_WINDOWS = 64  # summaries that a task holds at a time

SUMMARY_SCHEMA = StructType([
    StructField("window_end", TimestampType()),
    StructField("_group", LongType()),
    StructField("item", StringType()),
    StructField("cnt", LongType()),
    StructField("total", LongType()),
])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction of weighted counters to at most ``k`` entries."""
    if len(counts) <= k:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - (k + 1))[len(counts) - (k + 1)]
    reduced = counts - cut
    return reduced[reduced > 0]


def _rows(summaries: dict, totals: dict, task: int) -> pd.DataFrame:
    """The counters of each window, and one row without an item that holds its number of items."""
    parts = []
    for w, counts in summaries.items():
        parts.append(pd.DataFrame({"window_end": w, "_group": task, "item": counts.index.astype(object),
                                   "cnt": counts.to_numpy(dtype="int64"), "total": 0}))
        parts.append(pd.DataFrame({"window_end": [w], "_group": [task], "item": [None],
                                   "cnt": [0], "total": [totals[w]]}))
    return pd.concat(parts, ignore_index=True)


def _summarize(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        summaries: dict = {}
        totals: dict = {}
        for pdf in batches:
            for w, grp in pdf.groupby("window_end", sort=False):
                if w not in summaries and len(summaries) == HELD_WINDOWS:
                    yield _rows(summaries, totals, task)
                    summaries, totals = {}, {}
                counts = grp["item"].value_counts()
                prev = summaries.get(w)
                merged = counts if prev is None else prev.add(counts, fill_value=0)
                summaries[w] = _prune(merged.astype("int64"), k)
                totals[w] = totals.get(w, 0) + len(grp)
        if summaries:
            yield _rows(summaries, totals, task)
    return run


def summarize(items: DataFrame, k: int = DEFAULT_COUNTERS) -> DataFrame:
    """Per-task summaries (``window_end, _group, item, cnt, total``) of ``window_end, item`` rows."""
    ship_package(items.sparkSession)
    return items.select("window_end", "item").mapInPandas(_summarize(k), SUMMARY_SCHEMA)


def report(summaries: DataFrame, report_share: float = DEFAULT_REPORT_SHARE) -> DataFrame:
    """Add up any set of summaries and report items at or above ``report_share`` of their window."""
    totals = summaries.groupBy("window_end").agg(F.sum("total").alias("_n"))
    counters = (
        summaries.where(F.col("item").isNotNull())
        .groupBy("window_end", "item").agg(F.sum("cnt").alias("est_hits"))
    )
    return counters.join(totals, "window_end").where(
        F.col("est_hits") >= F.col("_n") * F.lit(report_share)).select("window_end", "item", "est_hits")


def heavy_hitters(items: DataFrame, k: int = DEFAULT_COUNTERS,
                  report_share: float = DEFAULT_REPORT_SHARE) -> DataFrame:
    """Per ``window_end``, items whose estimated count is at least ``report_share`` of the window.

    ``items`` has ``window_end`` (timestamp) and ``item`` (string, non-NULL).
    Output: ``window_end, item, est_hits``.
    """
    return report(summarize(items, k), report_share)
