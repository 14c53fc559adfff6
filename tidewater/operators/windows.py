"""Tumbling-window aggregates over batch tables.

These compute window ends with integer arithmetic (``functions.window_end``),
which keeps the whole projection and partial aggregation inside one
code-generated stage.  Streaming jobs use Spark's ``window()`` instead so the
state store can evict closed windows (see ``tidewater.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timing import window_end


def windowed_count(df: DataFrame, ts_col: str, size_ms: int, keys: list[str] | tuple[str, ...],
                   counted: Column | None = None, out: str = "count") -> DataFrame:
    """Rows per (keys, window) with at least one row; ``out`` counts ``counted`` non-NULLs.

    With ``counted=None`` every row counts.  Spark aggregates partially before
    the shuffle, so a hot key costs one row per task, not one per event.
    """
    cols = [*keys, window_end(F.col(ts_col), size_ms).alias("window_end")]
    if counted is None:
        return df.select(*cols).groupBy(*keys, "window_end").agg(F.count(F.lit(1)).alias(out))
    return (
        df.select(*cols, counted.alias("_counted"))
        .groupBy(*keys, "window_end")
        .agg(F.count("_counted").alias(out))
    )


def windowed_mean(df: DataFrame, ts_col: str, size_ms: int, keys: list[str], value_col: str,
                  out: str = "avg") -> DataFrame:
    """Mean of ``value_col`` per (keys, window); NaN and infinities follow IEEE arithmetic."""
    return (
        df.select(*keys, window_end(F.col(ts_col), size_ms).alias("window_end"), value_col)
        .groupBy(*keys, "window_end")
        .agg(F.avg(value_col).alias(out))
    )


def busiest_per_window(counts: DataFrame, key: str, hits: str = "hits") -> DataFrame:
    """Per window, the key with the most hits; ties go to the smallest key.

    Uses an aggregate (``min`` over ``(-hits, key)``) rather than a ranking
    window, so it also runs on streams and needs no per-window sort.
    """
    best = F.min(F.struct((-F.col(hits)).alias("neg"), F.col(key).alias("k")))
    return (
        counts.groupBy("window_end")
        .agg(best.alias("_best"))
        .select("window_end", F.col("_best.k").alias(key), (-F.col("_best.neg")).alias(hits))
    )
