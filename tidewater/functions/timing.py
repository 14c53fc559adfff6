"""Time helpers: tumbling window ends, UTC days and arrival micro-batches.

Windows are tumbling, epoch-aligned and half-open, so the end of the window
holding ``t`` is ``t - (t mod size) + size``.  Everything is computed on epoch
microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EVENT_WINDOW_MS = 30_000
# Client times (ms) from here on are in no window: the end of their 30 s window, in microseconds, exceeds 64 bits.
EVENT_TIMES_END_MS = (2 ** 63 - 1) // 1000 // _EVENT_WINDOW_MS * _EVENT_WINDOW_MS


def event_time(fronttime_ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL when outside the representable range."""
    return F.when(fronttime_ms < F.lit(EVENT_TIMES_END_MS), F.timestamp_millis(fronttime_ms))


def window_end(ts: Column, size_ms: int) -> Column:
    """Exclusive end of the ``size_ms`` tumbling window that holds ``ts``."""
    size_us = F.lit(int(size_ms) * 1000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, size_us) + size_us)


def tumbling_window_end(ts_col: str, size: str) -> Column:
    """Window end through Spark's ``window``; streaming state eviction needs this form."""
    return F.window(ts_col, size).end


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts`` as ``yyyy-MM-dd`` text."""
    us = F.unix_micros(ts)
    days = (us - F.pmod(us, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int")).cast("string")


def arrival_batch(ts: Column, batch_ms: int = 20_000) -> Column:
    """Index of the ``batch_ms`` arrival bucket: ``floor(epoch ms / batch_ms)``."""
    ms = F.unix_millis(ts)
    size = F.lit(int(batch_ms))
    return ((ms - F.pmod(ms, size)) / size).cast("bigint")
