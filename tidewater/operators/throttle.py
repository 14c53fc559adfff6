"""Per member and day throttle: accept an event if it is the member's first that
day, or more than five minutes (client time) after the last accepted one.

Events arrive in micro-batches.  Inside a batch every event is compared with
the state as it stood at the batch start, and the accepted event that arrived
last wins and becomes the new state.  Because the state is the throttle's own
output, no window function or de-duplication expresses it; it is a fold per
(day, member) over batches.

Scale: a single scripted member may send a large share of all traffic, so
rows are reduced before they are grouped.  For a given threshold ``t`` the
winner of a batch is the latest-arriving event with ``fronttime > t``; only
events whose ``fronttime`` is larger than that of every later arrival in the
same batch (the batch's frontier) can ever win.  A window over salted pieces
of each (day, member, batch) keeps just their frontiers (usually one row per
piece), spreading a hot member's batch over many tasks.  Client times that fall
with arrival all stay, so the fold reads its rows as a sorted stream and never
gathers a member's day.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ship_package

GAP_MS = 300_000
KEY = ("dt", "userid")
# Arrival order inside a batch: arrival time, then partition, then offset.
DEFAULT_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")


def _frontier_within(events: DataFrame, group: list, order: tuple[str, str, str]) -> DataFrame:
    later = (
        Window.partitionBy(*group)
        .orderBy(*[F.col(c).desc() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_later = events.withColumn("_later_max", F.max("fronttime").over(later))
    return with_later.where(
        F.col("_later_max").isNull() | (F.col("fronttime") > F.col("_later_max"))
    ).drop("_later_max")


def batch_frontier(events: DataFrame, order: tuple[str, str, str] = DEFAULT_ORDER,
                   salt_buckets: int = 16) -> DataFrame:
    """Reduce each (dt, userid, batch) to a superset of its frontier.

    The frontier is the set of events with a larger fronttime than every later
    arrival in the batch.  The frontier of a union lies within the union of
    the parts' frontiers, so a hot member's batch is cut into
    ``salt_buckets`` pieces reduced on as many tasks; the fold, which is
    correct on any superset of the frontier, finishes the job.
    """
    group = [*KEY, "batch"]
    if salt_buckets and salt_buckets > 1:
        events = events.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(int(salt_buckets))))
        return _frontier_within(events, [*group, "_salt"], order).drop("_salt")
    return _frontier_within(events, group, order)


def _winners_of_sorted(gap_ms: int):
    """Winners from rows in the order of member-day, batch and arrival.

    Only the member's state and the winner so far are held, however long a
    member's day is.
    """
    def run(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = state = at_start = None
        held: pa.RecordBatch | None = None  # winner of the current batch, from an earlier chunk
        for rows in chunks:
            won, latest = [], None
            for i, (*now, fronttime) in enumerate(zip(*(rows[c].to_pylist() for c in (*KEY, "batch", "fronttime")))):
                if now != batch:
                    if latest is not None:
                        won.append(latest)
                    elif held is not None:
                        yield held
                    latest = held = None
                    if batch is None or now[:-1] != batch[:-1]:
                        state = None
                    batch, at_start = now, state
                if at_start is None or fronttime - at_start > gap_ms:
                    latest, held, state = i, None, fronttime
            yield rows.take(pa.array(won, pa.int64()))
            if latest is not None:
                held = rows.take(pa.array([latest], pa.int64()))
        if held is not None:
            yield held
    return run


def throttle_winners(events: DataFrame, gap_ms: int = GAP_MS,
                     order: tuple[str, str, str] = DEFAULT_ORDER) -> DataFrame:
    """Batch winners: one row per (dt, userid, batch) whose batch accepted an event.

    ``events`` needs ``dt, userid, batch, fronttime, coordinate`` and the three
    ``order`` columns.  Output: ``dt, userid, batch``, the order columns,
    ``fronttime`` and ``coordinate``.
    """
    ship_package(events.sparkSession)
    columns = list(dict.fromkeys((*KEY, "batch", *order, "fronttime", "coordinate")))
    frontier = batch_frontier(events, order).select(*columns)
    return (frontier.repartition(*KEY).sortWithinPartitions(*KEY, "batch", *order)
            .mapInArrow(_winners_of_sorted(gap_ms), frontier.schema))


def last_seen(winners: DataFrame) -> DataFrame:
    """Per (dt, userid): the last accepted client time and the number of accepting batches.

    Accepted times only ever increase, so the last one is the maximum.
    """
    return winners.groupBy(*KEY).agg(
        F.max("fronttime").alias("last_seen"),
        F.count(F.lit(1)).alias("accepted_batches"),
    )


def latest_winner(winners: DataFrame) -> DataFrame:
    """The winner of each (dt, userid)'s last accepting batch."""
    cols = [c for c in winners.columns if c not in KEY]
    latest = F.max_by(F.struct(*cols), F.col("batch"))
    return winners.groupBy(*KEY).agg(latest.alias("_w")).select(*KEY, "_w.*")
