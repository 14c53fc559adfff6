"""The member presence job on a stream.

Per micro-batch: decode the topic, set bad messages and member events without
a usable client time aside, throttle member events per (day, member) in
Spark's state store (``applyInPandasWithState``), then enrich, geofence and
segment each changed winner and upsert it into the presence table
(``foreachBatch`` + ``PresenceTable``).

Throttle batches are 20 s buckets of broker time, not trigger intervals, so
a stream gives the same table as the batch replay however its triggers fall
and in whatever order the buckets' rows reach it.  The state of a
(day, member) holds the frontier rows of its recent buckets (those still
within the watermark delay) and the accepted time before them; whenever rows
arrive, the retained buckets are folded again from there, and buckets that
fall behind the delay are folded into that base and forgotten.  Rows are
reduced to bucket frontiers before the shuffle and again chunk by chunk, so a
very active member never needs all of its micro-batch rows in memory at once.

Handing a key and its state to Python costs far more than throttling a member,
so the members of a day share a fixed number of keys, the slots.  State expires
24 h of broker time after a slot's newest event; the day is part of the key, so
expiry only frees memory.  It waits for the next micro-batch with messages.

Every partition of the state costs each micro-batch a Python task and a commit,
over half a second together even if it holds nothing.  So there are at most
``state_partitions``, however many shuffle partitions the session has.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.operators import presence as ops
from tidewater.operators.throttle import GAP_MS
from tidewater.operators.tracker import ARRIVAL_COLUMNS, decode_tracker, decoded_from, parse_messages, quarantined_from
from tidewater.session import settings, ship_package
from tidewater.sources.presence_table import PresenceTable
from tidewater.streaming.sinks import BATCH_COLUMN, read_batch, read_batches, write_batch

STATE_TIMEOUT_MS = 86_400_000
BATCH_MS = 20_000


def _interval_ms(text: str) -> int:
    """Milliseconds of a watermark delay such as '10 minutes' or '90 seconds'."""
    amount, unit = text.split()
    scale = {"millisecond": 1, "second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    return int(float(amount) * scale[unit.rstrip("s")])
# Broker times of different partitions interleave; rows this far behind the newest are still throttled.
ARRIVAL_DELAY = "10 minutes"

_WINNER_SCHEMA = StructType([
    StructField("dt", StringType()),
    StructField("userid", StringType()),
    StructField("batch", LongType()),
    StructField("arrival_us", LongType()),
    StructField("kafka_partition", LongType()),
    StructField("kafka_offset", LongType()),
    StructField("fronttime", LongType()),
    StructField("coordinate", StringType()),
    StructField("last_seen", LongType()),
    StructField("accepted_batches", LongType()),
])
# The members of a slot as a JSON object.  The value of each member is JSON text again, so
# those without new events are carried over unread.  It holds base: accepted time before the
# oldest retained bucket; done: winners among buckets already dropped from the history; hist:
# frontier rows of the retained buckets; last: the winner emitted last.
_STATE_SCHEMA = StructType([StructField("members", StringType())])
SLOTS = 1024  # per day; the state in a checkpoint depends on it
_HIST_COLUMNS = ["batch", "arrival_us", "kafka_partition", "kafka_offset", "fronttime", "coordinate"]
_ORDER = ["arrival_us", "kafka_partition", "kafka_offset"]
_BUCKET, _ARRIVAL, _FRONTTIME = itemgetter(0), itemgetter(0, 1, 2, 3), itemgetter(4)  # of rows with these columns


def _frontier(rows: pd.DataFrame) -> pd.DataFrame:
    """Per (dt, userid, batch), events whose fronttime beats every later arrival in that group."""
    group = ["dt", "userid", "batch"]
    rows = rows.sort_values([*group, *_ORDER], ascending=[True, True, True, False, False, False],
                            kind="mergesort").reset_index(drop=True)
    keys = [rows[c] for c in group]
    later_max = rows.groupby(keys, sort=False)["fronttime"].cummax().groupby(keys, sort=False).shift(1)
    keep = later_max.isna() | (rows["fronttime"] > later_max)
    return rows[keep.to_numpy()]


def _member_frontier(rows: list[list]) -> list[list]:
    """The frontier of one member's rows, in order of bucket and arrival."""
    kept, bucket, later_max = [], None, None
    for row in sorted(rows, key=_ARRIVAL, reverse=True):
        if _BUCKET(row) != bucket or _FRONTTIME(row) > later_max:
            kept.append(row)
            bucket, later_max = _BUCKET(row), _FRONTTIME(row)
    return kept[::-1]


def _fold(rows: list[list], base: int | None, gap_ms: int) -> list[list]:
    """Winners of the buckets in ``rows`` (sorted by bucket, then arrival) from state ``base``."""
    winners = []
    for _, bucket_rows in groupby(rows, key=_BUCKET):
        accepted = [r for r in bucket_rows if base is None or _FRONTTIME(r) - base > gap_ms]
        if accepted:
            winners.append(accepted[-1])
            base = _FRONTTIME(accepted[-1])
    return winners


def _throttle(gap_ms: int, horizon: int):
    """State function: refold the retained buckets of every member with new rows, in any bucket order."""
    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        dt, _ = key
        if state.hasTimedOut:
            state.remove()
            return
        members = json.loads(state.get[0]) if state.exists else {}
        active: dict[str, list] = {}
        newest_us = None
        for chunk in chunks:
            if not len(chunk):
                continue
            arrived: dict[str, list[list]] = {}
            for userid, *row in zip(*(chunk[c].tolist() for c in ("userid", *_HIST_COLUMNS))):
                arrived.setdefault(userid, []).append(row)
            for userid, rows in arrived.items():
                if userid not in active:
                    active[userid] = json.loads(members[userid]) if userid in members else [None, 0, [], None]
                active[userid][2] = _member_frontier(active[userid][2] + rows)
            top = int(chunk["arrival_us"].max())
            newest_us = top if newest_us is None else max(newest_us, top)
        if not active:
            return
        changed = []
        for userid, (base, done, rows, last) in active.items():
            # Buckets behind the horizon can no longer receive rows (the watermark drops them):
            # fold them into the base and forget their rows.
            cutoff = _BUCKET(rows[-1]) - horizon
            old_winners = _fold([r for r in rows if _BUCKET(r) < cutoff], base, gap_ms)
            if old_winners:
                base, done = _FRONTTIME(old_winners[-1]), done + len(old_winners)
            kept = [r for r in rows if _BUCKET(r) >= cutoff]
            winners = _fold(kept, base, gap_ms)
            latest = (winners or old_winners or [last])[-1]
            members[userid] = json.dumps([base, done, kept, latest])
            if latest != last:
                changed.append((dt, userid, *latest, _FRONTTIME(latest), done + len(winners)))
        state.update((json.dumps(members),))
        state.setTimeoutTimestamp(newest_us // 1000 + STATE_TIMEOUT_MS)
        if changed:
            yield pd.DataFrame(changed, columns=_WINNER_SCHEMA.names)
    return step


_SLIM_SCHEMA = StructType([
    StructField("dt", StringType()),
    StructField("userid", StringType()),
    StructField("batch", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("arrival_us", LongType()),
    StructField("kafka_partition", LongType()),
    StructField("kafka_offset", LongType()),
    StructField("fronttime", LongType()),
    StructField("coordinate", StringType()),
])


def _local_frontiers(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map-side combiner: each chunk keeps only its per-(dt, userid, batch) frontier."""
    for chunk in chunks:
        if len(chunk):
            yield _frontier(chunk)


def throttled_updates(member_events: DataFrame, gap_ms: int = GAP_MS, delay: str = ARRIVAL_DELAY) -> DataFrame:
    """Stateful throttle over streaming member events: changed (dt, userid) winners per micro-batch.

    Each input chunk is first reduced to its batch frontiers (stateless, before
    the shuffle), so a very active member sends a few rows per chunk, not all
    of its events, to the task holding its state.  The watermark on broker
    time drives state expiry (24 h after a slot's newest event); events more
    than ``delay`` behind the newest broker time are dropped as late.
    """
    ship_package(member_events.sparkSession)
    slim = member_events.select(
        "dt", "userid", "batch", "kafka_ts", F.unix_micros("kafka_ts").alias("arrival_us"),
        F.col("kafka_partition").cast("bigint").alias("kafka_partition"), "kafka_offset",
        "fronttime", "coordinate",
    )
    reduced = slim.mapInPandas(_local_frontiers, _SLIM_SCHEMA).withWatermark("kafka_ts", delay)
    horizon = -(-_interval_ms(delay) // BATCH_MS) + 1
    slots = reduced.withColumn("slot", F.pmod(F.xxhash64("userid"), F.lit(SLOTS)))
    return slots.groupBy("dt", "slot").applyInPandasWithState(
        _throttle(gap_ms, horizon), _WINNER_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout,
    )


_NEWEST_SCHEMA = "read_batch bigint, newest_ms bigint"
_LATE_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_ts timestamp, dt string, userid string, fronttime bigint, "
                "read_seq bigint, read_ts timestamp, behind_ms bigint")


@dataclass
class PresenceStream:
    """One presence job: its dimensions, its initial table and a shared folder it owns.

    ``profiles`` and ``stores`` may be functions that read the tables; they are
    called for every micro-batch.  A table with a timestamp ``valid_from`` holds
    versions: each row is built from those that were valid when its event arrived,
    whichever micro-batch the event falls in.  Without it the table as read counts.

    Every micro-batch appends its changed rows as a delta; every
    ``compact_every`` batches the deltas are merged into a new base, so reads
    never have to merge more than that many deltas.

    At most ``state_partitions`` tasks share the throttle's state; a few per core
    will do.  A checkpoint keeps the number that it was made with.
    """

    root: str
    profiles: DataFrame | Callable[[], DataFrame]
    stores: DataFrame | Callable[[], DataFrame]
    history: DataFrame
    compact_every: int = 180
    delay: str = ARRIVAL_DELAY
    state_partitions: int = 48

    @property
    def table(self) -> PresenceTable:
        return PresenceTable(f"{self.root}/presence", self.history)

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def member_quarantine(self) -> str:
        return f"{self.root}/member_quarantine"

    @property
    def late(self) -> str:
        return f"{self.root}/late_members"

    @property
    def newest(self) -> str:
        return f"{self.root}/state/newest_read"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def winners(self, topic: DataFrame) -> DataFrame:
        """Changed throttle winners per micro-batch, from raw topic rows."""
        records = decode_tracker(topic, ARRIVAL_COLUMNS, ops.MEMBER_FIELDS)
        return throttled_updates(ops.member_events(records), delay=self.delay)

    def set_aside(self, messages: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: write what the presence table leaves out.

        These are undecodable messages, member events without a usable client
        time, and member events that come so late that the throttle may drop
        them.  ``messages`` has ``read_ts``, when they were read.  What was read
        before is remembered as two rows: the last batch, which may go on, and
        all before it.
        """
        spark = messages.sparkSession
        extra = tuple(c for c in ("read_seq", "read_ts") if c in messages.columns)
        parsed = parse_messages(messages, ops.MEMBER_FIELDS)
        # Only the text of undecodable messages is needed again.
        parsed = parsed.withColumn("msg_value", F.when(~F.col("_decoded"), F.col("msg_value"))).persist()
        try:
            records = decoded_from(parsed, (*ARRIVAL_COLUMNS, *extra), ops.MEMBER_FIELDS)
            write_batch(quarantined_from(parsed), self.quarantine, batch_id)
            write_batch(ops.member_event_quarantine(records).select(*ARRIVAL_COLUMNS, "userid", "fronttime"),
                        self.member_quarantine, batch_id)
            batches = ops.newest_before(parsed, read_batch(spark, self.newest, batch_id - 1, _NEWEST_SCHEMA)).persist()
            late = ops.late_member_events(ops.member_events(records, keep=extra), batches, _interval_ms(self.delay))
            write_batch(late.drop("batch", "coordinate"), self.late, batch_id)
            last = batches.agg(F.max("read_batch")).first()[0]
            remembered = batches.groupBy(F.when(F.col("read_batch") == last, last).otherwise(last - 1).alias("read_batch"))
            write_batch(remembered.agg(F.max("newest_ms").alias("newest_ms")), self.newest, batch_id)
            batches.unpersist()
        finally:
            parsed.unpersist()

    def late_members(self, spark) -> DataFrame:
        """Late member events so far, each with how far it lay behind (``behind_ms``)."""
        return read_batches(spark, self.late, _LATE_SCHEMA).drop(BATCH_COLUMN)

    def upsert(self, winners: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: enrich, geofence and segment winners, upsert them as version ``batch_id``."""
        latest = winners.select("dt", "userid", "batch", "fronttime", "coordinate").persist()
        try:
            profiles = self.profiles() if callable(self.profiles) else self.profiles
            stores = self.stores() if callable(self.stores) else self.stores
            self.table.upsert(ops.presence_rows(latest, ops.profiles_of(latest, profiles), stores), batch_id)
        finally:
            latest.unpersist()
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.table.compact(winners.sparkSession, batch_id)

    def start(self, topic: DataFrame, trigger: dict | None = None, upsert=None):
        """Start the presence query and the one that writes what it leaves out."""
        writer = (
            self.winners(topic).writeStream.outputMode("update").foreachBatch(upsert or self.upsert)
            .option("checkpointLocation", f"{self.checkpoint}/presence")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        partitions = min(self.state_partitions, int(topic.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        with settings(topic.sparkSession, {"spark.sql.shuffle.partitions": str(partitions),
                                           "spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
            main = writer.start()
        if "read_ts" not in topic.columns:
            topic = topic.withColumn("read_ts", F.current_timestamp())
        side = topic.writeStream.foreachBatch(self.set_aside).option("checkpointLocation", f"{self.checkpoint}/set_aside")
        return [main, (side.trigger(**trigger) if trigger else side).start()]
