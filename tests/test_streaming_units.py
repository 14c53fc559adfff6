"""Streaming building blocks driven directly with small, made-up micro-batches."""

import json
import os
import uuid
from datetime import datetime, timedelta

from tidewater.operators.presence import PRESENCE_COLUMNS
from tidewater.sources.presence_table import PresenceTable
from tidewater.sources.topic import from_kafka_records
from tidewater.streaming.app_traffic import AppTrafficStream
from tidewater.streaming.presence import SLOTS, PresenceStream, throttled_updates

TOPIC = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, msg_value string"


def test_kafka_records_map_to_topic_columns(spark):
    records = spark.createDataFrame(
        [(b"dev-1", b'{"ip":"1.2.3.4"}', "trk", 3, 17, datetime(2024, 3, 1, 21, 0), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    row = from_kafka_records(records).first()
    assert tuple(row) == ("trk", 3, 17, datetime(2024, 3, 1, 21, 0), "dev-1", '{"ip":"1.2.3.4"}')


def _presence_rows(spark, rows):
    cols = ", ".join(f"{c} {'int' if c in ('isornot', 'state') else 'string'}" for c in PRESENCE_COLUMNS)
    full = [(u, None, None, None, None, None, "0001", t, 0, 1, "4", None, dt, None) for u, dt, t in rows]
    return spark.createDataFrame(full, cols)


def test_presence_table_versions(spark, scratch_dir):
    history = _presence_rows(spark, [("a", "d1", "1"), ("a", "d1", "2"), ("b", "d2", "3")])
    table = PresenceTable(os.path.join(scratch_dir, f"presence-{uuid.uuid4().hex}"), history)
    key = lambda df: sorted((r.userid, r.dt, r.time) for r in df.collect())
    assert key(table.read(spark)) == key(history)

    table.upsert(_presence_rows(spark, [("a", "d1", "9")]), 0)
    after0 = key(table.read(spark))
    assert after0 == [("a", "d1", "9"), ("b", "d2", "3")]

    table.upsert(_presence_rows(spark, [("c", "d2", "4")]), 1)
    after1 = key(table.read(spark))
    assert after1 == [("a", "d1", "9"), ("b", "d2", "3"), ("c", "d2", "4")]

    table.upsert(_presence_rows(spark, [("c", "d2", "4")]), 1)
    assert key(table.read(spark)) == after1
    assert key(table.read(spark, max_delta=0)) == after0

    table.compact(spark, 1)
    table.compact(spark, 1)
    assert key(table.read(spark)) == after1
    table.upsert(_presence_rows(spark, [("b", "d2", "7"), ("a", "d1", "8")]), 2)
    assert key(table.read(spark)) == [("a", "d1", "8"), ("b", "d2", "7"), ("c", "d2", "4")]
    assert key(table.read(spark, max_delta=1)) == after1
    assert key(history) == [("a", "d1", "1"), ("a", "d1", "2"), ("b", "d2", "3")]


def test_compaction_writes_changed_days_only(spark, scratch_dir):
    history = _presence_rows(spark, [(u, f"2024-03-0{d}", "1") for u in "ab" for d in range(1, 6)])
    root = os.path.join(scratch_dir, f"presence-{uuid.uuid4().hex}")
    table = PresenceTable(root, history)
    key = lambda df: sorted((r.userid, r.dt, r.time) for r in df.collect())
    table.upsert(_presence_rows(spark, [("a", "2024-03-05", "2")]), 0)
    table.compact(spark, 0)
    table.upsert(_presence_rows(spark, [("c", "2024-03-04", "3"), ("a", "2024-03-05", "4")]), 1)
    table.upsert(_presence_rows(spark, [("c", "2024-03-04", "5")]), 2)
    table.compact(spark, 2)
    table.compact(spark, 3)  # nothing new
    written = sorted(f"{v}/{d}" for v in os.listdir(f"{root}/base") if "=" in v for d in os.listdir(f"{root}/base/{v}") if "=" in d)
    assert written == ["version=0/day=2024-03-05", "version=2/day=2024-03-04", "version=2/day=2024-03-05"]
    expected = {(r.userid, r.dt): "1" for r in history.collect()} | {("a", "2024-03-05"): "4", ("c", "2024-03-04"): "5"}
    assert key(table.read(spark)) == sorted((*k, t) for k, t in expected.items())
    table.publish(_presence_rows(spark, [("z", "2024-03-09", "9"), ("y", None, "8")]), 4)
    table.upsert(_presence_rows(spark, [("z", "2024-03-09", "10")]), 5)
    table.compact(spark, 5)
    assert {(r.userid, r.dt, r.time) for r in table.read(spark).collect()} == {("z", "2024-03-09", "10"), ("y", None, "8")}


def test_presence_table_reads_few_files_after_many_batches(spark, scratch_dir):
    history = _presence_rows(spark, [("a", "d1", "0")])
    root = os.path.join(scratch_dir, f"presence-{uuid.uuid4().hex}")
    table = PresenceTable(root, history)
    for version in range(9):
        table.upsert(_presence_rows(spark, [("a", f"d{version % 2}", str(version))]), version)
        if version % 3 == 2:
            table.compact(spark, version)
            # A failure before the micro-batch's own commit runs both steps again.
            table.upsert(_presence_rows(spark, [("a", f"d{version % 2}", str(version))]), version)
            table.compact(spark, version)
    table.upsert(_presence_rows(spark, [("b", "d1", "9")]), 9)
    assert sorted((r.userid, r.dt, r.time) for r in table.read(spark).collect()) == [("a", "d0", "8"), ("a", "d1", "7"), ("b", "d1", "9")]
    stored = lambda folder: [f for f in os.listdir(f"{root}/{folder}") if f.endswith(".parquet")]
    assert sorted(os.listdir(f"{root}/states")) == ["slot-0", "slot-1"]
    assert len(stored("states/slot-0")) == len(stored("states/slot-1")) == len(stored("log/after-8")) == 1


def test_app_traffic_batches_apply_the_row_rule_across_batches(spark, scratch_dir):
    base = datetime(2024, 3, 1, 21, 0, 0)
    arrive = base + timedelta(hours=1)
    offset = iter(range(100))

    def batch(seconds):
        rows = []
        for s in seconds:
            o = next(offset)
            value = json.dumps({"fronttime": int((base + timedelta(seconds=s)).timestamp() * 1000), "appid": "1"})
            rows.append(("t", 0, o, arrive + timedelta(seconds=o), None, value))
        return spark.createDataFrame(rows, TOPIC)

    job = AppTrafficStream(os.path.join(scratch_dir, f"apps-{uuid.uuid4().hex}"), size_ms=10_000)
    batches = [batch([1, 25]), batch([2]), batch([3, 21]), batch([45])]
    for i, b in enumerate(batches):
        job.process(b, i)
    job.process(batches[2], 2)  # the same batch again, as after a failure before its commit
    job.process(batches[3], 3)

    counts = {(r.window_end - base).seconds: r.event_count for r in job.window_counts(spark).collect()}
    assert counts == {10: 1, 30: 2, 50: 1}
    closed = {(r.window_end - base).seconds for r in job.window_counts(spark, include_open=False).collect()}
    assert closed == {10, 30}
    late = sorted((r.event_ts - base).seconds for r in job.late_events(spark).collect())
    assert late == [2, 3]


def test_bounded_delay_closes_window_at_end_plus_delay(spark, scratch_dir):
    base = datetime(2024, 3, 1, 21, 0, 0)
    arrive = base + timedelta(hours=1)

    def batch(offset, ms):
        value = json.dumps({"fronttime": int(base.timestamp() * 1000) + ms, "appid": "1"})
        return spark.createDataFrame([("t", 0, offset, arrive + timedelta(seconds=offset), None, value)], TOPIC)

    job = AppTrafficStream(os.path.join(scratch_dir, f"bounded-{uuid.uuid4().hex}"), size_ms=10_000, delay_ms=3_500)
    job.process(batch(0, 1_000), 0)
    job.process(batch(1, 13_499), 1)
    assert job.window_counts(spark, include_open=False).count() == 0
    job.process(batch(2, 13_500), 2)
    closed = [(r.window_end - base).seconds for r in job.window_counts(spark, include_open=False).collect()]
    assert closed == [10]


def test_members_share_the_keys_of_the_throttle(spark, scratch_dir):
    """Made-up events, two of each member: the state has far fewer keys than the day has members."""
    root, members = os.path.join(scratch_dir, f"throttle-{uuid.uuid4().hex}"), 3 * SLOTS
    events = spark.range(2 * members).selectExpr(
        "'2024-03-01' dt", f"concat('member-', id % {members}) userid", f"id div {members} batch",
        f"timestamp_seconds(1709280000 + 20 * (id div {members})) kafka_ts", "0 kafka_partition", "id kafka_offset",
        f"1709280000000 + 200000 * (id div {members}) * (1 + id % 2) fronttime", "'31.2,121.4' coordinate")
    events.write.parquet(f"{root}/events")
    seen = []
    query = (throttled_updates(spark.readStream.schema(events.schema).parquet(f"{root}/events")).writeStream.outputMode("update")
             .foreachBatch(lambda rows, _: seen.extend(rows.collect())).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert {r.userid: r.accepted_batches for r in seen} == {f"member-{i}": 1 + i % 2 for i in range(members)}
    assert len(seen) == members
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= SLOTS


def test_presence_state_has_its_own_partitions_and_needs_no_empty_batches(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"presence-{uuid.uuid4().hex}")
    message = json.dumps({"userid": "1000000001", "fronttime": 1709326800000})  # made up for the test
    spark.createDataFrame([("trk", 0, 1, datetime(2024, 3, 1, 21, 0), None, message)], TOPIC).write.parquet(f"{root}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = []
    job = PresenceStream(f"{root}/job", None, None, None, state_partitions=3)
    queries = job.start(spark.readStream.schema(TOPIC).parquet(f"{root}/landing"), trigger={"availableNow": True},
                        upsert=lambda winners, _: rows.extend(winners.select("userid", "fronttime").collect()))
    for query in queries:
        query.awaitTermination()
    assert [tuple(r) for r in rows] == [("1000000001", 1709326800000)]
    assert [p.numInputRows for p in queries[0].recentProgress] == [1]
    assert queries[0].recentProgress[0].stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
