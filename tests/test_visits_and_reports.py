"""Visits, the IP report and the repaired archive against plain restatements in Python over the stored tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.operators.sessions import device_sessions
from tidewater.operators.tracker import parse_messages
from tidewater.plans import archive, sql_views, traffic


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_device_sessions(spark, tables):
    pages = {(r.kafka_partition, r.kafka_offset): r.curpageurl for r in traffic.decoded_messages(spark, tables).collect()}
    by_device = defaultdict(list)
    for r in traffic.valid_traffic_events(spark, tables).collect():
        if r.guid:
            by_device[r.guid].append((r.fronttime, r.kafka_partition, r.kafka_offset, r.userid))
    want = []
    for guid, events in by_device.items():
        visits = []
        for e in sorted(events, key=lambda e: e[:3]):
            if not visits or e[0] - visits[-1][-1][0] > 300_000:
                visits.append([])
            visits[-1].append(e)
        for v in visits:
            seen = [p for e in v if (p := pages[e[1], e[2]])]
            members = [e[3] for e in v if e[3] and len(e[3]) >= 10]
            want.append((guid, v[0][0], v[-1][0], len(v), len(set(seen)), seen[0] if seen else None, seen[-1] if seen else None,
                         members[-1] if members else None))
    got = [tuple(r) for r in traffic.device_sessions(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_sessions_span_slices(spark):
    minutes = [0, 4, 8, 58, 62, 66, 118, 200]
    rows = [("d", m * 60_000, None, "u", 0, i) for i, m in enumerate(minutes)]
    events = spark.createDataFrame(rows, "guid string, fronttime long, curpageurl string, userid string, kafka_partition int, kafka_offset long")
    found = sorted((r.start_ms // 60_000, r.end_ms // 60_000, r.events) for r in device_sessions(events).collect())
    assert found == [(0, 8, 3), (58, 66, 3), (118, 118, 1), (200, 200, 1)]


def test_attack_ip_report(spark, tables):
    hits, rows = defaultdict(lambda: defaultdict(int)), defaultdict(list)
    records = traffic.decoded_messages(spark, tables).withColumn("us", F.unix_micros("kafka_ts"))
    for r in records.where("ip is not null").collect():
        hits[r.us // 60_000_000][r.ip] += 1
        rows[r.ip].append(r)
    tops = defaultdict(int)
    for counts in hits.values():
        tops[min(counts, key=lambda ip: (-counts[ip], ip.encode()))] += 1
    want = {ip: (n, max(c.get(ip, 0) for c in hits.values()), len(rows[ip]), len({r.guid for r in rows[ip] if r.guid}),
                 len({r.userid for r in rows[ip] if r.userid and len(r.userid) >= 10}), min(r.kafka_ts for r in rows[ip]),
                 max(r.kafka_ts for r in rows[ip])) for ip, n in tops.items()}
    assert {r[0]: tuple(r)[1:] for r in sql_views.attack_ip_report(spark, tables).collect()} == want


def test_repaired_archive(spark, tables):
    stored = spark.read.parquet(f"{tables}/tracker_archive.parquet").select("days", "hours", "ten_min", "line").collect()
    want = set()
    for days, hours, ten_min, line in map(tuple, stored):
        fields = line.split("\t")
        if len(fields) == 31:
            time = spark_time(fields[0])
            want.add((*(time or (days, hours, ten_min)), line))
    found = [tuple(r) for r in archive.repaired_archive(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def spark_time(text):
    from datetime import datetime
    try:
        time = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return (time.strftime("%Y%m%d"), time.strftime("%H"), f"{time.minute // 10}0") if len(text) == 19 else None


# Made-up messages: one object, then text that closes the array which the parser wraps around it.
@pytest.mark.parametrize("value,decodes", [('{"ip":"a"}', True), (' {} ', True), ('{"ip":"a"}] x}', False), ('{"ip":"a"},{"guid":"1"}] x}', False),
                                           ('{"ip":"a"}{}', False), ('{"ip":"a"},{}', False)])
def test_one_object_and_nothing_else(spark, value, decodes):
    assert parse_messages(spark.createDataFrame([(value,)], "msg_value string")).first()["_decoded"] == decodes
