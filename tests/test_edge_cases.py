"""Edge cases of each rule on small rows built here (values are made up for the tests)."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.functions import member_segment, strict_timestamp, whitespace_pieces, word_tokens
from tidewater.operators import presence as P
from tidewater.operators.lines import decode_sensor_lines, quarantine_sensor_lines
from tidewater.operators.throttle import last_seen, throttle_winners
from tidewater.operators.tracker import app_id, decode_tracker, quarantine_tracker, valid_events
from tidewater.operators.traffic import busiest_ip, ip_hits, on_time_app_counts, late_rows
from tidewater.operators.windows import windowed_count

T0 = datetime(2024, 3, 1, 21, 0, 0)
TOPIC = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, msg_value string"


def topic(spark, values, start=T0, step_ms=1000):
    rows = [("t", 0, i, start + timedelta(milliseconds=i * step_ms), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def col_values(df, name):
    return [r[name] for r in df.orderBy("kafka_offset").collect()]


def test_fronttime_accepts_integers_and_digit_strings_only(spark):
    values = ['{"fronttime":12}', '{"fronttime":"12"}', '{"fronttime":"x"}', '{}', '{"fronttime":-5}',
              '{"fronttime":"-5"}', '{"fronttime":1.0}', '{"fronttime":99999999999999999999}',
              '{"fronttime":" 12"}', '{"fronttime":null}']
    assert col_values(decode_tracker(topic(spark, values)), "fronttime") == [12, 12, 0, 0, -5, 0, 0, 0, 0, 0]


def test_fields_keep_text_and_render_other_json_as_text(spark):
    values = ['{"nettype":"wifi","ip":5,"os":{"a":[1, 2]},"guid":null,"userid":"","display":true}']
    row = decode_tracker(topic(spark, values)).first()
    assert (row.nettype, row.ip, row.os, row.guid, row.userid, row.display) == ("wifi", "5", '{"a":[1,2]}', None, "", "true")


def test_only_one_json_object_decodes(spark):
    bad = ["{bad", "[1]", "", "   ", "null", '"s"', "12", '{"a":1} z', '{"a":"x",}', "{'a':'x'}",
           '{"a":1}{"b":2}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}\n{"b":2}', '{"a":1}}']
    good = [' {"ip":"y"} ', "{}", '{"ip":"a"}\n', '{"ip":"}{"}', '{"os":{"a":[1,{"b":"]"}]}}']
    df = topic(spark, bad + good)
    assert sorted(col_values(quarantine_tracker(df), "msg_value")) == sorted(bad)
    assert len(decode_tracker(df).collect()) == len(good)


def test_app_id_is_strict(spark):
    df = spark.createDataFrame([(v,) for v in ["12", "+12", " 12", "12.0", "0", None, "abc", "99999999999999999999", "12\r"]],
                               "appid string")
    assert [r[0] for r in df.select(app_id(F.col("appid"))).collect()] == [12, 12, -1, -1, 0, -1, -1, -1, -1]


def test_valid_events_need_client_time_and_positive_app(spark):
    values = [json.dumps({"fronttime": 1, "appid": a}) for a in ["12", "+12", " 12", "0"]] + ['{"appid":"3"}']
    kept = valid_events(decode_tracker(topic(spark, values)))
    assert sorted(r.appid for r in kept.collect()) == [12, 12]


def test_server_time_is_strict(spark):
    texts = ["2024-03-01 21:00:07", "2024-13-01 00:00:00", "2024-3-1 9:5:3", "2024-02-30 00:00:00",
             "2024-03-01 21:00:07 ", "2024-03-01T21:00:07", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(strict_timestamp(F.col("s")).alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[0] == datetime(2024, 3, 1, 21, 0, 7)
    assert got[1:] == [None] * 6


def test_whitespace_split_keeps_inner_empties(spark):
    lines = [" a  b ", "", "  ", "a\tb\x0bc", "a b", "x\r\n"]
    df = spark.createDataFrame([(s,) for s in lines], "line string").select(whitespace_pieces(F.col("line")).alias("w"))
    assert [r.w for r in df.collect()] == [["", "a", "", "b"], [""], [], ["a", "b", "c"], ["a b"], ["x"]]


def test_word_tokens_are_ascii_words_after_lowercasing(spark):
    texts = ["Café 北京 a_b", '{"x":1}', "", "ÀB--cd"]
    df = spark.createDataFrame([(s,) for s in texts], "t string").select(word_tokens(F.col("t")).alias("w"))
    assert [r.w for r in df.collect()] == [["caf", "a_b"], ["x", "1"], [], ["b", "cd"]]


def test_window_edges_are_half_open(spark):
    ms = int(T0.timestamp() * 1000) // 30000 * 30000
    df = spark.createDataFrame([(ms + 29_999, 1), (ms + 30_000, 1)], "ft bigint, k int").select(
        "k", F.timestamp_millis("ft").alias("ts"))
    ends = sorted(r.window_end for r in windowed_count(df, "ts", 30_000, ["k"]).collect())
    assert [int(e.timestamp() * 1000) for e in ends] == [ms + 30_000, ms + 60_000]


def test_null_ip_is_one_group_with_zero_hits(spark):
    values = ['{"ip":null}', "{}", '{"ip":"1.1.1.1"}']
    hits = {r.ip: r.hits for r in ip_hits(decode_tracker(topic(spark, values))).collect()}
    assert hits == {None: 0, "1.1.1.1": 1}


def test_busiest_ip_ties_go_to_smallest(spark):
    values = ['{"ip":"b"}', '{"ip":"a"}', '{"ip":"b"}', '{"ip":"a"}', '{"ip":"Z"}']
    row = busiest_ip(decode_tracker(topic(spark, values))).first()
    assert (row.ip, row.hits) == ("a", 2)


def test_late_rows_follow_arrival_order(spark):
    base = int(T0.timestamp() * 1000) // 10000 * 10000
    events = [1, 25, 2, 3, 21, 45]  # seconds after a window boundary, in arrival order
    values = [json.dumps({"fronttime": base + s * 1000, "appid": "1"}) for s in events]
    records = decode_tracker(topic(spark, values, start=datetime.fromtimestamp(base / 1000) + timedelta(hours=1)))
    late = sorted((r.event_ts - datetime.fromtimestamp(base / 1000)).seconds for r in late_rows(records, 10_000).collect())
    assert late == [2, 3]
    counted = sum(r.event_count for r in on_time_app_counts(records, 10_000).collect())
    assert counted == 4


@pytest.mark.parametrize("age,segment", [
    ("0", "0"), ("10", "0"), ("11", "1"), ("12", "1"), ("13", "2"), ("36", "2"), ("37", "3"), ("168", "3"),
    ("169", "4"), ("-1", "4"), ("", "4"), (" 5", "4"), ("12 ", "4"), ("x", "4"), (None, "4"), ("+5", "0"),
    ("-99999", "4"), ("99999999999", "4"),
])
def test_member_segment(spark, age, segment):
    df = spark.createDataFrame([(age,)], "a string")
    assert df.select(member_segment(F.col("a"))).first()[0] == segment


def test_geofence_is_strictly_inside_radius(spark):
    stores = spark.createDataFrame([("0001", " 31.0", "120.0", "s")], "storeid string, latitude string, longitude string, storename string")
    events = spark.createDataFrame(
        [("0001", "31.0,120.0"), ("0001", "31.044,120.0"), ("0001", "31.045,120.0"), ("0002", "31.0,120.0"),
         (None, "31.0,120.0"), ("0001", "a1,b2"), ("0001", "31.01,120.0,")],
        "storeid string, coordinate string")
    got = [r.isornot for r in P.geofence(events, stores).collect()]
    assert got == [0, 1, 0, 0, 0, 0, 1]


def test_enrich_defaults_only_without_profile(spark):
    profiles = spark.createDataFrame([("1000000001", None, None, None, None, None, "7", None, None, "n")],
                                     "usrid string, fmanager string, phonenumber string, fmemberlevel string, "
                                     "fuserlevel string, fphoto string, fsbabyage string, fcostscoreaccountpoints string, "
                                     "storeid string, fnickname string")
    members = spark.createDataFrame([("1000000001",), ("1000000002",), (" 1000000001",)], "userid string")
    rows = {r.userid: r for r in P.enrich_with_profiles(members, profiles).collect()}
    assert (rows["1000000001"].matched, rows["1000000001"].storeid, rows["1000000001"].fsbabyage) == (True, None, "7")
    assert (rows["1000000002"].matched, rows["1000000002"].storeid, rows["1000000002"].fsbabyage) == (False, "0000", "-99999")
    assert rows[" 1000000001"].matched is False


def _member_events(spark, events):
    """events: (userid, arrival offset ms, fronttime ms, coordinate)."""
    base = datetime(2024, 3, 1, 23, 0, 0)
    values = [json.dumps({"userid": u, "fronttime": ft, "coordinate": c}) for u, _, ft, c in events]
    rows = [("t", 0, i, base + timedelta(milliseconds=a), None, v) for i, ((u, a, ft, c), v) in enumerate(zip(events, values))]
    return P.member_events(decode_tracker(spark.createDataFrame(rows, TOPIC)))


def test_throttle_compares_with_state_at_batch_start(spark):
    m = "1000000001"
    ev = _member_events(spark, [(m, 0, 0 + 10**12, "1,1"), (m, 20_000, 300_000 + 10**12, "1,1"),
                                (m, 40_000, 300_001 + 10**12, "1,1")])
    assert [r.fronttime - 10**12 for r in throttle_winners(ev).orderBy("batch").collect()] == [0, 300_001]
    ev = _member_events(spark, [(m, 0, 10**12, "1,1"), (m, 20_000, 200_000 + 10**12, "1,1"),
                                (m, 40_000, 400_000 + 10**12, "1,1")])
    assert [r.fronttime - 10**12 for r in throttle_winners(ev).orderBy("batch").collect()] == [0, 400_000]


def test_throttle_last_arrival_wins_in_batch(spark):
    m = "1000000002"
    ev = _member_events(spark, [(m, 0, 10_000 + 10**12, "a"), (m, 5, 5_000 + 10**12, "b")])
    rows = throttle_winners(ev).collect()
    assert [(r.fronttime - 10**12, r.coordinate) for r in rows] == [(5_000, "b")]
    seen = last_seen(throttle_winners(ev)).first()
    assert (seen.last_seen - 10**12, seen.accepted_batches) == (5_000, 1)


def test_member_ids_need_ten_characters_and_day_splits(spark):
    ev = _member_events(spark, [("123456789", 0, 10**12, ""), ("1234567890", 0, 10**12, ""),
                                ("1234567890", 3_600_000 - 60_000, 2 * 10**12, ""),
                                ("1234567890", 3_600_000 + 60_000, 3 * 10**12, "")])
    assert sorted({(r.userid, r.dt) for r in ev.collect()}) == [("1234567890", "2024-03-01"), ("1234567890", "2024-03-02")]


def test_upsert_is_idempotent(spark):
    cols = ", ".join(f"{c} {'int' if c in ('isornot', 'state') else 'string'}" for c in P.PRESENCE_COLUMNS)
    row = lambda u, dt, t: (u, None, None, None, None, None, "0001", t, 0, 1, "4", None, dt, None)
    table = spark.createDataFrame([row("a", "d1", "1"), row("a", "d1", "2"), row("b", "d1", "3")], cols)
    new = spark.createDataFrame([row("a", "d1", "9"), row("c", "d2", "4")], cols)
    once = P.upsert_presence(table, new)
    twice = P.upsert_presence(once, new)
    key = lambda df: sorted((r.userid, r.dt, r.time) for r in df.collect())
    assert key(once) == [("a", "d1", "9"), ("b", "d1", "3"), ("c", "d2", "4")]
    assert key(twice) == key(once)


def test_sensor_lines(spark):
    lines = ["hall,22,5", "hall,1e2", ",21.5", "Hall, 21.5 ", "x,NaN", "x,-Infinity", "x,1.", "hall,", "hall,x",
             "", "   ", "hall", "hall,22,5,,", "h,1.5d", "h,0x10"]
    df = spark.createDataFrame([(i, T0, s) for i, s in enumerate(lines)], "seq bigint, arrival_ts timestamp, line string")
    good = {r.seq: (r.room, r.temperature) for r in decode_sensor_lines(df).collect()}
    assert good[0] == ("hall", 22.0) and good[1] == ("hall", 100.0) and good[2] == ("", 21.5)
    assert good[3] == ("Hall", 21.5) and str(good[4][1]) == "nan" and good[5][1] == float("-inf") and good[6][1] == 1.0
    assert good[12] == ("hall", 22.0)
    assert sorted(r.seq for r in quarantine_sensor_lines(df).collect()) == [7, 8, 9, 10, 11, 13, 14]


def test_older_event_never_moves_last_seen_back(spark):
    m = "1000000003"
    ev = _member_events(spark, [(m, 0, 10**12 + 600_000, "a"), (m, 20_000, 10**12, "b"),
                                (m, 40_000, 10**12 + 900_001, "c")])
    winners = throttle_winners(ev).orderBy("batch").collect()
    assert [(r.fronttime - 10**12, r.coordinate) for r in winners] == [(600_000, "a"), (900_001, "c")]
    seen = last_seen(throttle_winners(ev)).first()
    assert (seen.last_seen - 10**12, seen.accepted_batches) == (900_001, 2)
