"""Member and shopper jobs agree with their reference SQL on stored tables."""

import os

import pytest

from tidewater.operators import members
from tidewater.plans import members as plans
from tidewater.plans import members_sql, traffic, traffic_sql
from tests.conftest import assert_same, data_root, duck_for

CASES = [
    (plans.profiles_at_events, members_sql.PROFILES_AT_EVENTS_SQL),
    (plans.search_terms, members_sql.SEARCH_TERMS_SQL),
    (plans.home_store_visits, members_sql.HOME_STORE_VISITS_SQL),
    (plans.member_retention, members_sql.MEMBER_RETENTION_SQL),
    (traffic.rejected_events, traffic_sql.REJECTED_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck_for(tables), sql)


@pytest.mark.parametrize("slice_ms", [1, 10, 10 ** 6])
def test_visits_do_not_depend_on_slices(spark, slice_ms):
    """A made-up day: in, in, out, no distance, in, in."""
    inside = [1, 1, 0, None, 1, 1]
    rows = [("d", "member", "s", 7 * i, 0, i, None if x is None else 1.0, x or 0) for i, x in enumerate(inside)]
    fenced = spark.createDataFrame(rows, "dt string, userid string, storeid string, fronttime long, kafka_partition int, kafka_offset long, distance_km double, isornot int")
    found = members.store_visits(fenced, slice_ms).orderBy("visit").collect()
    assert [(r.visit, r.start_ms, r.end_ms, r.events) for r in found] == [(1, 0, 7, 2), (2, 28, 35, 2)]


def test_every_event_is_counted_or_rejected(spark):
    """Made-up client times around the last one that a window can hold."""
    from tidewater.operators.tracker import decode_tracker, parse_messages, rejected_from
    from tidewater.operators.traffic import app_counts
    times = ["9223372036829999", "9223372036830000", '"9223372036829999"', "1.0", '"x"', "null", "5"]
    rows = [(0, i, None, f'{{"fronttime":{t},"appid":"{i % 2 or 3}"}}') for i, t in enumerate(times)]
    topic = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_value string")
    rejected = {r.kafka_offset: (r.reason, r.fronttime) for r in rejected_from(parse_messages(topic)).collect()}
    assert rejected == {1: ("range", "9223372036830000"), 3: ("fronttime", "1.0"), 4: ("fronttime", "x"), 5: ("fronttime", None)}
    assert app_counts(decode_tracker(topic)).groupBy().sum("event_count").first()[0] == 3
