"""The throttle agrees with a plain Python model on random, out-of-order events."""

import random
from datetime import datetime, timedelta

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from tidewater.operators.throttle import throttle_winners

GAP = 300_000
BASE = datetime(2024, 3, 1, 22, 0, 0)
SCHEMA = ("dt string, userid string, batch bigint, kafka_ts timestamp, kafka_partition int, "
          "kafka_offset bigint, fronttime bigint, coordinate string")


def model(events):
    """Direct simulation: per (dt, userid), batches ascending, every event vs. the state at batch start."""
    out = set()
    keys = {(e[0], e[1]) for e in events}
    for key in keys:
        mine = [e for e in events if (e[0], e[1]) == key]
        state = None
        for b in sorted({e[2] for e in mine}):
            batch = sorted((e for e in mine if e[2] == b), key=lambda e: (e[3], e[4], e[5]))
            accepted = [e for e in batch if state is None or e[6] - state > GAP]
            if accepted:
                w = accepted[-1]
                out.add((key[0], key[1], b, w[4], w[5], w[6]))
                state = w[6]
    return out


# Made-up member events: two members, seven 20 s batches, client times often out of order.
event = st.tuples(
    st.sampled_from(["1000000001", "1000000002"]),   # member
    st.integers(0, 6),                               # batch
    st.integers(0, 19_999),                          # arrival offset inside the batch (ms)
    st.integers(0, 3),                               # partition
    st.integers(0, 2_000_000),                       # client time offset (ms), often out of order
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40))
def test_throttle_matches_model(spark, raw):
    rows = []
    for offset, (user, batch, arrive, part, ft) in enumerate(raw):
        ts = BASE + timedelta(milliseconds=batch * 20_000 + arrive)
        rows.append(("2024-03-01", user, batch, ts, part, offset, 1_700_000_000_000 + ft, f"c{offset}"))
    got = {(r.dt, r.userid, r.batch, r.kafka_partition, r.kafka_offset, r.fronttime)
           for r in throttle_winners(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == model(rows)


def test_throttle_on_a_hot_member(spark):
    rng = random.Random(3)
    rows = []
    for offset in range(3000):
        batch = rng.randrange(40)
        ts = BASE + timedelta(milliseconds=batch * 20_000 + rng.randrange(20_000))
        rows.append(("2024-03-01", "1000000009", batch, ts, rng.randrange(12), offset,
                     1_700_000_000_000 + rng.randrange(3_000_000), None))
    got = {(r.dt, r.userid, r.batch, r.kafka_partition, r.kafka_offset, r.fronttime)
           for r in throttle_winners(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == model(rows)
