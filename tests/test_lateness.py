"""The late rule compares every row with all that arrived before it, whatever the slices."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.operators.lateness import DEFAULT_SLICE_MS, SPAN, with_prior_max

START = datetime(2024, 3, 1)


@pytest.mark.parametrize("slice_ms", [1, DEFAULT_SLICE_MS, 10 ** 9])
def test_prior_maximum_over_spans_and_slices(spark, slice_ms):
    # Made-up arrivals in bursts, with ties and gaps of several spans between them.
    rng = random.Random(slice_ms)
    seconds = [burst * 3 * SPAN + rng.randrange(40) for burst in (-2, 0, 1, 5) for _ in range(60)]
    rows = [(START + timedelta(seconds=s), 0, i, rng.randrange(10 ** 6) if rng.random() < 0.9 else None) for i, s in enumerate(seconds)]
    events = spark.createDataFrame(rows, "kafka_ts timestamp, kafka_partition int, kafka_offset bigint, value bigint")
    highest, expected = None, {}
    for _, _, offset, value in sorted(rows, key=lambda r: r[:3]):
        expected[offset] = highest
        highest = max((v for v in (highest, value) if v is not None), default=None)
    found = with_prior_max(events.repartition(5), "value", slice_ms=slice_ms)
    assert {r.kafka_offset: r.prior_max for r in found.collect()} == expected


def test_a_short_micro_batch_is_sorted_in_many_slices(spark):
    events = spark.range(2000).select(
        F.timestamp_millis(F.lit(1_709_280_000_000) + F.col("id") * 10).alias("kafka_ts"),
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.col("id").alias("value"))
    plan = with_prior_max(events, "value")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_slice" in plan
    assert events.select(F.floor(F.unix_millis("kafka_ts") / DEFAULT_SLICE_MS)).distinct().count() == 20
