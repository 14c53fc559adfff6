"""Approximate heavy hitters keep their error guarantee against exact counts."""

import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewater.operators.heavy_hitters import HELD_WINDOWS, heavy_hitters, summarize
from tidewater.plans.heavy_hitters import ip_heavy_hitters
from tidewater.plans.traffic import decoded_messages
from tidewater.functions.timing import window_end
from tests.conftest import data_root


def _check(reported, exact, share_in=0.01, share_out=0.009, err=0.001):
    by_window = {}
    for w, item, c in exact:
        by_window.setdefault(w, {})[item] = c
    got = {(w, item): est for w, item, est in reported}
    for w, counts in by_window.items():
        n = sum(counts.values())
        for item, c in counts.items():
            if c >= share_in * n:
                assert (w, item) in got, (w, item, c, n)
            if c < share_out * n:
                assert (w, item) not in got, (w, item, c, n)
            if (w, item) in got:
                assert abs(got[(w, item)] - c) <= err * n, (w, item, got[(w, item)], c, n)
    assert all(w in by_window for w, _ in got)


def test_ip_heavy_hitters_on_stored_topic(spark):
    tables = os.path.join(data_root(), "sf0.01")
    reported = [tuple(r) for r in ip_heavy_hitters(spark, tables).collect()]
    records = decoded_messages(spark, tables).where(F.col("ip").isNotNull())
    exact = [tuple(r) for r in records.groupBy(window_end(F.col("kafka_ts"), 60_000).alias("w"), "ip")
             .count().collect()]
    _check(reported, exact)


def test_pruning_keeps_guarantee_with_few_counters(spark):
    # Made-up skewed stream: a few hot items over a long tail, spread over many tasks.
    rng = random.Random(7)
    start = datetime(2024, 3, 1, 21, 0, 0)
    rows = []
    for w in range(3):
        for _ in range(6000):
            r = rng.random()
            item = "hot-a" if r < 0.2 else "hot-b" if r < 0.3 else f"tail-{rng.randrange(3000)}"
            rows.append((start + timedelta(minutes=w), item))
    items = spark.createDataFrame(rows, "window_end timestamp, item string").repartition(16)
    k = 50
    reported = [tuple(r) for r in heavy_hitters(items, k=k, report_share=0.0).collect()]
    exact = [tuple(r) for r in items.groupBy("window_end", "item").count().collect()]
    totals = {}
    for w, _, c in exact:
        totals[w] = totals.get(w, 0) + c
    est = {(w, i): e for w, i, e in reported}
    for w, item, c in exact:
        e = est.get((w, item), 0)
        assert c - totals[w] / (k + 1) <= e <= c
    assert est[(start, "hot-a")] > 0 and est[(start, "hot-b")] > 0


def test_tasks_hold_few_windows_and_no_task_ranks_one(spark):
    # Made-up items over more windows than a task holds, each window met again after all others.
    start = datetime(2024, 3, 1)
    rows = [(start + timedelta(minutes=w), f"item-{i}") for _ in range(2) for w in range(3 * HELD_WINDOWS) for i in range(w % 3 + 1)]
    items = spark.createDataFrame(rows, "window_end timestamp, item string").coalesce(1)
    exact = {(r.window_end, r.item): r["count"] for r in items.groupBy("window_end", "item").count().collect()}
    reported = heavy_hitters(items)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert {(r.window_end, r.item): r.est_hits for r in reported.collect()} == exact
        assert summarize(items).where("item is null").count() == 6 * HELD_WINDOWS
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "Window [" not in reported._jdf.queryExecution().executedPlan().toString()
