"""Window results are published on time, corrected later and hold one row per window; made-up counts."""

import os
import uuid
from datetime import datetime, timedelta

import pytest

from tidewater.sources.tables import TABLE_SCHEMAS
from tidewater.streaming import window_jobs

START = datetime(2024, 3, 3, 8, 0, 0)


def _us(seconds):
    return int((START + timedelta(seconds=seconds)).timestamp() * 1_000_000)


@pytest.fixture
def table(spark, scratch_dir):
    made = window_jobs.word_windows(os.path.join(scratch_dir, f"windows-{uuid.uuid4().hex}"))

    def add(counts, clock, batch_id):
        rows = [(w, START + timedelta(seconds=end), n) for w, end, n in counts]
        made.add(spark.createDataFrame(rows, made.partial), None if clock is None else _us(clock), batch_id)

    def read(include_open=False):
        rows = made.read(spark, include_open).collect()
        return sorted((r.word, (r.window_end - START).seconds, r.word_count) for r in rows)
    return add, read


def test_windows_are_published_and_corrected(table):
    add, read = table
    add([("a", 5, 1), ("a", 10, 1)], 4, 0)
    assert read() == [] and read(True) == [("a", 5, 1), ("a", 10, 1)]
    add([], 6, 1)  # nothing arrives, but time passes
    assert read() == [("a", 5, 1)]
    add([("a", 5, 2), ("b", 5, 1), ("a", 1205, 1)], 1201, 2)
    add([("a", 5, 2), ("b", 5, 1), ("a", 1205, 1)], 1201, 2)  # again, as after a failure before its commit
    assert read() == [("a", 5, 3), ("a", 10, 1), ("b", 5, 1)]
    add([("b", 10, 4)], 7, 3)  # read late: the clock stays
    add([], None, 4)
    assert read() == [("a", 5, 3), ("a", 10, 1), ("b", 5, 1), ("b", 10, 4)]
    assert read(True) == sorted([*read(), ("a", 1205, 1)])


def test_ip_corrections(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"corrections-{uuid.uuid4().hex}")
    message = lambda seq, read, broker, value='{"ip":"1.1.1.1"}': (seq, START + timedelta(seconds=read), 0, seq, START + timedelta(seconds=broker), value)
    rows = [message(1, 10, 5), message(2, 30, 29), message(3, 59, 58), message(4, 60, 59), message(5, 79, 3), message(6, 85, 2),
            message(7, 90, 70), message(8, 400, 100), message(9, 400, 100, "junk"), message(10, 400, 110, '{"os":"x"}')]
    spark.createDataFrame(rows, TABLE_SCHEMAS["topic_catchup"]).coalesce(1).write.parquet(f"{root}/landing")
    stream = spark.readStream.schema(TABLE_SCHEMAS["topic_catchup"]).parquet(f"{root}/landing")
    for query in window_jobs.start_corrected_ip_traffic(stream, f"{root}/hits", f"{root}/checkpoint", trigger={"availableNow": True}):
        query.awaitTermination()
    found = window_jobs.corrected_ip_windows(f"{root}/hits").read(spark).collect()
    assert {((r.window_end - START).seconds, r.ip, r.first_hits, r.hits, r.corrections) for r in found} == {
        (60, "1.1.1.1", 3, 6, 2), (120, "1.1.1.1", 1, 2, 1)}


def test_raw_copy_and_text_files(spark, scratch_dir):
    """Everything comes back as it was sent, through two runs of the stream."""
    from tidewater.sources.lines import raw_text_stream
    root = os.path.join(scratch_dir, f"raw-{uuid.uuid4().hex}")
    values = ["", " \t\n\r\n x\x00\x0b ", '{"a":1.10}', "日本 😀"]
    topic = TABLE_SCHEMAS["tracker_messages"]
    copied = []
    for run in range(2):
        rows = [("t", 0, run * 10 + i, START + timedelta(microseconds=i + 1), [None, ""][i % 2], v) for i, v in enumerate(values)]
        copied += rows
        spark.createDataFrame(rows, topic).write.parquet(f"{root}/landing/c{run}")
        stream = spark.readStream.schema(topic).parquet(f"{root}/landing/c*")
        for query in window_jobs.start_raw_copy(stream, f"{root}/raw", f"{root}/checkpoint", trigger={"availableNow": True}):
            query.awaitTermination()
    assert sorted(tuple(r) for r in spark.read.schema(topic).parquet(f"{root}/raw").collect()) == sorted(copied)

    os.makedirs(f"{root}/text")
    with open(f"{root}/text/lines.txt", "w", encoding="utf-8") as file:
        file.write("hall,21.5\n\nhall, x\n")
    query = (raw_text_stream(spark, f"{root}/text").writeStream.format("parquet").option("checkpointLocation", f"{root}/text-checkpoint")
             .option("path", f"{root}/lines").trigger(availableNow=True).start())
    query.awaitTermination()
    found = spark.read.parquet(f"{root}/lines").collect()
    assert sorted(r.line for r in found) == ["", "hall, x", "hall,21.5"]
    assert all(r.seq is None and abs((datetime.now() - r.arrival_ts).total_seconds()) < 86_400 for r in found)
