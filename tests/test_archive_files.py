"""Archive text files: written partitioned by day, hour and slot, read back with pruning."""

import os
import uuid

from pyspark.sql import functions as F

from tidewater.operators.archive import archive_quarantine, archive_rows
from tidewater.plans.archive import archive_from_topic
from tidewater.sources.archive import read_archive_text, write_archive_text
from tests.conftest import data_root


def test_round_trip_and_partition_pruning(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    path = os.path.join(scratch_dir, f"archive-{uuid.uuid4().hex}")
    lines = archive_from_topic(spark, tables)
    write_archive_text(lines, path)
    back = read_archive_text(spark, path)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(back) == key(lines)
    spread = os.path.join(scratch_dir, f"archive-{uuid.uuid4().hex}")
    write_archive_text(lines, spread, tasks_per_slot=2)
    assert key(read_archive_text(spark, spread)) == key(lines)

    by_size = os.path.join(scratch_dir, f"archive-{uuid.uuid4().hex}")
    write_archive_text(lines.repartition(20), by_size, by_size=True)
    assert key(read_archive_text(spark, by_size)) == key(lines)
    files = [name for _, _, names in os.walk(by_size) for name in names if name.startswith("part-")]
    assert len(files) == lines.select("days", "hours", "ten_min").distinct().count()

    days = sorted({r.days for r in lines.select("days").distinct().collect()})
    one_day = read_archive_text(spark, path, days[0], days[0])
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "days" in plan
    assert {r.days for r in one_day.collect()} == {days[0]}
    assert dict(one_day.dtypes)["hours"] == "string"


def test_hive_nulls_quotes_and_field_counts(spark):
    # Made-up archive lines: 31 fields with a stray quote, a \N and an empty field; then 30 and 32 fields.
    fields = ["2024-02-28 03:00:00", "1709089200000", '"x', "\\N", ""] + ["f"] * 25 + ["7\r"]
    good = "\t".join(fields)
    short = "\t".join(fields[:30])
    long = "\t".join(fields + ["extra"])
    df = spark.createDataFrame([("20240228", "03", "00", s) for s in (good, short, long)],
                               "days string, hours string, ten_min string, line string")
    row = archive_rows(df).first()
    assert (row.ip, row.guid, row.userid, row.appid, row.hours) == ('"x', None, "", "7\r", "03")
    assert sorted(r.n_fields for r in archive_quarantine(df).collect()) == [30, 32]


def test_archive_line_escapes_breaks(spark):
    # Made-up message whose values carry a tab and a line break.
    topic = spark.createDataFrame(
        [("t", 0, 1, None, None, '{"servertime":"2024-03-01 21:07:00","ip":"a\\tb","os":"x\\ny","fronttime":5}')],
        "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, msg_value string",
    ).withColumn("kafka_ts", F.to_timestamp(F.lit("2024-03-01 21:09:00")))
    from tidewater.operators.archive import archive_lines
    from tidewater.operators.tracker import decode_tracker

    row = archive_lines(decode_tracker(topic)).first()
    parts = row.line.split("\t")
    assert (row.days, row.hours, row.ten_min) == ("20240301", "21", "00")
    assert len(parts) == 31 and parts[1] == "5" and parts[2] == "a b" and parts[15] == "x y" and parts[3] == "\\N"
