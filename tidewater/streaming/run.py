"""Command-line entry point for the deployed streaming jobs.

    python -m tidewater.streaming.run token-throughput \\
        --bootstrap-servers host1:9092,host2:9092 --topic tracking --root hdfs:///jobs/tokens

``--root`` is a shared folder the job owns (results, side tables, checkpoints).
Kafka jobs need the Spark Kafka connector on the classpath.  Line jobs
(``sensor-averages``, ``word-counts``) read text files landing under
``--lines``.  Profiles, stores and the initial presence table are read from
``--tables`` (one Parquet dataset per table).  ``--profiles`` names a catalog
table or view to use for the profiles instead, such as one that
``sources.profiles.save_profiles`` bucketed by member id.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from tidewater.session import build_session
from tidewater.sources.lines import raw_text_stream
from tidewater.sources.tables import read_table
from tidewater.sources.topic import kafka_topic_stream, with_ticks
from tidewater.streaming import window_jobs
from tidewater.streaming.app_traffic import AppTrafficStream
from tidewater.streaming.presence import PresenceStream
from tidewater.streaming.top_ip import TopIpStream

JOBS = ("token-throughput", "app-traffic", "ip-traffic", "busiest-ip", "ip-corrections", "raw-copy", "presence", "sensor-averages", "word-counts")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater.streaming.run")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--root", required=True, help="shared folder owned by the job")
    parser.add_argument("--bootstrap-servers")
    parser.add_argument("--topic")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--min-partitions", type=int, help="tasks per micro-batch at least (splits offset ranges)")
    parser.add_argument("--max-offsets-per-trigger", type=int, help="bound on messages per micro-batch")
    parser.add_argument("--lines", help="folder where text lines land")
    parser.add_argument("--tables", help="folder of stored dimension tables (presence job)")
    parser.add_argument("--profiles", help="catalog table or view of member profiles (presence job)")
    parser.add_argument("--platform", help="only this platform code (ip-traffic)")
    parser.add_argument("--delay-ms", type=int, default=0, help="allowed event-time delay (app-traffic)")
    parser.add_argument("--trigger", default="20 seconds", help="micro-batch interval")
    args = parser.parse_args(argv)

    spark = build_session(f"tidewater-{args.job}")
    trigger = {"processingTime": args.trigger}
    root = args.root.rstrip("/")
    if args.job in ("sensor-averages", "word-counts"):
        lines = raw_text_stream(spark, args.lines)
        if args.job == "sensor-averages":
            queries = window_jobs.start_sensor_averages(lines, f"{root}/averages", f"{root}/quarantine",
                                                        f"{root}/checkpoint", trigger=trigger)
        else:
            queries = window_jobs.start_word_counts(lines, f"{root}/words", f"{root}/checkpoint", trigger=trigger)
    else:
        topic = kafka_topic_stream(spark, args.bootstrap_servers, args.topic, args.starting_offsets,
                                   args.min_partitions, args.max_offsets_per_trigger)
        if args.job == "token-throughput":
            queries = window_jobs.start_token_throughput(topic, f"{root}/tokens", f"{root}/raw",
                                                         f"{root}/checkpoint", trigger=trigger)
        elif args.job == "app-traffic":
            queries = [AppTrafficStream(root, delay_ms=args.delay_ms).start(topic, trigger=trigger)]
        elif args.job == "busiest-ip":
            queries = [TopIpStream(root).start(topic, trigger=trigger)]
        elif args.job == "ip-corrections":
            read = with_ticks(topic.withColumn("read_ts", F.current_timestamp()))
            queries = window_jobs.start_corrected_ip_traffic(read, f"{root}/hits", f"{root}/checkpoint", trigger=trigger)
        elif args.job == "raw-copy":
            queries = window_jobs.start_raw_copy(topic, f"{root}/raw", f"{root}/checkpoint", trigger=trigger)
        elif args.job == "ip-traffic":
            queries = window_jobs.start_ip_traffic(topic, f"{root}/hits", f"{root}/quarantine",
                                                   f"{root}/checkpoint", platform=args.platform, trigger=trigger)
        else:
            # Read for every micro-batch, so changed members and stores are seen without a restart.
            job = PresenceStream(root, lambda: spark.table(args.profiles) if args.profiles else read_table(spark, args.tables, "member_profiles"),
                                 lambda: read_table(spark, args.tables, "store_sites"),
                                 read_table(spark, args.tables, "presence_history"))
            queries = job.start(topic, trigger=trigger)
    # If any query of the job fails, the process ends with its error instead of running on without it.
    while all(q.isActive for q in queries):
        spark.streams.awaitAnyTermination(60)
    for q in queries:
        if error := q.exception():
            raise error


if __name__ == "__main__":
    main()
