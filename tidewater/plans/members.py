"""Batch jobs about members and shoppers over the stored topic, archive and presence table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parse import digits_bigint, strict_timestamp
from tidewater.functions.segment import NO_SEGMENT
from tidewater.operators import members, presence, searches
from tidewater.operators.archive import archive_rows
from tidewater.operators.tracker import ARRIVAL_COLUMNS, decode_tracker
from tidewater.operators.versions import as_of
from tidewater.plans.presence import member_activity
from tidewater.sources.tables import read_table

PROFILE_COPY = ("storeid", "fmanager", "fmemberlevel", "fuserlevel", "usertyper")


def profiles_at_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member event with the profile that the presence table held for the member at its client time."""
    history = read_table(spark, tables_dir, "presence_history")
    found = as_of(member_activity(spark, tables_dir), history, "userid", F.col("fronttime"), digits_bigint(F.col("time")), PROFILE_COPY)
    known = F.col("version").isNotNull()
    defaults = {"storeid": presence.NO_PROFILE_STORE, "usertyper": NO_SEGMENT}
    return found.select("kafka_partition", "kafka_offset", "userid", "fronttime", F.col("version.since").alias("valid_from"),
                        *(F.when(known, F.col(f"version.{c}")).otherwise(F.lit(defaults.get(c)).cast("string")).alias(c) for c in PROFILE_COPY))


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What shoppers searched for each day, most searched first in ``place``."""
    topic = read_table(spark, tables_dir, "tracker_messages")
    return searches.ranked_search_terms(decode_tracker(topic, ARRIVAL_COLUMNS, ("keyword", "guid")))


def home_store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of members to their home store, with the advisor of their profile."""
    profiles = read_table(spark, tables_dir, "member_profiles")
    events = presence.with_home_store(member_activity(spark, tables_dir), profiles)
    visits = members.store_visits(presence.geofence(events, read_table(spark, tables_dir, "store_sites")))
    advisors = profiles.select(F.col("usrid").alias("userid"), "fmanager")
    return visits.join(advisors, "userid", "left").select("dt", "userid", "visit", "storeid", "fmanager", "start_ms", "end_ms", "events")


def member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many members of each first day come back how many days later, by server time, over archive and topic."""
    sources = [archive_rows(read_table(spark, tables_dir, "tracker_archive"))]
    sources += [decode_tracker(read_table(spark, tables_dir, name), (), ("servertime", "userid")) for name in ("tracker_messages", "topic_catchup")]
    seen = [rows.where(F.length("userid") >= presence.MIN_MEMBER_ID_LENGTH)
            .select("userid", F.to_date(strict_timestamp(F.col("servertime"))).alias("day")).where("day is not null") for rows in sources]
    return members.retention(seen[0].union(seen[1]).union(seen[2]))
