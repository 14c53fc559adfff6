"""Member presence: decode member activity, enrich it with profiles and stores,
geofence it, segment it, and upsert it into the daily presence table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geo import coordinate_clean, coordinate_point, decimal_text, haversine_km
from tidewater.functions.parse import EDGE_SPACE
from tidewater.functions.segment import member_segment
from tidewater.functions.timing import arrival_batch, utc_day
from tidewater.operators.versions import as_of

MIN_MEMBER_ID_LENGTH = 10
# Fields of a tracker record that member events are made of.
MEMBER_FIELDS = ("fronttime", "userid", "coordinate")
BATCH_MS = 20_000
GEOFENCE_KM = 5.0
# Largest store table broadcast to every task; larger tables are shuffle-joined.
MAX_BROADCAST_STORES = 1_000_000
# Most members of a micro-batch that are broadcast to find their profiles.
MAX_BROADCAST_MEMBERS = 1_000_000
MAX_NAMED_MEMBERS = 200  # building the filter takes over a millisecond a member

PROFILE_FIELDS = (
    "fmanager", "phonenumber", "fmemberlevel", "fuserlevel", "fphoto", "fsbabyage",
    "fcostscoreaccountpoints", "storeid", "fnickname",
)
# Values used when a member has no profile.
NO_PROFILE_STORE = "0000"
NO_PROFILE_AGE = "-99999"

PRESENCE_COLUMNS = (
    "userid", "fmanager", "phonenumber", "fmemberlevel", "fphoto", "fcostscoreaccountpoints",
    "storeid", "time", "isornot", "state", "usertyper", "fuserlevel", "dt", "fnickname",
)
PRESENCE_KEY = ("dt", "userid")
# A profile or store table with this column, a timestamp, holds versions: each is valid from then until the next.
VALID_FROM = "valid_from"


def _is_member(records: DataFrame):
    return F.length(F.col("userid")) >= MIN_MEMBER_ID_LENGTH


def member_events(records: DataFrame, batch_ms: int = BATCH_MS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Signed-in member activity with a usable client time, its UTC day, arrival batch and the ``keep`` columns."""
    return records.where(_is_member(records) & (F.col("fronttime") > 0)).select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        utc_day(F.col("kafka_ts")).alias("dt"),
        arrival_batch(F.col("kafka_ts"), batch_ms).alias("batch"),
        "userid", "coordinate", "fronttime", *keep,
    )


def newest_before(topic: DataFrame, earlier: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Per read batch of ``topic``: its own newest broker time and that of all earlier batches, in epoch ms.

    ``read_ts`` says when a message was read.  ``earlier`` has the rows
    ``(read_batch, newest_ms)`` of what was read before.  A batch is one row,
    so the running maximum reads a few rows per minute of stream.
    """
    own = topic.select(arrival_batch(F.col("read_ts"), batch_ms).alias("read_batch"), F.unix_millis("kafka_ts").alias("newest_ms"))
    batches = own.unionByName(earlier).groupBy("read_batch").agg(F.max("newest_ms").alias("newest_ms"))
    before = Window.orderBy("read_batch").rowsBetween(Window.unboundedPreceding, -1)
    return batches.withColumn("before_ms", F.max("newest_ms").over(before))


def late_member_events(events: DataFrame, batches: DataFrame, delay_ms: int, batch_ms: int = BATCH_MS) -> DataFrame:
    """Member events over ``delay_ms`` behind the newest broker time of earlier batches, and by how much (``behind_ms``)."""
    behind = F.col("before_ms") - F.unix_millis("kafka_ts")
    return (events.withColumn("read_batch", arrival_batch(F.col("read_ts"), batch_ms))
            .join(batches.select("read_batch", "before_ms"), "read_batch")
            .withColumn("behind_ms", behind).where(F.col("behind_ms") > delay_ms)
            .drop("read_batch", "before_ms"))


def member_event_quarantine(records: DataFrame) -> DataFrame:
    """Member activity without a usable client time (fronttime 0 or less)."""
    return records.where(_is_member(records) & (F.col("fronttime") <= 0))


def _looked_up(rows: DataFrame, table: DataFrame, key: str, table_key: str, fields: tuple[str, ...], batch_ms: int) -> DataFrame:
    """``rows`` with ``_found``, the ``fields`` of the table's row with the same key; null without one.

    Of a table of versions it is the one that was valid when the row's ``batch`` began.
    """
    if VALID_FROM in table.columns:
        found = as_of(rows, table, key, F.col("batch") * batch_ms, F.unix_millis(VALID_FROM), fields, version_key=table_key)
        return found.withColumnRenamed("version", "_found")
    found = table.select(F.col(table_key).alias("_id"), F.struct(*fields).alias("_found"))
    return rows.join(found, rows[key] == F.col("_id"), "left").drop("_id")


def enrich_with_profiles(members: DataFrame, profiles: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Attach profile fields by exact member id; ``matched`` tells whether one exists.

    With a table of profile versions, ``members`` needs the ``batch`` of each row.

    Defaults apply only when the whole profile is missing: store ``'0000'``,
    age ``'-99999'``, the rest NULL.  A matched profile is copied as is, NULL
    and empty values included.  Profile ids are unique, so rows never multiply.
    """
    joined = _looked_up(members, profiles, "userid", "usrid", PROFILE_FIELDS, batch_ms)
    matched = F.col("_found").isNotNull()
    defaults = {"storeid": F.lit(NO_PROFILE_STORE), "fsbabyage": F.lit(NO_PROFILE_AGE)}
    cols = [F.col(c) for c in members.columns if c not in PROFILE_FIELDS and c != "matched"]
    cols.append(matched.alias("matched"))
    for c in PROFILE_FIELDS:
        fallback = defaults.get(c, F.lit(None).cast("string"))
        cols.append(F.when(matched, F.col(f"_found.{c}")).otherwise(fallback).alias(c))
    return joined.select(*cols)


def profiles_of(members: DataFrame, profiles: DataFrame, max_named: int = MAX_NAMED_MEMBERS,
                max_broadcast_members: int = MAX_BROADCAST_MEMBERS) -> DataFrame:
    """Profiles of the given members only.

    Up to ``max_named`` members are named in a filter, which reaches the scan: a table
    bucketed by member id (``sources.profiles``) opens only their buckets.  More are
    sent to the profile table, or joined by shuffle beyond ``max_broadcast_members``.
    """
    ids = members.select(F.col("userid").alias("usrid")).distinct()
    found = ids.count()
    if found <= max_named:
        return profiles.where(F.col("usrid").isin([r.usrid for r in ids.collect()]))
    return profiles.join(F.broadcast(ids) if found <= max_broadcast_members else ids, "usrid", "left_semi")


def with_home_store(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``storeid``: the member's profile store (as is, NULL included), or ``'0000'`` without a profile."""
    p = profiles.select(F.col("usrid").alias("_pid"), F.col("storeid").alias("_pstore"))
    joined = events.join(p, events["userid"] == p["_pid"], "left")
    store = F.when(F.col("_pid").isNotNull(), F.col("_pstore")).otherwise(F.lit(NO_PROFILE_STORE))
    return joined.withColumn("storeid", store).drop("_pid", "_pstore")


def store_points(stores: DataFrame) -> DataFrame:
    """Store id with its location as doubles (NULL when the text is not a decimal number)."""
    def number(c):
        return decimal_text(F.regexp_replace(F.col(c), EDGE_SPACE, ""))
    return stores.select(F.col("storeid").alias("_sid"), number("latitude").alias("_slat"),
                         number("longitude").alias("_slon"), *[c for c in stores.columns if c == VALID_FROM])


def _small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after counting it; beyond ``max_rows`` leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df


def geofence(events: DataFrame, stores: DataFrame, radius_km: float = GEOFENCE_KM,
             max_broadcast_rows: int = MAX_BROADCAST_STORES, batch_ms: int = BATCH_MS) -> DataFrame:
    """Add ``distance_km`` to the member's own store and ``isornot`` (1 when 0 < d < radius).

    ``events`` needs ``storeid`` and ``coordinate``.  The coordinate must pass
    the cleaning rule; a missing store, store location or member location
    gives a NULL distance and ``isornot = 0``.  With a table of store versions,
    ``events`` needs the ``batch`` of each row.
    """
    points = store_points(stores)
    if VALID_FROM not in stores.columns:
        points = _small_side(points, max_broadcast_rows)
    joined = _looked_up(events, points, "storeid", "_sid", ("_slat", "_slon"), batch_ms)
    lat, lon = coordinate_point(coordinate_clean(F.col("coordinate")))
    distance = haversine_km(lat, lon, F.col("_found._slat"), F.col("_found._slon"))
    inside = F.when((distance > 0) & (distance < F.lit(radius_km)), 1).otherwise(0)
    return (
        joined.withColumn("distance_km", distance)
        .withColumn("isornot", inside.cast("int"))
        .drop("_found")
    )


def presence_rows(latest: DataFrame, profiles: DataFrame, stores: DataFrame) -> DataFrame:
    """One presence row per (dt, userid) from the member's latest accepted event."""
    enriched = enrich_with_profiles(latest, profiles)
    fenced = geofence(enriched, stores)
    return fenced.select(
        "userid", "fmanager", "phonenumber", "fmemberlevel", "fphoto", "fcostscoreaccountpoints",
        "storeid", F.col("fronttime").cast("string").alias("time"), "isornot",
        F.lit(1).cast("int").alias("state"), member_segment(F.col("fsbabyage")).alias("usertyper"),
        "fuserlevel", "dt", "fnickname",
    )


def upsert_presence(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The presence table with every (dt, userid) of ``new_rows`` replaced by its new row.

    All other rows, duplicates included, stay unchanged; applying the same new
    rows twice gives the same table.  Old and new rows are tagged and unioned,
    and each key keeps its rows of the highest tag: one shuffle by key, and
    ``new_rows`` is computed once.
    """
    tagged = (
        table.select(*PRESENCE_COLUMNS, F.lit(0).alias("_new"))
        .unionByName(new_rows.select(*PRESENCE_COLUMNS, F.lit(1).alias("_new")))
    )
    newest = F.max("_new").over(Window.partitionBy(*PRESENCE_KEY))
    return tagged.withColumn("_keep", newest).where(F.col("_new") == F.col("_keep")).select(*PRESENCE_COLUMNS)


def store_presence_counts(table: DataFrame) -> DataFrame:
    """Per (dt, storeid): presence rows and rows inside the store's geofence."""
    return table.groupBy("dt", "storeid").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("isornot") == 1, 1)).alias("inside"),
    )
