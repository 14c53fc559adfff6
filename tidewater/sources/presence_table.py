"""The daily presence table as a base snapshot plus versioned delta files.

Spark has no MERGE for plain Parquet, and rewriting a whole day every 20 s
would cost as much as the day is large.  So an upsert only appends the batch's
new rows as delta ``version`` (``deltas/version=<v>/``) and then adds
``version`` to a small log; that entry is the commit.
Readers merge on read: the newest delta row of each (dt, userid) replaces every
base row with that key; all other base rows, duplicates included, stay.

``compact`` merges the deltas since the last compaction into the days that they
change (``base/version=<v>/dt=<day>/``) and commits a new state: one small file
with the newest base of each day.  Days without changes are not written again,
however long the table's history is.  ``publish`` commits a whole new table, a
state in which only its own days count.  The initial table
(``presence_history``) is the base of all days that have no other.

States take turns in two slots, and each begins a log of its own.  So a reader
opens two small states and the deltas after the newer one, after years of
micro-batches as after the first hour.

* all or nothing: a version is visible only once its log entry or state exists;
* readable throughout: committed rows are never modified, the initial table is
  only read, and a new state replaces the older of the two;
* idempotent: re-running version ``v`` rewrites exactly the same files, and a
  compaction at ``v`` starts from the state before ``v``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.operators.presence import PRESENCE_COLUMNS, PRESENCE_KEY, upsert_presence
from tidewater.sources.tables import TABLE_SCHEMAS, read_or_none

PRESENCE_SCHEMA = TABLE_SCHEMAS["presence_history"]
_VERSIONED_SCHEMA = StructType(PRESENCE_SCHEMA.fields + [StructField("version", LongType())])
_LOG_SCHEMA = "delta bigint"
_STATE_SCHEMA = "version bigint, initial boolean, day string, base bigint"  # one row per day, and one without


def _day() -> Column:
    """The folder of a row's day."""
    return F.coalesce("dt", F.lit("none"))


@dataclass
class _State:
    """Which bases make up the table: the initial table or not, and the newest version of each other day."""

    version: int = -1
    slot: int = 1
    initial: bool = True
    days: dict[str, int] = field(default_factory=dict)


@dataclass
class PresenceTable:
    """A presence table rooted at ``root`` whose initial contents are ``initial``."""

    root: str
    initial: DataFrame

    def _state(self, spark: SparkSession, before: int | None = None) -> _State:
        """The newest committed state, or the newest older than version ``before``."""
        states = [_State()]
        for slot in (0, 1):
            stored = read_or_none(spark, f"{self.root}/states/slot-{slot}", _STATE_SCHEMA)
            rows = [] if stored is None else stored.collect()
            if rows:
                days = {r.day: r.base for r in rows if r.day is not None}
                states.append(_State(rows[0].version, slot, rows[0].initial, days))
        return max((s for s in states if before is None or s.version < before), key=lambda s: s.version)

    def _commit_state(self, spark: SparkSession, old: _State, version: int, initial: bool, days: dict[str, int]) -> None:
        rows = [(int(version), initial, day, base) for day, base in [(None, None), *days.items()]]
        (spark.createDataFrame(rows, _STATE_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/states/slot-{1 - old.slot}"))

    def _log(self, state: _State) -> str:
        return f"{self.root}/log/after-{state.version}"

    def _deltas(self, spark: SparkSession, state: _State, last: int | None = None) -> list[int]:
        """Versions of the deltas committed after ``state``, up to ``last``."""
        log = read_or_none(spark, self._log(state), _LOG_SCHEMA)
        versions = set() if log is None else {r.delta for r in log.collect()}
        return sorted(v for v in versions if last is None or v <= last)

    def read(self, spark: SparkSession, max_delta: int | None = None) -> DataFrame:
        """The table as of committed deltas up to ``max_delta`` over the newest bases."""
        state = self._state(spark)
        return self._merged(spark, state, self._deltas(spark, state, max_delta))

    def _merged(self, spark: SparkSession, state: _State, deltas: list[int]) -> DataFrame:
        base = self.initial.select(*PRESENCE_COLUMNS)
        if not state.initial:
            base = base.where("false")
        elif state.days:
            base = base.where(~_day().isin(list(state.days)))
        if state.days:
            paths = [f"{self.root}/base/version={version}/day={day}" for day, version in state.days.items()]
            base = base.union(spark.read.schema(PRESENCE_SCHEMA).parquet(*paths).select(*PRESENCE_COLUMNS))
        if not deltas:
            return base
        changed = (
            spark.read.schema(_VERSIONED_SCHEMA)
            .option("basePath", f"{self.root}/deltas")
            .parquet(*[f"{self.root}/deltas/version={v}" for v in deltas])
        )
        newest = Window.partitionBy(*PRESENCE_KEY).orderBy(F.col("version").desc())
        latest = changed.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
        return upsert_presence(base, latest)

    def upsert(self, new_rows: DataFrame, version: int) -> None:
        """Commit ``new_rows`` (one per (dt, userid)) as delta ``version``; cost grows with the batch only."""
        spark = new_rows.sparkSession
        rows = new_rows.select(*PRESENCE_COLUMNS).persist()
        try:
            if rows.isEmpty():
                return
            (
                rows.withColumn("version", F.lit(int(version)).cast("bigint"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("version").parquet(f"{self.root}/deltas")
            )
            log = spark.createDataFrame([(int(version),)], _LOG_SCHEMA)
            log.coalesce(1).write.mode("append").parquet(self._log(self._state(spark, before=version)))
        finally:
            rows.unpersist()

    def _write_days(self, rows: DataFrame, version: int) -> dict[str, int]:
        """Write ``rows`` as bases of their days and return these with their version."""
        rows = rows.select(*PRESENCE_COLUMNS, F.lit(int(version)).cast("bigint").alias("version"), _day().alias("day"))
        (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version", "day").parquet(f"{self.root}/base"))
        written = read_or_none(rows.sparkSession, f"{self.root}/base/version={version}", f"{PRESENCE_SCHEMA.toDDL()}, day string")
        return {} if written is None else {r.day: int(version) for r in written.select("day").distinct().collect()}

    def publish(self, table: DataFrame, version: int) -> None:
        """Commit ``table`` as the whole presence table, base ``version``."""
        spark = table.sparkSession
        old = self._state(spark, before=version)
        self._commit_state(spark, old, version, False, self._write_days(table, version))

    def compact(self, spark: SparkSession, version: int) -> None:
        """Merge the deltas up to ``version`` into the days that they change."""
        old = self._state(spark, before=version)
        deltas = self._deltas(spark, old, version)
        if not deltas:
            return
        changed = (spark.read.schema(PRESENCE_SCHEMA).parquet(*[f"{self.root}/deltas/version={v}" for v in deltas])
                   .select(_day().alias("day")).distinct().collect())
        rows = self._merged(spark, old, deltas).where(_day().isin([r.day for r in changed]))
        self._commit_state(spark, old, version, old.initial, old.days | self._write_days(rows, version))
