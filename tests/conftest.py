"""Shared fixtures: one local Spark session, table folders and a DuckDB reader."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest

from tidewater.session import build_session, work_dir

PROJECT_TABLES = (
    "tracker_messages", "topic_catchup", "tracker_archive", "sensor_lines", "text_lines",
    "member_profiles", "store_sites", "presence_history",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = build_session(
        "tidewater-tests", master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    use_shared_folder_or(session, os.path.join(scratch, "checkpoints"))
    yield session


def use_shared_folder_or(session, fallback: str) -> None:
    """Keep the configured checkpoint folder; set ``fallback`` only when none is configured."""
    try:
        work_dir(session)
    except RuntimeError:
        session.sparkContext.setCheckpointDir(fallback)


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tidewater-out-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs reference {w}"
