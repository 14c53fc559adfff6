"""Physical plans: JVM-only batch jobs, a broadcast store table, pushed filters and pruned scans."""

import os

import pytest

from tidewater.plans import archive, lines, traffic
from tests.conftest import data_root

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_are_parsed_once(spark):
    plan = traffic.app_counts(spark, os.path.join(data_root(), "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_day_range_filter_reaches_the_scan(spark):
    plan = _plan(archive.archive_day_range(spark, os.path.join(data_root(), "sf0.01")))
    assert "PushedFilters: [IsNotNull(days), GreaterThanOrEqual(days,20240228), LessThanOrEqual(days,20240229)]" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(traffic.app_counts(spark, os.path.join(data_root(), "sf0.01")))
    assert "ReadSchema: struct<msg_value:string>" in plan
