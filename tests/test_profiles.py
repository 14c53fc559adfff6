"""Profile look-ups find the same rows by name, by broadcast and by shuffle; named members open few buckets."""

import os
import uuid

import pytest

from tidewater.operators.presence import profiles_of
from tidewater.sources.profiles import save_profiles
from tidewater.sources.tables import read_table
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def bucketed(spark, sf001, scratch_dir):
    table = f"profiles_{uuid.uuid4().hex}"
    save_profiles(read_table(spark, sf001, "member_profiles"), table, os.path.join(scratch_dir, table), buckets=32)
    return spark.table(table)


@pytest.mark.parametrize("limits", [(100, 100), (5, 100), (5, 5)])
def test_every_way_finds_the_same_profiles(spark, sf001, bucketed, limits):
    profiles = read_table(spark, sf001, "member_profiles")
    known = [r.usrid for r in profiles.select("usrid").orderBy("usrid").limit(20).collect()]
    members = spark.createDataFrame([(m,) for m in [*known, *known, "nobody's id", None]], "userid string")
    expected = spark_rows(profiles.where(profiles.usrid.isin(known)))
    assert len(expected) == 20
    assert spark_rows(profiles_of(members, profiles, *limits)) == expected
    assert spark_rows(profiles_of(members, bucketed, *limits)) == expected


def test_a_small_batch_opens_few_buckets(spark, bucketed):
    members = bucketed.select(bucketed.usrid.alias("userid")).limit(2)
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"  # when off, plans show the chosen buckets
    spark.conf.set(setting, "false")
    try:
        plan = profiles_of(members, bucketed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    opened = int(plan.split("SelectedBucketsCount: ")[1].split(" out of 32")[0])
    assert 1 <= opened <= 2


def test_no_members_no_profiles(spark, bucketed):
    assert profiles_of(spark.createDataFrame([], "userid string"), bucketed).count() == 0
