"""Spark SQL over named views gives the same windows as the DataFrame jobs, on tables and streams."""

import os
import uuid

from tidewater.plans import lines, sql_views, traffic
from tidewater.sources.tables import read_table
from tidewater.sources.topic import topic_file_stream
from tests.conftest import data_root, spark_rows


def test_sql_matches_dataframe_jobs(spark):
    tables = os.path.join(data_root(), "sf0.01")
    assert spark_rows(sql_views.sql_app_counts(spark, tables)) == spark_rows(traffic.app_counts(spark, tables))
    assert spark_rows(sql_views.sql_ip_hits(spark, tables)) == spark_rows(traffic.ip_hits_per_minute(spark, tables))
    assert spark_rows(sql_views.sql_sensor_averages(spark, tables)) == spark_rows(lines.sensor_averages(spark, tables))


def test_sql_over_a_streaming_view(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    landing = os.path.join(scratch_dir, f"topic-{uuid.uuid4().hex}")
    read_table(spark, tables, "tracker_messages").write.parquet(landing)
    stream = topic_file_stream(spark, landing)
    sql_views.register_views(topic=stream)
    result = spark.sql(sql_views.IP_HITS)
    assert result.isStreaming
    name = f"ip_hits_{uuid.uuid4().hex[:8]}"
    q = result.writeStream.outputMode("complete").format("memory").queryName(name).start()
    q.processAllAvailable()
    q.stop()
    assert spark_rows(spark.table(name)) == spark_rows(traffic.ip_hits_per_minute(spark, tables))
