"""Sensor, text and archive jobs agree with their reference SQL on stored tables."""

import os

import pytest

from tidewater.plans import archive, archive_sql, lines, lines_sql
from tests.conftest import assert_same, data_root, duck_for

CASES = [
    (lines.sensor_readings, lines_sql.SENSOR_READINGS_SQL),
    (lines.quarantined_sensor_lines, lines_sql.QUARANTINED_SENSOR_LINES_SQL),
    (lines.sensor_averages, lines_sql.SENSOR_AVERAGES_SQL),
    (lines.text_words, lines_sql.TEXT_WORDS_SQL),
    (lines.word_counts, lines_sql.WORD_COUNTS_SQL),
    (archive.archive_day_range, archive_sql.ARCHIVE_DAY_RANGE_SQL),
    (archive.malformed_archive_lines, archive_sql.MALFORMED_ARCHIVE_LINES_SQL),
    (archive.archived_app_counts, archive_sql.ARCHIVED_APP_COUNTS_SQL),
    (archive.archived_ip_counts, archive_sql.ARCHIVED_IP_COUNTS_SQL),
    (archive.archive_from_topic, archive_sql.ARCHIVE_FROM_TOPIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck_for(tables), sql)
