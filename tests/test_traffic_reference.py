"""Tracker-topic jobs agree with their reference SQL on stored tables."""

import pytest

from tidewater.plans import traffic, traffic_sql
from tests.conftest import assert_same, duck_for

CASES = [
    (traffic.decoded_messages, traffic_sql.DECODED_RECORDS_SQL),
    (traffic.quarantined_messages, traffic_sql.QUARANTINED_MESSAGES_SQL),
    (traffic.valid_traffic_events, traffic_sql.VALID_TRAFFIC_EVENTS_SQL),
    (traffic.access_log, traffic_sql.ACCESS_LOG_SQL),
    (traffic.platform_events, traffic_sql.PLATFORM_EVENTS_SQL),
    (traffic.message_tokens, traffic_sql.MESSAGE_TOKENS_SQL),
    (traffic.app_counts, traffic_sql.APP_COUNTS_SQL),
    (traffic.overall_counts, traffic_sql.OVERALL_COUNTS_SQL),
    (traffic.ip_hits_per_minute, traffic_sql.IP_HITS_PER_MINUTE_SQL),
    (traffic.platform_ip_hits, traffic_sql.PLATFORM_IP_HITS_SQL),
    (traffic.busiest_ip_per_minute, traffic_sql.BUSIEST_IP_PER_MINUTE_SQL),
    (traffic.token_throughput, traffic_sql.TOKEN_THROUGHPUT_SQL),
    (traffic.on_time_app_counts, traffic_sql.ON_TIME_APP_COUNTS_SQL),
    (traffic.bounded_delay_app_counts, traffic_sql.BOUNDED_DELAY_APP_COUNTS_SQL),
    (traffic.late_app_events, traffic_sql.LATE_APP_EVENTS_SQL),
    (traffic.cleaned_coordinates, traffic_sql.CLEANED_COORDINATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, job, sql, folder):
    import os
    from tests.conftest import data_root

    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck_for(tables), sql)
