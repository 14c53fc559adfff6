"""Reference SQL (DuckDB dialect) for the tracker-topic jobs.

Each constant states, over the stored tables registered as views under their
own names, what the matching job in ``tidewater.plans.traffic`` returns.  The
tests run both and compare.  They decode JSON independently of Spark, so a
shared misunderstanding of a rule is the only way both can agree on a wrong
answer.
"""

_FIELDS = (
    "servertime", "fronttime", "ip", "guid", "userid", "platform", "biztype", "logtype",
    "referurl", "curpageurl", "pagelevelid", "viewid", "viewparam", "clickid", "clickparam",
    "os", "display", "downchann", "appversion", "devicetype", "nettype", "coordinate",
    "hserecomkey", "hseextend", "hseepread", "searchengine", "keyword", "chansource",
    "search", "platformid", "appid",
)


def _field_sql(name: str) -> str:
    if name == "fronttime":
        return (
            "COALESCE(CASE WHEN json_type(j, '$.fronttime') IN ('UBIGINT', 'BIGINT') "
            "THEN TRY_CAST(j->>'$.fronttime' AS BIGINT) "
            "WHEN json_type(j, '$.fronttime') = 'VARCHAR' AND regexp_full_match(j->>'$.fronttime', '[0-9]+') "
            "THEN TRY_CAST(j->>'$.fronttime' AS BIGINT) END, 0) AS fronttime"
        )
    return f"j->>'$.{name}' AS {name}"


# Decoded tracker records: one JSON object per message, fields as text.
DECODED_RECORDS_CTE = (
    "WITH parsed AS (\n"
    "  SELECT kafka_partition, kafka_offset, kafka_ts, msg_value,\n"
    "         CASE WHEN json_valid(msg_value) THEN json_type(msg_value::JSON) END = 'OBJECT' AS ok\n"
    "  FROM tracker_messages\n"
    "), records AS (\n"
    "  SELECT kafka_partition, kafka_offset, kafka_ts,\n    "
    + ",\n    ".join(_field_sql(f) for f in _FIELDS)
    + "\n  FROM (SELECT *, msg_value::JSON AS j FROM parsed WHERE ok)\n"
    "), valid AS (\n"
    "  SELECT kafka_partition, kafka_offset, kafka_ts,\n"
    "         COALESCE(CASE WHEN regexp_full_match(appid, '[+-]?[0-9]+') THEN TRY_CAST(appid AS BIGINT) END, -1) AS appid,\n"
    "         platformid, search, coordinate, devicetype, platform, userid, ip, servertime, fronttime, guid,\n"
    "         make_timestamp(fronttime * 1000) AS event_ts\n"
    "  FROM records\n"
    "  WHERE fronttime > 0\n"
    "    AND COALESCE(CASE WHEN regexp_full_match(appid, '[+-]?[0-9]+') THEN TRY_CAST(appid AS BIGINT) END, -1) > 0\n"
    ")\n"
)


def _window_end(ts: str, size_ms: int) -> str:
    size_us = size_ms * 1000
    return f"make_timestamp((epoch_us({ts}) // {size_us} + 1) * {size_us})"


DECODED_RECORDS_SQL = DECODED_RECORDS_CTE + "SELECT * FROM records"

QUARANTINED_MESSAGES_SQL = (
    "SELECT kafka_partition, kafka_offset, kafka_ts, msg_value FROM tracker_messages\n"
    "WHERE NOT COALESCE(CASE WHEN json_valid(msg_value) THEN json_type(msg_value::JSON) END = 'OBJECT', false)"
)

VALID_TRAFFIC_EVENTS_SQL = DECODED_RECORDS_CTE + (
    "SELECT kafka_partition, kafka_offset, appid, platformid, search, coordinate, devicetype,\n"
    "       platform, userid, ip, servertime, fronttime, guid FROM valid"
)

ACCESS_LOG_SQL = DECODED_RECORDS_CTE + (
    "SELECT kafka_partition, kafka_offset, ip, nettype, devicetype, coordinate, platform, servertime,\n"
    "       CASE WHEN regexp_full_match(servertime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')\n"
    "            THEN try_strptime(servertime, '%Y-%m-%d %H:%M:%S') END AS server_ts\n"
    "FROM records"
)

PLATFORM_EVENTS_SQL = DECODED_RECORDS_CTE + (
    "SELECT kafka_partition, kafka_offset, platform, ip, userid, kafka_ts FROM records WHERE platform = '03'"
)

MESSAGE_TOKENS_SQL = (
    "WITH t AS (\n"
    "  SELECT kafka_partition, kafka_offset,\n"
    "         list_filter(regexp_split_to_array(lower(msg_value), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks\n"
    "  FROM tracker_messages\n"
    ")\n"
    "SELECT kafka_partition, kafka_offset, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token\n"
    "FROM t, LATERAL (SELECT UNNEST(range(1, len(toks) + 1)) AS i)"
)

APP_COUNTS_SQL = DECODED_RECORDS_CTE + (
    f"SELECT appid, {_window_end('event_ts', 30_000)} AS window_end, count(*) AS event_count\n"
    "FROM valid GROUP BY ALL"
)

OVERALL_COUNTS_SQL = DECODED_RECORDS_CTE + (
    f"SELECT {_window_end('event_ts', 20_000)} AS window_end, count(ip) AS event_count\n"
    "FROM valid GROUP BY ALL"
)

IP_HITS_PER_MINUTE_SQL = DECODED_RECORDS_CTE + (
    f"SELECT ip, {_window_end('kafka_ts', 60_000)} AS window_end, count(ip) AS hits\n"
    "FROM records GROUP BY ALL"
)

PLATFORM_IP_HITS_SQL = DECODED_RECORDS_CTE + (
    f"SELECT ip, {_window_end('kafka_ts', 60_000)} AS window_end, count(ip) AS hits\n"
    "FROM records WHERE platform = '03' GROUP BY ALL"
)

BUSIEST_IP_PER_MINUTE_SQL = DECODED_RECORDS_CTE + (
    ", hits AS (\n"
    f"  SELECT {_window_end('kafka_ts', 60_000)} AS window_end, ip, count(*) AS hits\n"
    "  FROM records WHERE ip IS NOT NULL GROUP BY ALL\n"
    ")\n"
    "SELECT window_end, ip, hits FROM (\n"
    "  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, ip ASC) AS rn FROM hits\n"
    ") WHERE rn = 1"
)

TOKEN_THROUGHPUT_SQL = (
    "WITH t AS (\n"
    f"  SELECT {_window_end('kafka_ts', 1_000)} AS window_end,\n"
    "         len(list_filter(regexp_split_to_array(lower(msg_value), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS n\n"
    "  FROM tracker_messages\n"
    ")\n"
    "SELECT '1s count' AS label, window_end, CAST(sum(n) AS BIGINT) AS token_count\n"
    "FROM t GROUP BY window_end HAVING sum(n) > 0"
)


def _late_marked_sql(delay_ms: int) -> str:
    return DECODED_RECORDS_CTE + (
        ", marked AS (\n"
        f"  SELECT *, {_window_end('event_ts', 30_000)} AS window_end,\n"
        "         max(event_ts) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset\n"
        "                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max\n"
        "  FROM valid\n"
        "), flagged AS (\n"
        "  SELECT *, COALESCE(epoch_us(prior_max) >= epoch_us(window_end) + "
        f"{delay_ms * 1000}, false) AS late FROM marked\n"
        ")\n"
    )


ON_TIME_APP_COUNTS_SQL = _late_marked_sql(0) + (
    "SELECT appid, window_end, count(*) AS event_count FROM flagged WHERE NOT late GROUP BY ALL"
)

BOUNDED_DELAY_APP_COUNTS_SQL = _late_marked_sql(3_500) + (
    "SELECT appid, window_end, count(*) AS event_count FROM flagged WHERE NOT late GROUP BY ALL"
)

LATE_APP_EVENTS_SQL = _late_marked_sql(0) + (
    "SELECT kafka_partition, kafka_offset, kafka_ts, appid, event_ts, window_end,\n"
    "       (epoch_us(prior_max) - epoch_us(window_end)) // 1000 AS lateness_ms\n"
    "FROM flagged WHERE late"
)

CLEANED_COORDINATES_SQL = DECODED_RECORDS_CTE + (
    "SELECT kafka_partition, kafka_offset, coordinate,\n"
    "  CASE WHEN coordinate IS NOT NULL\n"
    "        AND len(string_split(regexp_replace(coordinate, ',+$', ''), ',')) = 2\n"
    "        AND regexp_matches(string_split(regexp_replace(coordinate, ',+$', ''), ',')[1], '[0-9]')\n"
    "        AND regexp_matches(string_split(regexp_replace(coordinate, ',+$', ''), ',')[2], '[0-9]')\n"
    "       THEN coordinate ELSE '' END AS coordinate_clean\n"
    "FROM records"
)

# Events outside every 30 s window of an app.  A JSON number is shown as it was written.
REJECTED_EVENTS_SQL = DECODED_RECORDS_CTE + (
    ", sent AS (SELECT kafka_partition, kafka_offset, CASE WHEN ok THEN msg_value::JSON END->>'$.fronttime' AS sent FROM parsed WHERE ok)\n"
    ", judged AS (\n"
    "  SELECT *, CASE WHEN fronttime <= 0 THEN 'fronttime'\n"
    "    WHEN COALESCE(CASE WHEN regexp_full_match(appid, '[+-]?[0-9]+') THEN TRY_CAST(appid AS BIGINT) END, -1) <= 0 THEN 'appid'\n"
    "    WHEN fronttime >= 9223372036830000 THEN 'range' END AS reason FROM records\n"
    ")\n"
    "SELECT kafka_partition, kafka_offset, kafka_ts, reason, sent AS fronttime, appid, platform, appversion\n"
    "FROM judged JOIN (SELECT DISTINCT * FROM sent) USING (kafka_partition, kafka_offset) WHERE reason IS NOT NULL"
)

# Hits per IP and minute of broker time, as they stood when reading passed the minute's end and in the end.
IP_CORRECTIONS_SQL = (
    "WITH objects AS (\n"
    "  SELECT CASE WHEN json_valid(msg_value) THEN msg_value::JSON END->>'$.ip' AS ip, kafka_ts, (epoch_us(read_ts) // 1000) // 20000 AS batch, read_ts FROM topic_catchup\n"
    "  WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value::JSON) END = 'OBJECT'\n"
    "), hits AS (\n"
    f"  SELECT *, {_window_end('kafka_ts', 60_000)} AS window_end FROM objects WHERE ip IS NOT NULL\n"
    ")\n"
    "SELECT ip, window_end, count(*) FILTER (WHERE epoch_us(read_ts) < epoch_us(window_end)) AS first_hits, count(*) AS hits,\n"
    "       count(DISTINCT batch) FILTER (WHERE epoch_us(read_ts) >= epoch_us(window_end)) AS corrections\n"
    "FROM hits GROUP BY ip, window_end"
)

RAW_COPY_SQL = "SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value FROM tracker_messages"
