"""Reference SQL (DuckDB dialect) for the jobs in ``tidewater.plans.members``."""

from tidewater.plans.presence_sql import GEOFENCE_CTE, MEMBER_EVENTS_CTE
from tidewater.plans.traffic_sql import DECODED_RECORDS_CTE

PROFILES_AT_EVENTS_SQL = MEMBER_EVENTS_CTE + (
    ", versions AS (\n"
    "  SELECT userid, CAST(time AS BIGINT) AS since, storeid, fmanager, fmemberlevel, fuserlevel, usertyper\n"
    "  FROM presence_history WHERE regexp_full_match(time, '[0-9]+') AND TRY_CAST(time AS BIGINT) IS NOT NULL\n"
    "  QUALIFY row_number() OVER (PARTITION BY userid, since ORDER BY storeid DESC NULLS LAST, fmanager DESC NULLS LAST,\n"
    "    fmemberlevel DESC NULLS LAST, fuserlevel DESC NULLS LAST, usertyper DESC NULLS LAST) = 1\n"
    ")\n"
    "SELECT e.kafka_partition, e.kafka_offset, e.userid, e.fronttime, v.since AS valid_from,\n"
    "       CASE WHEN v.since IS NULL THEN '0000' ELSE v.storeid END AS storeid, v.fmanager, v.fmemberlevel, v.fuserlevel,\n"
    "       CASE WHEN v.since IS NULL THEN '4' ELSE v.usertyper END AS usertyper\n"
    "FROM ev e ASOF LEFT JOIN versions v ON e.userid = v.userid AND e.fronttime >= v.since"
)

# White space as Unicode defines it.
_SPACES = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
SEARCH_TERMS_SQL = DECODED_RECORDS_CTE + (
    ", searches AS (\n"
    "  SELECT strftime(make_timestamp((epoch_us(kafka_ts) // 86400000000) * 86400000000), '%Y-%m-%d') AS dt,\n"
    f"         trim(regexp_replace(lower(keyword), '{_SPACES}', ' ', 'g'), ' ') AS term, nullif(guid, '') AS guid\n"
    "  FROM records\n"
    "), terms AS (\n"
    "  SELECT dt, term, count(*) AS searches, count(DISTINCT guid) AS devices FROM searches WHERE term <> '' GROUP BY dt, term\n"
    ")\n"
    "SELECT *, rank() OVER (PARTITION BY dt ORDER BY searches DESC) AS place FROM terms"
)

HOME_STORE_VISITS_SQL = MEMBER_EVENTS_CTE + ", src AS (SELECT * FROM ev)\n" + GEOFENCE_CTE + (
    ", marked AS (\n"
    "  SELECT dt, userid, storeid, fronttime, kafka_partition, kafka_offset,\n"
    "         CASE WHEN distance_km > 0 AND distance_km < 5 THEN 1 ELSE 0 END AS inside\n"
    "  FROM dist WHERE distance_km IS NOT NULL\n"
    "), started AS (\n"
    "  SELECT *, CASE WHEN inside = 1 AND coalesce(lag(inside) OVER w, 0) = 0 THEN 1 ELSE 0 END AS starts FROM marked\n"
    "  WINDOW w AS (PARTITION BY dt, userid ORDER BY fronttime, kafka_partition, kafka_offset)\n"
    "), numbered AS (\n"
    "  SELECT *, sum(starts) OVER (PARTITION BY dt, userid ORDER BY fronttime, kafka_partition, kafka_offset\n"
    "                              ROWS UNBOUNDED PRECEDING) AS visit FROM started\n"
    ")\n"
    "SELECT n.dt, n.userid, CAST(n.visit AS INTEGER) AS visit, min(n.storeid) AS storeid, any_value(p.fmanager) AS fmanager,\n"
    "       min(n.fronttime) AS start_ms, max(n.fronttime) AS end_ms, count(*) AS events\n"
    "FROM numbered n LEFT JOIN member_profiles p ON p.usrid = n.userid WHERE n.inside = 1 GROUP BY n.dt, n.userid, n.visit"
)

_DATED = "regexp_full_match(servertime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
MEMBER_RETENTION_SQL = (
    "WITH lines AS (SELECT string_split(line, chr(9)) AS f FROM tracker_archive), messages AS (\n"
    "  SELECT msg_value FROM tracker_messages UNION ALL SELECT msg_value FROM topic_catchup\n"
    "), objects AS (\n"
    "  SELECT CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j FROM messages\n"
    "  WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value::JSON) END = 'OBJECT'\n"
    "), seen AS (\n"
    "  SELECT nullif(f[5], '\\N') AS userid, nullif(f[1], '\\N') AS servertime FROM lines WHERE len(f) = 31\n"
    "  UNION ALL SELECT j->>'$.userid', j->>'$.servertime' FROM objects\n"
    "), days AS (\n"
    "  SELECT DISTINCT userid, CAST(try_strptime(servertime, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM seen\n"
    f"  WHERE length(userid) >= 10 AND {_DATED} AND try_strptime(servertime, '%Y-%m-%d %H:%M:%S') IS NOT NULL\n"
    "), firsts AS (SELECT *, min(day) OVER (PARTITION BY userid) AS first_day FROM days)\n"
    "SELECT CAST(first_day AS VARCHAR) AS first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS members\n"
    "FROM firsts GROUP BY 1, 2"
)
