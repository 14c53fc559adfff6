"""Reference SQL (DuckDB dialect) for the presence jobs in ``tidewater.plans.presence``.

The throttle is written as a recursive query: one step per accepting batch
of each (day, member), comparing the batch's events with the state left by
the previous step.
"""

from tidewater.plans.traffic_sql import DECODED_RECORDS_CTE

MEMBER_EVENTS_CTE = DECODED_RECORDS_CTE + (
    ", ev AS (\n"
    "  SELECT kafka_partition, kafka_offset, kafka_ts,\n"
    "         strftime(make_timestamp((epoch_us(kafka_ts) // 86400000000) * 86400000000), '%Y-%m-%d') AS dt,\n"
    "         (epoch_us(kafka_ts) // 1000) // 20000 AS batch, userid, coordinate, fronttime\n"
    "  FROM records WHERE length(userid) >= 10 AND fronttime > 0\n"
    ")\n"
)

MEMBER_ACTIVITY_SQL = MEMBER_EVENTS_CTE + "SELECT * FROM ev"

QUARANTINED_MEMBER_ACTIVITY_SQL = DECODED_RECORDS_CTE + (
    "SELECT kafka_partition, kafka_offset, kafka_ts, userid, fronttime FROM records\n"
    "WHERE length(userid) >= 10 AND fronttime <= 0"
)

_COORD_OK = (
    "(coordinate IS NOT NULL"
    " AND len(string_split(regexp_replace(coordinate, ',+$', ''), ',')) = 2"
    " AND regexp_matches(string_split(regexp_replace(coordinate, ',+$', ''), ',')[1], '[0-9]')"
    " AND regexp_matches(string_split(regexp_replace(coordinate, ',+$', ''), ',')[2], '[0-9]'))"
)
_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'"

# Geofence pieces: member point, store point, haversine distance (km).
GEOFENCE_CTE = (
    ", prof AS (SELECT usrid, storeid FROM member_profiles)\n"
    ", st AS (\n"
    "  SELECT storeid AS sid,\n"
    "    CASE WHEN regexp_full_match(trim(latitude, ' \t\n\r' || chr(11) || chr(12)), " + _NUM + ")"
    " THEN CAST(trim(latitude, ' \t\n\r' || chr(11) || chr(12)) AS DOUBLE) END AS slat,\n"
    "    CASE WHEN regexp_full_match(trim(longitude, ' \t\n\r' || chr(11) || chr(12)), " + _NUM + ")"
    " THEN CAST(trim(longitude, ' \t\n\r' || chr(11) || chr(12)) AS DOUBLE) END AS slon\n"
    "  FROM store_sites\n"
    ")\n"
    ", fenced AS (\n"
    "  SELECT e.*, CASE WHEN p.usrid IS NULL THEN '0000' ELSE p.storeid END AS storeid,\n"
    "    CASE WHEN " + _COORD_OK + " AND regexp_full_match(string_split(regexp_replace(coordinate, ',+$', ''), ',')[1], " + _NUM + ")"
    " THEN CAST(string_split(regexp_replace(coordinate, ',+$', ''), ',')[1] AS DOUBLE) END AS mlat,\n"
    "    CASE WHEN " + _COORD_OK + " AND regexp_full_match(string_split(regexp_replace(coordinate, ',+$', ''), ',')[2], " + _NUM + ")"
    " THEN CAST(string_split(regexp_replace(coordinate, ',+$', ''), ',')[2] AS DOUBLE) END AS mlon\n"
    "  FROM src e LEFT JOIN prof p ON p.usrid = e.userid\n"
    ")\n"
    ", dist AS (\n"
    "  SELECT f.*, 2 * 6371.0088 * asin(least(1.0, sqrt(\n"
    "      pow(sin(radians(s.slat - f.mlat) / 2), 2)\n"
    "      + cos(radians(f.mlat)) * cos(radians(s.slat)) * pow(sin(radians(s.slon - f.mlon) / 2), 2)))) AS distance_km\n"
    "  FROM fenced f LEFT JOIN st s ON s.sid = f.storeid\n"
    ")\n"
)

MEMBER_GEOFENCE_SQL = MEMBER_EVENTS_CTE + ", src AS (SELECT * FROM ev)\n" + GEOFENCE_CTE + (
    "SELECT kafka_partition, kafka_offset, userid, storeid, distance_km,\n"
    "       CASE WHEN distance_km > 0 AND distance_km < 5 THEN 1 ELSE 0 END AS isornot FROM dist"
)

ENRICHED_MEMBERS_SQL = MEMBER_EVENTS_CTE + (
    "SELECT u.userid, p.usrid IS NOT NULL AS matched, p.fmanager, p.phonenumber, p.fmemberlevel, p.fuserlevel,\n"
    "       p.fphoto, CASE WHEN p.usrid IS NULL THEN '-99999' ELSE p.fsbabyage END AS fsbabyage,\n"
    "       p.fcostscoreaccountpoints, CASE WHEN p.usrid IS NULL THEN '0000' ELSE p.storeid END AS storeid, p.fnickname\n"
    "FROM (SELECT DISTINCT userid FROM ev) u LEFT JOIN member_profiles p ON p.usrid = u.userid"
)

_SEGMENT = (
    "CASE WHEN NOT regexp_full_match(coalesce({c}, ''), '[+-]?[0-9]+') OR TRY_CAST({c} AS INTEGER) IS NULL THEN '4'\n"
    "     WHEN CAST({c} AS INTEGER) BETWEEN 0 AND 10 THEN '0'\n"
    "     WHEN CAST({c} AS INTEGER) BETWEEN 11 AND 12 THEN '1'\n"
    "     WHEN CAST({c} AS INTEGER) BETWEEN 13 AND 36 THEN '2'\n"
    "     WHEN CAST({c} AS INTEGER) BETWEEN 37 AND 168 THEN '3' ELSE '4' END"
)

MEMBER_SEGMENTS_SQL = (
    "SELECT usrid, fsbabyage, " + _SEGMENT.format(c="fsbabyage") + " AS usertyper FROM member_profiles"
)

# Throttle: step n+1 looks at the (dt, userid)'s next batch and keeps its latest
# arrival (order o1, o2, o3) among events more than 300000 ms after the state.
def _throttle_cte(events_cte: str, o1: str, o2: str, o3: str) -> str:
    order = f"e.{o1} DESC, e.{o2} DESC, e.{o3} DESC"
    return events_cte + (
        ", nb AS (\n"
        "  SELECT dt, userid, batch, row_number() OVER (PARTITION BY dt, userid ORDER BY batch) AS bn\n"
        "  FROM (SELECT DISTINCT dt, userid, batch FROM ev)\n"
        "), steps AS (\n"
        "  WITH RECURSIVE r(dt, userid, bn, s, batch, o2, o3, fronttime, coordinate, won) AS (\n"
        f"    SELECT nb.dt, nb.userid, nb.bn, w.fronttime, nb.batch, w.{o2}, w.{o3}, w.fronttime, w.coordinate, true\n"
        "    FROM nb, LATERAL (SELECT * FROM ev e WHERE e.dt = nb.dt AND e.userid = nb.userid AND e.batch = nb.batch\n"
        f"                      ORDER BY {order} LIMIT 1) w\n"
        "    WHERE nb.bn = 1\n"
        "    UNION ALL\n"
        f"    SELECT nb.dt, nb.userid, nb.bn, coalesce(w.fronttime, r.s), nb.batch, w.{o2}, w.{o3},\n"
        "           w.fronttime, w.coordinate, w.fronttime IS NOT NULL\n"
        "    FROM r JOIN nb ON nb.dt = r.dt AND nb.userid = r.userid AND nb.bn = r.bn + 1\n"
        "    LEFT JOIN LATERAL (SELECT * FROM ev e WHERE e.dt = nb.dt AND e.userid = nb.userid AND e.batch = nb.batch\n"
        "                         AND e.fronttime - r.s > 300000\n"
        f"                       ORDER BY {order} LIMIT 1) w ON true\n"
        "  )\n"
        "  SELECT * FROM r WHERE won\n"
        ")\n"
    )


THROTTLE_CTE = _throttle_cte(MEMBER_EVENTS_CTE, "kafka_ts", "kafka_partition", "kafka_offset")

THROTTLED_MEMBERS_SQL = THROTTLE_CTE + (
    "SELECT dt, userid, batch, CAST(o2 AS INTEGER) AS kafka_partition, o3 AS kafka_offset, fronttime FROM steps"
)

MEMBER_LAST_SEEN_SQL = THROTTLE_CTE + (
    "SELECT dt, userid, max(fronttime) AS last_seen, count(*) AS accepted_batches FROM steps GROUP BY dt, userid"
)

_NEW_ROWS = (
    ", latest AS (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY dt, userid ORDER BY batch DESC) = 1)\n"
    ", src AS (SELECT * FROM latest)\n"
    + GEOFENCE_CTE +
    ", new_rows AS (\n"
    "  SELECT d.userid, p.fmanager, p.phonenumber, p.fmemberlevel, p.fphoto, p.fcostscoreaccountpoints,\n"
    "         d.storeid, CAST(d.fronttime AS VARCHAR) AS time,\n"
    "         CASE WHEN d.distance_km > 0 AND d.distance_km < 5 THEN 1 ELSE 0 END AS isornot, 1 AS state,\n"
    "         " + _SEGMENT.format(c="CASE WHEN p.usrid IS NULL THEN '-99999' ELSE p.fsbabyage END") + " AS usertyper,\n"
    "         p.fuserlevel, d.dt, p.fnickname\n"
    "  FROM dist d LEFT JOIN member_profiles p ON p.usrid = d.userid\n"
    "), presence AS (\n"
    "  SELECT userid, fmanager, phonenumber, fmemberlevel, fphoto, fcostscoreaccountpoints, storeid, time,\n"
    "         isornot, state, usertyper, fuserlevel, dt, fnickname\n"
    "  FROM presence_history h WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.dt = h.dt AND n.userid = h.userid)\n"
    "  UNION ALL SELECT * FROM new_rows\n"
    ")\n"
)

PRESENCE_REPLAY_SQL = THROTTLE_CTE + _NEW_ROWS + "SELECT * FROM presence"

STORE_PRESENCE_SQL = THROTTLE_CTE + _NEW_ROWS + (
    "SELECT dt, storeid, count(*) AS members, count(*) FILTER (WHERE isornot = 1) AS inside\n"
    "FROM presence GROUP BY dt, storeid"
)

# Member events from archive lines with 31 fields, timed by a valid server time.
ARCHIVE_MEMBER_EVENTS_CTE = (
    "WITH split AS (SELECT line, string_split(line, chr(9)) AS f FROM tracker_archive),\n"
    "rows AS (\n"
    "  SELECT line, nullif(f[1], '\\N') AS servertime, nullif(f[2], '\\N') AS ft_text,\n"
    "         nullif(f[5], '\\N') AS userid, nullif(f[22], '\\N') AS coordinate\n"
    "  FROM split WHERE len(f) = 31\n"
    "), timed AS (\n"
    "  SELECT line, userid, coordinate,\n"
    "    CASE WHEN regexp_full_match(servertime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')\n"
    "         THEN try_strptime(servertime, '%Y-%m-%d %H:%M:%S') END AS arrival_ts,\n"
    "    COALESCE(CASE WHEN regexp_full_match(ft_text, '[0-9]+') THEN TRY_CAST(ft_text AS BIGINT) END, 0) AS fronttime\n"
    "  FROM rows\n"
    "), ev AS (\n"
    "  SELECT arrival_ts, strftime(make_timestamp((epoch_us(arrival_ts) // 86400000000) * 86400000000), '%Y-%m-%d') AS dt,\n"
    "         (epoch_us(arrival_ts) // 1000) // 20000 AS batch, userid, coordinate, fronttime, line\n"
    "  FROM timed WHERE length(userid) >= 10 AND fronttime > 0 AND arrival_ts IS NOT NULL\n"
    ")\n"
)

ARCHIVE_PRESENCE_SQL = (
    _throttle_cte(ARCHIVE_MEMBER_EVENTS_CTE, "arrival_ts", "fronttime", "line") + _NEW_ROWS + "SELECT * FROM presence"
)
