"""Reference SQL (DuckDB dialect) for the archive jobs in ``tidewater.plans.archive``."""

from tidewater.plans.traffic_sql import DECODED_RECORDS_CTE

_FIELDS = (
    "servertime", "fronttime", "ip", "guid", "userid", "platform", "biztype", "logtype",
    "referurl", "curpageurl", "pagelevelid", "viewid", "viewparam", "clickid", "clickparam",
    "os", "display", "downchann", "appversion", "devicetype", "nettype", "coordinate",
    "hserecomkey", "hseextend", "hseepread", "searchengine", "keyword", "chansource",
    "search", "platformid", "appid",
)


def _window_end(ts: str, size_ms: int) -> str:
    size_us = size_ms * 1000
    return f"make_timestamp((epoch_us({ts}) // {size_us} + 1) * {size_us})"


# Archive lines with exactly 31 tab-separated fields, \N read as NULL.
ARCHIVE_ROWS_CTE = (
    "WITH split AS (\n"
    "  SELECT days, hours, ten_min, line, string_split(line, chr(9)) AS f FROM tracker_archive\n"
    "), rows AS (\n"
    "  SELECT "
    + ", ".join(f"nullif(f[{i + 1}], '\\N') AS {n}" for i, n in enumerate(_FIELDS))
    + ", days, hours, ten_min\n"
    "  FROM split WHERE len(f) = 31\n"
    ")\n"
)

ARCHIVE_DAY_RANGE_SQL = ARCHIVE_ROWS_CTE + (
    "SELECT * FROM rows WHERE days BETWEEN '20240228' AND '20240229'"
)

MALFORMED_ARCHIVE_LINES_SQL = (
    "SELECT days, hours, ten_min, line, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields\n"
    "FROM tracker_archive WHERE len(string_split(line, chr(9))) <> 31"
)

ARCHIVED_APP_COUNTS_SQL = ARCHIVE_ROWS_CTE + (
    ", ev AS (\n"
    "  SELECT CASE WHEN regexp_full_match(fronttime, '[0-9]+') THEN TRY_CAST(fronttime AS BIGINT) END AS ft,\n"
    "         COALESCE(CASE WHEN regexp_full_match(appid, '[+-]?[0-9]+') THEN TRY_CAST(appid AS BIGINT) END, -1) AS appid\n"
    "  FROM rows\n"
    ")\n"
    f"SELECT appid, {_window_end('make_timestamp(ft * 1000)', 30_000)} AS window_end, count(*) AS event_count\n"
    "FROM ev WHERE ft > 0 AND appid > 0 GROUP BY ALL"
)

ARCHIVED_IP_COUNTS_SQL = ARCHIVE_ROWS_CTE + (
    ", ev AS (\n"
    "  SELECT ip, CASE WHEN regexp_full_match(servertime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')\n"
    "                  THEN try_strptime(servertime, '%Y-%m-%d %H:%M:%S') END AS server_ts\n"
    "  FROM rows\n"
    ")\n"
    f"SELECT ip, {_window_end('server_ts', 60_000)} AS window_end, count(ip) AS hits\n"
    "FROM ev WHERE server_ts IS NOT NULL GROUP BY ALL"
)

_SERVER_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _archive_value(name: str) -> str:
    text = "CAST(fronttime AS VARCHAR)" if name == "fronttime" else name
    return f"coalesce(regexp_replace({text}, '[\\t\\r\\n]', ' ', 'g'), '\\N')"


# Archive rows built from decoded topic messages, filed under server time (else broker time).
def _archive_from_topic_sql() -> str:
    return DECODED_RECORDS_CTE + (
        ", filed AS (\n"
        "  SELECT *, coalesce(CASE WHEN regexp_full_match(servertime, " + _SERVER_TIME + ")\n"
        "                          THEN try_strptime(servertime, '%Y-%m-%d %H:%M:%S') END,\n"
        "                     make_timestamp(epoch_us(kafka_ts))) AS filed_at\n"
        "  FROM records\n"
        ")\n"
        "SELECT strftime(filed_at, '%Y%m%d') AS days, strftime(filed_at, '%H') AS hours,\n"
        "       lpad(CAST((minute(filed_at) // 10) * 10 AS VARCHAR), 2, '0') AS ten_min,\n"
        "       concat_ws(chr(9), " + ", ".join(_archive_value(f) for f in _FIELDS) + ") AS line\n"
        "FROM filed"
    )


ARCHIVE_FROM_TOPIC_SQL = _archive_from_topic_sql()
