"""Reference SQL (DuckDB dialect) for the sensor and text line jobs in ``tidewater.plans.lines``."""


def _window_end(ts: str, size_ms: int) -> str:
    size_us = size_ms * 1000
    return f"make_timestamp((epoch_us({ts}) // {size_us} + 1) * {size_us})"


# Sensor lines split at commas with trailing empty fields dropped; second field a number.
SENSOR_PARSED_CTE = (
    "WITH f AS (\n"
    "  SELECT seq, arrival_ts, line, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM sensor_lines\n"
    "), p AS (\n"
    "  SELECT seq, arrival_ts, line, parts[1] AS room,\n"
    "         CASE WHEN len(parts) >= 2 THEN regexp_replace(parts[2], '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') END AS t\n"
    "  FROM f\n"
    "), d AS (\n"
    "  SELECT seq, arrival_ts, line, room,\n"
    "         CASE WHEN regexp_full_match(t, '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)')\n"
    "              THEN CAST(t AS DOUBLE) END AS temperature\n"
    "  FROM p\n"
    ")\n"
)

SENSOR_READINGS_SQL = SENSOR_PARSED_CTE + (
    "SELECT seq, arrival_ts, room, temperature FROM d WHERE temperature IS NOT NULL"
)

QUARANTINED_SENSOR_LINES_SQL = SENSOR_PARSED_CTE + (
    "SELECT seq, arrival_ts, line FROM d WHERE temperature IS NULL"
)

SENSOR_AVERAGES_SQL = SENSOR_PARSED_CTE + (
    f"SELECT room, {_window_end('arrival_ts', 10_000)} AS window_end, avg(temperature) AS avg_temp\n"
    "FROM d WHERE temperature IS NOT NULL GROUP BY ALL"
)

# Pieces at single white-space characters; trailing empty pieces dropped.
TEXT_PIECES_CTE = (
    "WITH s AS (\n"
    "  SELECT seq, arrival_ts, line, regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') AS stripped FROM text_lines\n"
    "), w AS (\n"
    "  SELECT seq, arrival_ts,\n"
    "         CASE WHEN line <> '' AND stripped = '' THEN []::VARCHAR[]\n"
    "              ELSE regexp_split_to_array(stripped, '[ \\t\\n\\x0B\\f\\r]') END AS pieces\n"
    "  FROM s\n"
    ")\n"
)

TEXT_WORDS_SQL = TEXT_PIECES_CTE + (
    "SELECT seq, CAST(i - 1 AS INTEGER) AS position, pieces[i] AS word\n"
    "FROM w, LATERAL (SELECT UNNEST(range(1, len(pieces) + 1)) AS i)"
)

WORD_COUNTS_SQL = TEXT_PIECES_CTE + (
    f"SELECT pieces[i] AS word, {_window_end('arrival_ts', 5_000)} AS window_end, count(*) AS word_count\n"
    "FROM w, LATERAL (SELECT UNNEST(range(1, len(pieces) + 1)) AS i) GROUP BY ALL"
)
