"""Decoders for line streams: ``room,temperature`` sensor readings and free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parse import strict_double_text
from tidewater.functions.text import whitespace_pieces

_TRAILING_COMMAS = r",+\z"


def _sensor_fields(line_col: str = "line"):
    fields = F.split(F.regexp_replace(F.col(line_col), _TRAILING_COMMAS, ""), ",", -1)
    room = F.get(fields, 0)
    temperature = F.when(F.size(fields) >= 2, strict_double_text(F.get(fields, 1)))
    return room, temperature


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Add ``room``, ``temperature`` and ``_decoded`` to ``seq, arrival_ts, line`` rows.

    Fields are split at every comma and trailing empty fields dropped.  A line
    decodes with at least two fields whose second is a number (surrounding
    white space ignored); extra fields are ignored; the room is kept as is.
    """
    room, temperature = _sensor_fields()
    return lines.select(
        "seq", "arrival_ts", "line",
        room.alias("room"), temperature.alias("temperature"),
        temperature.isNotNull().alias("_decoded"),
    )


def decode_sensor_lines(lines: DataFrame) -> DataFrame:
    """Decoded readings: ``seq, arrival_ts, room, temperature``."""
    return parse_sensor_lines(lines).where("_decoded").select("seq", "arrival_ts", "room", "temperature")


def quarantine_sensor_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not decode, unchanged: ``seq, arrival_ts, line``."""
    return parse_sensor_lines(lines).where(~F.col("_decoded")).select("seq", "arrival_ts", "line")


def line_words(lines: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per white-space-separated piece of each line: ``keep..., position, word``."""
    return lines.select(
        *keep, F.posexplode(whitespace_pieces(F.col("line"))).alias("position", "word"))
