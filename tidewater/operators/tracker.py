"""Decode raw tracking messages into tracker records, and set aside bad ones.

A message decodes when its value is one JSON object.  Every tracker field is
read as text: JSON strings as they are, other JSON values as JSON text (numbers
as they were written), absent or JSON null as NULL.  ``fronttime`` keeps its JSON type long enough to accept
only a JSON integer or an all-digit string that fits a bigint; anything else
becomes 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from tidewater.functions.parse import digits_bigint, strict_bigint
from tidewater.functions.timing import EVENT_TIMES_END_MS, event_time

# The 31 tracker fields in record order (the archive stores them in this order).
TRACKER_FIELDS = (
    "servertime", "fronttime", "ip", "guid", "userid", "platform", "biztype", "logtype",
    "referurl", "curpageurl", "pagelevelid", "viewid", "viewparam", "clickid", "clickparam",
    "os", "display", "downchann", "appversion", "devicetype", "nettype", "coordinate",
    "hserecomkey", "hseextend", "hseepread", "searchengine", "keyword", "chansource",
    "search", "platformid", "appid",
)
# The eleven traffic fields of a valid event, in output order.
TRAFFIC_FIELDS = (
    "appid", "platformid", "search", "coordinate", "devicetype", "platform", "userid",
    "ip", "servertime", "fronttime", "guid",
)
KAFKA_KEY = ("kafka_partition", "kafka_offset")
ARRIVAL_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_ts")

# Read whatever fields are asked for: they tell whether a value is one JSON object.
_ALWAYS_READ = ("fronttime", "guid")
# Strict JSON: no single quotes, no NaN/Infinity literals, no raw control characters.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}
# A number with a fraction or an exponent that is a field's own value.  Before it stand, from the last
# such number on, strings, nested values, whole numbers and other characters, so it is not part of a string.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NESTED = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[\]}}])*+[\]}}]'
_WHOLE = r"-?[0-9]++(?![.eE])"
_DECIMAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[ \t\n\r]*+[,}])"
_OWN_DECIMAL = rf'\G((?:\A[ \t\n\r]*+\{{)?(?:[^"0-9\[\]{{}}-]++|{_STRING}|{_WHOLE}|{_NESTED})*+)({_DECIMAL})'
_MAY_HAVE_DECIMALS = r":[ \t\n\r]*+-?[0-9]++[.eE]"
# JSON white space, trimmed before checking that the value is braced.
_JSON_SPACE = " \t\n\r"


def _fronttime(variant: Column) -> Column:
    """JSON integer, or an all-digit string, that fits a bigint; else 0."""
    kind = F.schema_of_variant(variant)
    as_text = F.try_variant_get(variant, "$", "string")
    value = (
        F.when(kind == F.lit("BIGINT"), F.try_variant_get(variant, "$", "bigint"))
        .when(kind == F.lit("STRING"), digits_bigint(as_text))
    )
    return F.coalesce(value, F.lit(0).cast("bigint"))


def _decimals_as_text(message: Column) -> Column:
    """The message with decimal numbers of its fields in quotes, so that they keep their characters (``1.10``, ``1e2``).

    Reading them as numbers would write them anew.
    """
    return F.when(message.rlike(_MAY_HAVE_DECIMALS), F.regexp_replace(message, _OWN_DECIMAL, '$1"$2"')).otherwise(message)


def _record_schema(fields: Sequence[str]) -> StructType:
    """The named fields as text, except fronttime, kept as a variant so its JSON type is known."""
    return StructType([StructField(f, VariantType() if f == "fronttime" else StringType())
                       for f in TRACKER_FIELDS if f in fields or f in _ALWAYS_READ])


def parse_messages(topic: DataFrame, fields: Sequence[str] = TRACKER_FIELDS) -> DataFrame:
    """Add ``_rec`` (the parsed record's ``fields``) and ``_decoded`` (whether the value is one JSON object).

    One object and nothing else: the first and last non-blank characters are
    braces, and the value parses inside an array, before a last element that
    holds the value's own hash.  Text after the first object breaks the parse,
    adds elements or, if it closes the array, hides the last one; no value can
    hold its own hash.

    The parse is the input of a generator, because filters on its result would
    otherwise be moved below it and parse every message again.
    """
    seal = F.xxhash64("msg_value").cast("string")
    wrapped = F.concat(F.lit("["), _decimals_as_text(F.col("msg_value")), F.lit(',{"guid":"'), seal, F.lit('"}]'))
    records = F.from_json(wrapped, ArrayType(_record_schema(fields)), _JSON_OPTIONS)
    parsed = topic.withColumn("_recs", F.explode(F.array(records)))
    braced = F.btrim(F.col("msg_value"), F.lit(_JSON_SPACE))
    decoded = (
        F.startswith(braced, F.lit("{")) & F.endswith(braced, F.lit("}"))
        & (F.size("_recs") == 2) & F.get(F.col("_recs"), 0).isNotNull() & (F.get(F.col("_recs"), 1)["guid"] == seal)
    )
    return (
        parsed.withColumn("_rec", F.get(F.col("_recs"), 0))
        .withColumn("_decoded", F.coalesce(decoded, F.lit(False)))
        .drop("_recs")
    )


def _record_columns(fields: Sequence[str]) -> list[Column]:
    cols = []
    for f in fields:
        c = F.col(f"_rec.{f}")
        cols.append(_fronttime(c).alias(f) if f == "fronttime" else c.alias(f))
    return cols


def decode_tracker(topic: DataFrame, keep: Sequence[str] = ARRIVAL_COLUMNS, fields: Sequence[str] = TRACKER_FIELDS) -> DataFrame:
    """One row per decodable message: the ``keep`` topic columns, then the named fields (all 31 by default)."""
    return decoded_from(parse_messages(topic, fields), keep, fields)


def quarantine_tracker(topic: DataFrame) -> DataFrame:
    """Messages that are not one JSON object: ``kafka_partition, kafka_offset, kafka_ts, msg_value``."""
    return quarantined_from(parse_messages(topic, ()))


def decoded_from(parsed: DataFrame, keep: Sequence[str] = ARRIVAL_COLUMNS, fields: Sequence[str] = TRACKER_FIELDS) -> DataFrame:
    """Decoded records of the output of ``parse_messages``."""
    return parsed.where("_decoded").select(*[F.col(k) for k in keep], *_record_columns(fields))


def quarantined_from(parsed: DataFrame) -> DataFrame:
    """Quarantined messages of the output of ``parse_messages``."""
    return parsed.where(~F.col("_decoded")).select("kafka_partition", "kafka_offset", "kafka_ts", "msg_value")


def rejected_from(parsed: DataFrame) -> DataFrame:
    """Decoded records that no app traffic window can count, with the first ``reason`` that applies.

    ``fronttime`` and ``appid`` show what the client sent, as text.
    """
    fronttime, appid = _fronttime(F.col("_rec.fronttime")), app_id(F.col("_rec.appid"))
    reason = F.when(fronttime <= 0, "fronttime").when(appid <= 0, "appid").when(fronttime >= EVENT_TIMES_END_MS, "range")
    return parsed.where("_decoded").select(
        *ARRIVAL_COLUMNS, reason.alias("reason"), F.try_variant_get("_rec.fronttime", "$", "string").alias("fronttime"),
        "_rec.appid", "_rec.platform", "_rec.appversion").where("reason is not null")


def app_id(appid_text: Column) -> Column:
    """Application id: optional sign and ASCII digits that fit a bigint, else -1."""
    return F.coalesce(strict_bigint(appid_text), F.lit(-1).cast("bigint"))


def valid_events(records: DataFrame, keep: tuple[str, ...] = KAFKA_KEY) -> DataFrame:
    """Traffic projection of decoded records with a client time and a usable app id.

    Output: the ``keep`` columns, then the eleven traffic fields with ``appid``
    as a bigint.  The filter sits before any event-time tracking so invalid
    rows can never move a watermark.
    """
    projected = records.select(
        *[F.col(k) for k in keep],
        *[app_id(F.col("appid")).alias("appid") if f == "appid" else F.col(f) for f in TRAFFIC_FIELDS],
    )
    return projected.where((F.col("fronttime") > 0) & (F.col("appid") > 0))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts``: the client's ``fronttime`` as epoch milliseconds."""
    return events.withColumn("event_ts", event_time(F.col("fronttime")))
