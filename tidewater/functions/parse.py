"""Strict text-to-value conversions.

Spark's ``try_cast`` trims white space and accepts forms such as ``'1e2'`` for
doubles.  Tracker fields must convert only when the whole text has the exact
shape, so every conversion is guarded by an anchored pattern (``\\z`` so a
trailing line break never matches) and then cast with ``try_cast`` (NULL on
overflow).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
UNSIGNED_INTEGER = r"^[0-9]+\z"
# Decimal numeral with optional sign, fraction and exponent, or NaN / Infinity.
DECIMAL_NUMBER = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# Server time text: four-digit year, two-digit month, day, hour, minute, second.
SERVER_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# JSON / Java white space around a number.
EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def strict_bigint(c: Column) -> Column:
    """Optional sign and ASCII digits that fit a bigint, else NULL."""
    return F.when(c.rlike(SIGNED_INTEGER), _try_cast(c, "bigint"))


def digits_bigint(c: Column) -> Column:
    """ASCII digits only (no sign) that fit a bigint, else NULL."""
    return F.when(c.rlike(UNSIGNED_INTEGER), _try_cast(c, "bigint"))


def strict_int(c: Column) -> Column:
    """Optional sign and ASCII digits that fit an int, else NULL."""
    return F.when(c.rlike(SIGNED_INTEGER), _try_cast(c, "int"))


def strict_double_text(c: Column) -> Column:
    """A decimal number, NaN or Infinity, ignoring surrounding white space; else NULL."""
    trimmed = F.regexp_replace(c, EDGE_SPACE, "")
    return F.when(trimmed.rlike(DECIMAL_NUMBER), _try_cast(trimmed, "double"))


def strict_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real UTC date and time, else NULL."""
    return F.when(
        c.rlike(SERVER_TIME),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def nullify_hive_null(c: Column) -> Column:
    r"""Hive text tables write NULL as ``\N``; read it back as NULL."""
    return F.when(c != F.lit("\\N"), c)
