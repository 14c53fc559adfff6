"""Samples of a fixed size that depend on the rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 40


def fixed_sample(rows: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """The ``size`` of ``total`` rows whose ``key`` has the smallest hash; all, if they are no more.

    Rows that cannot be among them are filtered out first, so that what meets in
    one place does not grow with the table.
    """
    order = F.pmod(F.xxhash64(key), F.lit(_RANGE))
    likely = min(_RANGE, int(_RANGE * (2 * size + 100) / max(1, total)))
    return rows.where(order < likely).orderBy(order, key).limit(size)
