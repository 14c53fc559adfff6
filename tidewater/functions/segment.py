"""Member segment from the child's age in months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.parse import strict_int

NO_SEGMENT = "4"


def member_segment(fsbabyage: Column) -> Column:
    """'0' for 0-10 months, '1' for 11-12, '2' for 13-36, '3' for 37-168, else '4'.

    Only an optional sign and ASCII digits that fit an int qualify; ``' 5'``,
    ``'12 '``, ``'x'``, ``''`` and NULL give '4'.
    """
    age = strict_int(fsbabyage)
    return (
        F.when(age.between(0, 10), F.lit("0"))
        .when(age.between(11, 12), F.lit("1"))
        .when(age.between(13, 36), F.lit("2"))
        .when(age.between(37, 168), F.lit("3"))
        .otherwise(F.lit(NO_SEGMENT))
    )
