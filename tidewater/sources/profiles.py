"""Member profiles as a table bucketed by member id, for look-ups of a few members among very many.

A micro-batch needs the profiles of its own members only.  Spark names them to
the scan (``operators.presence.profiles_of``), which then opens just the buckets
that can hold them, and within these just the row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKETS = 1024


def save_profiles(profiles: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Save ``profiles`` under ``path`` as the new table ``table``, one sorted file per bucket.

    An existing table is never replaced: save a refresh under a new name and
    point the view that the stream reads to it.
    """
    (profiles.repartition(buckets, "usrid").write.option("path", path)
     .bucketBy(buckets, "usrid").sortBy("usrid").saveAsTable(table))
