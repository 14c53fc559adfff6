"""The partitioned tracker archive: tab-separated text under days/hours/ten_min.

Folder layout is Hive style, ``days=yyyyMMdd/hours=HH/ten_min=MM/``.  The
partition columns are declared as strings so ``'03'`` is never read as 3, and
a filter on ``days`` prunes whole folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ARCHIVE_PARTITIONS = ("days", "hours", "ten_min")
_ARCHIVE_TEXT_SCHEMA = StructType(
    [StructField("value", StringType())] + [StructField(p, StringType()) for p in ARCHIVE_PARTITIONS]
)


def read_archive_text(spark: SparkSession, path: str, first_day: str | None = None,
                      last_day: str | None = None) -> DataFrame:
    """Archive lines as ``days, hours, ten_min, line``, pruned to an inclusive day range."""
    # Lines end at a line feed only: a carriage return before it belongs to the line.
    df = spark.read.schema(_ARCHIVE_TEXT_SCHEMA).option("lineSep", "\n").text(path)
    if first_day is not None:
        df = df.where(F.col("days") >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col("days") <= F.lit(last_day))
    return df.select(*ARCHIVE_PARTITIONS, F.col("value").alias("line"))


def write_archive_text(archive_rows: DataFrame, path: str, mode: str = "append",
                       tasks_per_slot: int | None = None, by_size: bool = False) -> None:
    """Write ``days, hours, ten_min, line`` rows as partitioned text files.

    By default there is no shuffle: each task writes one file per slot it
    holds, which stays few because topic data arrives clustered in time.  With
    ``tasks_per_slot`` the rows are first spread over that many tasks per slot
    (a salted shuffle), bounding the file count per folder even for unordered
    input without letting one busy slot land on a single task.  ``by_size`` is for
    rows in no order of time: adaptive execution gathers small slots and splits
    large ones, so the number of files follows the size of the data.
    """
    rows = archive_rows
    if tasks_per_slot:
        salt = F.pmod(F.xxhash64("line"), F.lit(int(tasks_per_slot)))
        rows = rows.repartition(*ARCHIVE_PARTITIONS, salt)
    if by_size:
        rows = rows.hint("rebalance", *ARCHIVE_PARTITIONS)
    rows.write.mode(mode).partitionBy(*ARCHIVE_PARTITIONS).text(path)
