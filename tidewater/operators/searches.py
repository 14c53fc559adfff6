"""Search terms of shoppers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timing import utc_day

_SPACE = r"\p{IsWhite_Space}+"


def search_term(keyword: Column) -> Column:
    """The keyword in lower case, with single spaces between words and none around them."""
    return F.btrim(F.regexp_replace(F.lower(keyword), _SPACE, " "), F.lit(" "))


def ranked_search_terms(records: DataFrame) -> DataFrame:
    """Searches and devices per day and term, and the term's ``place`` among those of its day.

    Terms with equally many searches share a place.  It is read off the number of
    terms per number of searches: a day with n searches has fewer than sqrt(2 n)
    different such numbers, so that table is small enough to broadcast, and the
    terms of a day are never gathered or sorted.
    """
    searches = records.select(utc_day(F.col("kafka_ts")).alias("dt"), search_term(F.col("keyword")).alias("term"), "guid").where("term <> ''")
    terms = searches.groupBy("dt", "term").agg(F.count("*").alias("searches"), F.count_distinct(F.when(F.col("guid") != "", F.col("guid"))).alias("devices"))
    more = Window.partitionBy("dt").orderBy(F.desc("searches")).rowsBetween(Window.unboundedPreceding, -1)
    places = (terms.groupBy("dt", "searches").agg(F.count("*").alias("_terms"))
              .select("dt", "searches", (F.coalesce(F.sum("_terms").over(more), F.lit(0)) + 1).alias("place")))
    return terms.join(F.broadcast(places), ["dt", "searches"]).select("dt", "term", "searches", "devices", "place")
