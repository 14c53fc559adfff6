"""Connected components of a graph given as a DataFrame of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links``; the component is its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type, in any
    order and with repeats; links that hold a null or join a node to itself are
    skipped.  Each round hangs a node's larger neighbours, then its smaller
    ones, on the smallest of them, so the number of rounds grows with the
    logarithm of the number of nodes.  Rounds are cut off with ``checkpoint()``
    in the shared folder, so a lost executor costs one round at most.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _digest(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = checkpointed(_hang(_hang(both, larger=True), larger=False))
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node ``a`` on the smallest of them and itself: the larger ones, or all with ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    if larger:
        moved = links.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a <> b").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
