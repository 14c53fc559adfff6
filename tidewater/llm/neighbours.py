"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors become bits by their side of learned, rotated axes.  Codes are cut into
substrings, each with an index of its own.  If two codes differ in at most ``r``
bits, then in one of ``m`` substrings they differ in at most ``r // m``; so
looking up every value that close in each index retrieves all codes within the
radius.  What is retrieved is ranked by the distance of the vectors themselves.

The table is dealt to shards of bounded size and the queries to blocks; each
pair of shard and block is searched by one task, and only the best of each
query leave it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.sampling import fixed_sample
from tidewater.session import checkpointed, ship_package

SUBSTRING = 8  # bits
SHARD_ROWS = 20_000
BLOCK_QUERIES = 1_000

_APART = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])  # bits between two substrings


@dataclass
class BinaryCodes:
    """``mean`` and ``axes`` turn vectors into bits; ``radius`` holds most true neighbours of the fitted sample."""
    mean: np.ndarray
    axes: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of substrings per vector."""
        return np.packbits((vectors - self.mean) @ self.axes > 0, axis=1)


def fit_codes(sample: np.ndarray, k: int = 10, bits: int = 256, coverage: float = 0.98, rounds: int = 20) -> BinaryCodes:
    """Learn rotations that bring the sample close to the corners of a cube, and the radius to search.

    One rotation gives as many bits as vectors have dimensions; several, from
    different starts, are put side by side.  The radius is the one within which
    lies the share ``coverage`` of the ``k`` nearest neighbours of sample rows.
    Neighbours in the whole table are closer than those in a sample, so it errs
    on the safe side.
    """
    mean = sample.mean(axis=0)
    centred, size = sample - mean, sample.shape[1]
    rng = np.random.default_rng(0)
    axes = []
    for _ in range(math.ceil(bits / size)):
        rotation, _ = np.linalg.qr(rng.normal(size=(size, size)))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = left @ right
        axes.append(rotation)
    codes = BinaryCodes(mean, np.concatenate(axes, axis=1), 0)
    packed, some = codes.encode(sample), np.arange(0, len(sample), max(1, len(sample) // 200))
    distances = ((sample[some, None] - sample[None]) ** 2).sum(axis=2) if len(sample) * len(some) * size < 1e8 else np.stack(
        [((sample - sample[i]) ** 2).sum(axis=1) for i in some])
    distances[np.arange(len(some)), some] = np.inf
    near = np.argsort(distances, axis=1)[:, :k]
    apart = np.bitwise_count(packed[some, None] ^ packed[near]).sum(axis=2)
    codes.radius = int(np.ceil(np.quantile(apart, coverage)))
    return codes


class SubstringIndex:
    """Codes of one shard, by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[order, i], np.arange(257)) for i, order in enumerate(self.order.T)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All codes at most ``radius`` bits away: probed by substring, then compared in full."""
        reach = radius // len(code)
        found = np.zeros(len(self.codes), dtype=bool)
        for i, value in enumerate(code):
            # The first substrings need the radius in full, the rest one bit less, if it does not divide evenly.
            near = np.flatnonzero(_APART[value] <= (reach if i <= radius - reach * len(code) else reach - 1))
            for v in near:
                found[self.order[self.starts[i, v]:self.starts[i, v + 1], i]] = True
        candidates = np.flatnonzero(found)
        return candidates[np.bitwise_count(self.codes[candidates] ^ code).sum(axis=1) <= radius]


def _search(codes: BinaryCodes, k: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            vectors, ids = np.stack(rows["vector"]), rows["vec_id"].to_numpy()
            index = SubstringIndex(codes.encode(vectors))
            asked = np.stack(queries["vector"])
            for query_id, vector, code in zip(queries["vec_id"], asked, codes.encode(asked)):
                radius, others = codes.radius, int((ids != query_id).sum())
                while True:
                    near = index.within(code, radius)
                    near = near[ids[near] != query_id]
                    if len(near) >= min(k, others):
                        break
                    radius = min(2 * radius + 1, 8 * len(code))
                distance = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return run


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, in double precision, of the vectors that can be searched.

    Left out are rows without an id, vectors that are null, zero or hold a null
    or non-finite component, and those of another length than most have.  Of
    rows that share an id the smallest vector is taken.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(table: DataFrame, is_query, k: int = 10, sample_size: int = 4_000) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  ``score`` is the Euclidean distance; ties go to the smaller id.
    A query is never its own neighbour, and gets all other rows if they are
    fewer than ``k``.  The codes are learned from ``sample_size`` rows at most.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = checkpointed(usable_vectors(table))
    total, asked = rows.count(), rows.where(is_query).count()
    if total < 2 or not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = fixed_sample(rows, "vec_id", sample_size, total).select("vector").toPandas()
    codes = fit_codes(np.stack(sample["vector"]), k)
    shards, blocks = math.ceil(total / SHARD_ROWS), math.ceil(asked / BLOCK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    queries = rows.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    found = (indexed.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInPandas(_search(codes, k), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
