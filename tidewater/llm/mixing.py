"""Mixing sources to target weights by drawing fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks.  The mix has
a number of slots; every output shard draws how many of its slots each source
fills, and the n-th slot of a source leads to a block through a pseudorandom
permutation of the source's blocks.  So a source is read once in full before any
of its blocks comes a second time, and nothing is sorted or shuffled by chance:
the same input and seed give the same mix.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import WORD_PATTERN
from tidewater.session import checkpointed, ship_package

BLOCK_WORDS = 128
SHARD_SLOTS = 4096     # blocks of an output shard
DRAWS_ON_DRIVER = 256  # groups of shards that the driver deals slots to; each task deals on to its shards

_WORD_BYTES = re.compile(WORD_PATTERN.encode())


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight, but give none over ``most`` times its size; the excess is shared again."""
    targets = [0.0] * len(sizes)
    free, rest = set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        for i in free:
            targets[i] = rest * weights[i] / total if total else 0.0
        full = {i for i in free if targets[i] > most * sizes[i]}
        if not full:
            break
        for i in full:
            targets[i] = most * sizes[i]
            rest -= targets[i]
        free -= full
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)``, one for each key, sends ``index``.

    A Feistel network permutes the next power of 4; what falls beyond ``size``
    is sent on until it falls within.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33) & low[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draw_counts(rng: np.random.Generator, slots: int, left: np.ndarray) -> np.ndarray:
    """Multinomial counts per source for ``slots`` slots, by what each source has left to give."""
    counts = np.zeros_like(left)
    while (need := min(slots, int(left.sum())) - int(counts.sum())) > 0:
        rest = left - counts
        counts += np.minimum(rng.multinomial(need, rest / rest.sum()), rest)
    return counts


@dataclass
class Mix:
    """``sources``: index, source, source_size and target.  ``pieces``: what the mix takes of each document.

    A piece is a run of a document's words (``start`` up to ``stop``) in a block
    that the mix uses in one ``epoch``, the how-manieth reading of its source.
    Documents are told apart by ``doc_id`` and ``copy``, which numbers the rows
    of one id.
    """
    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``: 1 but for further rows of the same ``doc_id``."""
    rows = Window.partitionBy("doc_id").orderBy("source", F.xxhash64("text"))
    return docs.withColumn("copy", F.row_number().over(rows))


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], most: float = 3.0, seed: int = 0) -> Mix:
    """Plan a mix as large as ``docs`` in which sources have the weights that ``weigh`` gives to their sorted names.

    Names are sorted by code point, null last.  No source is read more than
    ``most`` times.  Null and empty texts have no words and are not taken.  One
    row per source passes through the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("text").alias("content"))
    rows = Window.partitionBy("doc_id").orderBy("source", "content")
    sized = checkpointed(sized.withColumn("copy", F.row_number().over(rows)).drop("content"))

    totals = sorted(((r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in totals]
    targets = target_sizes(sizes, weigh([name for name, _ in totals]), most)
    sources = spark.createDataFrame([(i, name, size, target) for i, ((name, size), target) in enumerate(zip(totals, targets))],
                                    "source_no int, source string, source_size long, target double")
    blocks = np.array([math.ceil(size / BLOCK_WORDS) for size in sizes], dtype=np.int64)
    quotas = np.array([min(round(t * b / s), math.floor(most * b)) if s else 0 for t, b, s in zip(targets, blocks, sizes)], dtype=np.int64)

    sized = sized.join(F.broadcast(sources.select("source_no", F.col("source").alias("name"))), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # Spark takes the slots for a small table, since they come from a few rows, and would broadcast them.
    slots = _filled_slots(spark, blocks, quotas, seed).hint("merge")
    pieces = (_laid_out(sized, sum(sizes)).join(slots, ["source_no", "block"])
              .select("doc_id", "copy", "epoch", "start", "stop"))
    return Mix(sized, sources, pieces)


def _laid_out(sized: DataFrame, total: int) -> DataFrame:
    """Each document's run of words in every block of its source that it reaches into.

    Positions are running sums in two levels, over stretches of a source and
    within each, so that no task has to read a whole source.
    """
    stretches = max(1, total // (1 << 19))
    sized = sized.where("size > 0").withColumn("stretch", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(stretches)))
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
               .select("source_no", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_no", "stretch").orderBy("doc_id", "copy").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, ["source_no", "stretch"]).withColumn("at", F.col("offset") + F.col("inside")))
    block = F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((F.col("at") + F.col("size") - 1) / BLOCK_WORDS))
    return placed.withColumn("block", F.explode(block)).select(
        "doc_id", "copy", "source_no", "block",
        F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("at")).alias("start"),
        F.least("size", (F.col("block") + 1) * BLOCK_WORDS - F.col("at")).alias("stop"))


def _filled_slots(spark, blocks: np.ndarray, quotas: np.ndarray, seed: int) -> DataFrame:
    """The block in every slot of the mix: ``shard``, ``source_no``, ``epoch`` and ``block``."""
    shards = math.ceil(int(quotas.sum()) / SHARD_SLOTS)
    rng, left, dealt = np.random.default_rng(seed), quotas.copy(), []
    for group in np.array_split(np.arange(shards), min(shards, DRAWS_ON_DRIVER) or 1):
        counts = draw_counts(rng, len(group) * SHARD_SLOTS, left)
        dealt.append((int(group[0]) if len(group) else 0, len(group), (quotas - left).tolist(), counts.tolist()))
        left -= counts

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rng = np.random.default_rng([seed, row["shard"]])
                used, left = np.array(row["used"], dtype=np.int64), np.array(row["slots"], dtype=np.int64)
                for shard in range(row["shard"], row["shard"] + row["shards"]):
                    counts = draw_counts(rng, SHARD_SLOTS, left)
                    source = np.repeat(np.arange(len(counts)), counts)
                    slot = used[source] + np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
                    epoch = slot // blocks[source]
                    key = (source * 1_000_003 + epoch * 7919 + seed).astype(np.uint64)
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array(np.full(len(source), shard, dtype=np.int64)),
                        "source_no": pa.array(source.astype(np.int32)), "epoch": pa.array(epoch.astype(np.int32)),
                        "block": pa.array(permuted(slot % blocks[source], blocks[source], key))})
                    used, left = used + counts, left - counts

    groups = spark.createDataFrame(dealt, "shard long, shards long, used array<long>, slots array<long>")
    return groups.repartition(min(len(dealt), 64)).mapInArrow(fill, "shard long, source_no int, epoch int, block long")


def taken_words(mix: Mix) -> DataFrame:
    """Per document: ``size``, the size and target of its source, and the words that the mix takes, repeats counted."""
    taken = mix.pieces.groupBy("doc_id", "copy").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
    docs, taken = mix.documents.alias("d"), taken.alias("t")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("d.copy") == F.col("t.copy"))
    return (docs.join(taken, same, "left").join(F.broadcast(mix.sources.drop("source")), "source_no")
            .select("d.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mix as rows of ``docs``: one per document and epoch, whose ``text`` holds the words taken then.

    A text taken whole stays as it is; of others the runs of words taken are
    cut out, white space inside a run included, and joined by a line break.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def cut(text: pd.Series, size: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, n, [(r["start"], r["stop"]) for r in rs]) for t, n, rs in zip(text, size, runs)])

    taken = (mix.pieces.groupBy("doc_id", "copy", "epoch").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_runs"))
             .join(mix.documents.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.col("size").alias("_size")),
                   F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")))
             .select("_id", "_copy", "_size", "_runs"))
    whole = numbered(docs)
    return (whole.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")))
            .withColumn("text", cut("text", "_size", "_runs")).select(*docs.columns))


def _cut(text: str, size: int, runs: list[tuple[int, int]]) -> str:
    joined: list[list[int]] = []
    for start, stop in runs:
        if joined and joined[-1][1] == start:
            joined[-1][1] = stop
        else:
            joined.append([start, stop])
    if joined == [[0, size]]:
        return text
    raw, out = text.encode(), []
    spans = [m.span() for m in _WORD_BYTES.finditer(raw)]
    for start, stop in joined:
        out.append(raw[spans[start][0]:spans[stop - 1][1]])
    return b"\n".join(out).decode()
