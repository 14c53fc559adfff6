"""A Merkle manifest of a corpus: one digest stands for all documents, and a short proof vouches for any of them.

Documents are leaves.  Those of one source, in order of their id, are hashed
together 16 at a time until one digest of the source is left; the sources'
digests are hashed together in the same way.  Every hash is stored with the
digests it was made of, under its own digest, so equal parts are stored once.
Proofs are found from the root down: the hexadecimal digits of a leaf's rank
say which child to follow, and the children passed over are the proof.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpointed

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these bits


def document_digest(columns: tuple[str, ...] = LEAF_COLUMNS, **changed: Column) -> Column:
    """SHA-256 of a row: per column its length in bytes, a colon and its value, or ``-`` for null.

    ``changed`` gives other values for some of the columns, as to digest a copy
    that may differ.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in columns]
    return F.sha2(F.concat(*(F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values)), 256)


@dataclass
class Manifest:
    """``root``: digest of everything, null for no documents; ``source_levels``: levels above the sources' own digests.

    ``leaves``: a row per document with ``doc_id``, ``source``, carried columns, ``leaf``
    and ``path``, a hexadecimal digit per level that says which child leads to it from the root.
    ``records``: ``digest`` and the ``children`` whose concatenation it is the hash of.
    """
    root: str | None
    source_levels: int
    leaves: DataFrame
    records: DataFrame


def _positions(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position``, from 0 in ``order``, and ``part``, the partition of the sort that holds the row."""
    placed = rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    placed = checkpointed(placed.withColumn("part", F.shiftright("_id", _ROW_BITS)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort, however many rows there are.
    offsets = placed.groupBy("part").agg(F.count("*").alias("_rows")).select("part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(offsets), "part")
            .withColumn("position", F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).drop("_id", "_before"))


def _digits(rank: str, count: str) -> Column:
    """Hexadecimal digits of a rank among ``count``: as many as there are levels over so many nodes."""
    levels = F.when(F.col(count) > 1, F.length(F.hex(F.col(count) - 1))).otherwise(0)
    return F.lower(F.lpad(F.hex(rank), levels, "0"))


def _hashed_together(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Hash the nodes of each ``tree`` together until one is left; return these and the records made.

    ``nodes`` has ``tree``, ``rank``, ``count`` (nodes of the tree) and ``digest``.
    """
    most = nodes.agg(F.max("count")).first()[0] or 0
    tops, records = [nodes.where("count = 1")], []
    while most > 1:
        runs = nodes.where("count > 1").groupBy("tree", F.shiftright("rank", 4).alias("rank"), F.ceil(F.col("count") / 16).alias("count"))
        nodes = checkpointed(runs.agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children"))
                             .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        records.append(nodes.select("digest", "children"))
        tops.append(nodes.where("count = 1").select("tree", "rank", "count", "digest"))
        most = -(-most // 16)
    return reduce(DataFrame.union, (top.select("tree", "digest") for top in tops)), records


def build_manifest(docs: DataFrame, digest: Column | None = None, carry: tuple[str, ...] = ()) -> Manifest:
    """Hash every row of ``docs`` into one tree, by ``source`` (null first) and ``doc_id``.

    ``digest`` is the leaf of a row, by default that of ``LEAF_COLUMNS``.  Rows
    that share an id, or have none (they come first), are ordered by their leaf.
    ``leaves`` keeps ``doc_id``, ``source`` and the columns named in ``carry``;
    other columns have no effect.  No task holds a whole source: ranks come
    from one sort of the corpus, of digests instead of texts.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "source", *carry, (document_digest() if digest is None else digest).alias("leaf"))
    rows = checkpointed(_positions(rows, "source", "doc_id", "leaf"))
    sources = rows.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("count"))
    sources = _positions(sources, "source").select(F.col("source").alias("_source"), "first", "count", F.col("position").alias("tree"))
    n_sources = sources.count()
    # Sources are looked up once per stretch of the sort, so that a large source is not gathered.
    stretches = (rows.select("part", "source").distinct().join(sources, F.col("source").eqNullSafe(F.col("_source")))
                 .select(F.col("part").alias("_part"), "_source", "first", "count", "tree"))
    leaves = (rows.join(stretches, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("rank", F.col("position") - F.col("first")).drop("part", "_part", "_source", "position", "first"))
    leaves = checkpointed(leaves)

    subroots, records = _hashed_together(leaves.select("tree", "rank", "count", F.col("leaf").alias("digest")))
    subroots = checkpointed(subroots)
    tops, upper = _hashed_together(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.lit(n_sources).alias("count"), "digest"))
    root = tops.first()
    top_levels = len(f"{n_sources - 1:x}") if n_sources > 1 else 0
    leaves = leaves.withColumn("_sources", F.lit(n_sources)).select(
        "doc_id", "source", *carry, "leaf", F.concat(_digits("tree", "_sources"), _digits("rank", "count")).alias("path"))
    none = spark.createDataFrame([], "digest string, children array<string>")
    records = reduce(DataFrame.union, records + upper, none).dropDuplicates(["digest"])
    return Manifest(root["digest"] if root else None, top_levels, leaves, records)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, rows of the manifest's leaves, with ``subroot``, ``root`` and ``proof``.

    The proof has a segment per level, from the leaf up: the digests to the
    ``left`` and to the ``right`` of the node in its run, each joined to one
    string.  Requests that share a way down share its steps, so no record is
    looked up twice and none is asked for by more than 16 rows.
    """
    root, at_subroot = F.lit(manifest.root), manifest.source_levels
    segment = "struct<left:string,right:string>"
    none = F.array().cast(f"array<{segment}>")
    digit = lambda place: F.conv(F.substring("path", place, 1), 16, 10).cast("int")
    answers = [requests.where("path = ''").select("*", F.col("leaf").alias("subroot"), root.alias("root"), none.alias("proof"))]
    reached = requests.sparkSession.range(1).select(F.lit("").alias("way"), root.alias("digest"), F.lit(None).cast("string").alias("subroot"), none.alias("segments"))
    longest = requests.agg(F.max(F.length("path"))).first()[0] or 0
    for depth in range(longest):
        if depth == at_subroot:
            reached = reached.withColumn("subroot", F.col("digest"))
        opened = reached.join(manifest.records, "digest").drop("digest")
        beside = F.struct(F.array_join(F.slice("children", 1, F.col("chosen")), "").alias("left"),
                          F.array_join(F.slice("children", F.col("chosen") + 2, 16), "").alias("right"))
        way = F.substring("path", 1, depth).alias("way")

        ended = requests.where(F.length("path") == depth + 1).withColumn("way", way).withColumn("chosen", digit(depth + 1)).join(opened, "way")
        subroot = F.col("leaf") if depth + 1 == at_subroot else F.col("subroot")
        answers.append(ended.select(*requests.columns, subroot.alias("subroot"), root.alias("root"),
                                    F.reverse(F.concat("segments", F.array(beside))).alias("proof")))

        further = requests.where(F.length("path") > depth + 1).select(way, digit(depth + 1).alias("chosen")).distinct()
        reached = checkpointed(further.join(opened, "way").select(
            F.concat("way", F.lower(F.hex("chosen"))).alias("way"), F.get("children", F.col("chosen")).alias("digest"), "subroot",
            F.concat("segments", F.array(beside)).alias("segments")))
    return reduce(DataFrame.union, answers)


def folded(leaf: Column, proof: str = "proof") -> Column:
    """The root that a leaf and its proof lead to: that of the manifest if neither was changed."""
    return F.aggregate(proof, leaf, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all digests of a proof in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
