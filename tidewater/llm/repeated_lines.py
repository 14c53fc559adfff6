"""Removal of lines that many documents share, such as licences and notices.

Most lines occur once and need not be compared with anything.  Two Bloom
filters find those that may occur again: the first holds every line seen, the
second every line that the first already held.  Only lines in the second filter
are shuffled, as digests, to be counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.words import slices, texts
from tidewater.session import checkpointed, ship_package

BLANK = b" \t\n\v\f\r"
PART_BITS = 1 << 22       # size of one part of a filter
BITS_PER_LINE = 16        # room in a filter for every line
FILTER_BYTES = 128 << 20  # size of the second filter at most; a larger corpus has more lines counted, with the same result
HOT_KEYS = 1000           # a line in more than one in so many of the suspected rows is joined without a shuffle


def line_keys(text: bytes, min_length: int) -> list[tuple[bytes, int]]:
    """Key and number of each line long enough to compare: without blanks around it, A-Z in lower case."""
    keys = []
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip(BLANK).lower()
        if len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length):
            keys.append((key, number))
    return keys


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in its part of a filter, which has so many ``bits``."""
    return (hashes >> np.uint64(16)) % np.uint64(bits), (hashes >> np.uint64(40)) % np.uint64(bits)


def _seen_twice(docs: DataFrame, min_length: int, filter_bytes: int, part_bits: int) -> tuple[int, int, dict[int, bytes]]:
    """The number of fine parts and of parts, and the second filter by parts.

    A hash belongs to one of as many fine parts as the corpus needs.  A task
    holds the first filter of one fine part at a time.  If the second filter
    would outgrow ``filter_bytes``, fine parts share its parts.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [np.fromiter({xxh64_intdigest(key) for key, _ in line_keys(text, min_length)}, dtype=np.uint64) for text in texts(batch["text"])]
            found, counts = np.unique(np.concatenate(own), return_counts=True)
            kept = np.repeat(found, np.minimum(counts, 2))  # a third time tells nothing new
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(kept)], pa.int64()), "hashes": pa.array([kept.tobytes()], pa.binary())})

    lines = checkpointed(docs.select("text").mapInArrow(hashed, "n long, hashes binary"))
    fine = max(1, -(-(lines.agg(F.sum("n")).first()[0] or 0) * BITS_PER_LINE // part_bits))
    parts = min(fine, max(1, filter_bytes * 8 // part_bits))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["hashes"].to_pylist():
                hashes = np.frombuffer(block, dtype=np.uint64)
                group = (hashes % np.uint64(fine)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                groups, starts = np.unique(group[order], return_index=True)
                yield pa.RecordBatch.from_pydict({"part": pa.array(groups % parts), "fine": pa.array(groups),
                                                  "hashes": pa.array([h.tobytes() for h in np.split(hashes[order], starts[1:])], pa.binary())})

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = now = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if part is not None:
                        yield _packed(part, second)
                    part, second = row["part"], np.zeros(part_bits, dtype=bool)
                if row["fine"] != now:
                    now, first = row["fine"], np.zeros(part_bits, dtype=bool)
                hashes, counts = np.unique(np.frombuffer(row["hashes"], dtype=np.uint64), return_counts=True)
                a, b = _places(hashes, part_bits)
                again = first[a] & first[b] | (counts > 1)
                second[a[again]] = second[b[again]] = True
                first[a] = first[b] = True
        if part is not None:
            yield _packed(part, second)

    found = (lines.select("hashes").mapInArrow(dealt, "part long, fine long, hashes binary")
             .repartition("part").sortWithinPartitions("part", "fine").mapInArrow(twice, "part long, bits binary"))
    return fine, parts, {row["part"]: row["bits"] for row in found.collect()}


def _packed(part: int, bits: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _suspected(docs: DataFrame, min_length: int, filter_bytes: int, part_bits: int = PART_BITS) -> DataFrame:
    """``doc_id``, ``content`` (hash of the text), ``key`` (digest of a line that may occur in other documents) and its ``lines``."""
    fine, parts, found = _seen_twice(docs, min_length, filter_bytes, part_bits)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {part: np.frombuffer(packed, dtype=np.uint8) for part, packed in shared.value.items()}
        for batch in slices(batches):
            rows, keys, numbers = [], [], []
            for row, text in enumerate(texts(batch["text"])):
                for key, number in line_keys(text, min_length):
                    rows.append(row)
                    keys.append(key)
                    numbers.append(number)
            hashes = np.fromiter(map(xxh64_intdigest, keys), dtype=np.uint64, count=len(keys))
            part = (hashes % np.uint64(fine)).astype(np.int64) % parts
            maybe = np.zeros(len(keys), dtype=bool)
            a, b = _places(hashes, part_bits)
            for number in np.unique(part).tolist():
                if number in bits:
                    at = np.flatnonzero(part == number)
                    maybe[at] = _set(bits[number], a[at]) & _set(bits[number], b[at])
            places: dict[tuple[int, bytes], list[int]] = {}
            for i in np.flatnonzero(maybe).tolist():
                places.setdefault((rows[i], hashlib.sha256(keys[i]).digest()), []).append(numbers[i])
            from_row = pa.array([row for row, _ in places], pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(from_row), "content": batch["content"].take(from_row),
                "key": pa.array([key for _, key in places], pa.binary()), "lines": pa.array(list(places.values()), pa.list_(pa.int32()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("content"), "text").mapInArrow(
        probe, f"doc_id {id_type}, content long, key binary, lines array<int>")


def _set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint64(3)] >> (np.uint8(7) - (places & np.uint64(7)).astype(np.uint8)) & np.uint8(1)).astype(bool)


def remove_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5, filter_bytes: int = FILTER_BYTES,
                          part_bits: int = PART_BITS) -> DataFrame:
    """``docs`` without the lines found in ``min_docs`` documents or more, but for the document with the largest id.

    Lines are compared without blanks at their ends and with A-Z in lower case,
    if at least ``min_length`` code points are left; the last such document keeps all
    its copies of the line.  Returns the columns of ``docs`` with the new ``text``,
    ``n_lines`` (before) and ``n_dropped``, which replace columns of these names.
    A null text stays null and is one line, as an empty one is.  Rows that share an
    id are one document; rows without an id are too, and it comes before all others.
    """
    ship_package(docs.sparkSession)
    suspected = checkpointed(_suspected(docs, min_length, filter_bytes, part_bits))
    shared = checkpointed(suspected.groupBy("key").agg(F.count_distinct(F.struct("doc_id")).alias("n"), F.max("doc_id").alias("last"))
                          .where(F.col("n") >= min_docs))
    # Fewer than HOT_KEYS keys can have so large a share of the rows.  The others are spread by the shuffle.
    limit = suspected.count() / HOT_KEYS
    hot = F.broadcast(shared.where(F.col("n") > limit))
    repeated = (suspected.join(hot, "key").unionByName(suspected.join(hot, "key", "left_anti").join(shared.where(F.col("n") <= limit), "key"))
                .where(F.col("doc_id").isNull() & F.col("last").isNotNull() | (F.col("doc_id") < F.col("last"))))
    dropped = (repeated.groupBy(F.col("doc_id").alias("_id"), F.col("content").alias("_content"))
               .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("_lines")))

    @F.pandas_udf("string")
    def without(text: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([None if drop is None else _without(t, drop) for t, drop in zip(text, lines)], dtype=object)

    rows = docs.withColumn("_key", F.xxhash64("text")).join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_content")), "left")
    return (rows.withColumn("n_lines", F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)).cast("long") + 1)
            .withColumn("n_dropped", F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("long"))
            .withColumn("text", F.when(F.col("_lines").isNotNull(), without("text", "_lines")).otherwise(F.col("text")))
            .drop("_key", "_id", "_content", "_lines"))


def _without(text: str, lines: np.ndarray) -> str:
    kept = np.array(text.split("\n"), dtype=object)
    return "\n".join(np.delete(kept, lines))
