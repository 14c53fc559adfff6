"""Near-duplicate texts by SimHash, found with a generalised pigeonhole search.

The 64 bits of a fingerprint are dealt to parts.  If two fingerprints differ in
at most ``r`` bits and the parts have thresholds that add up to ``r - parts + 1``,
then in some part they differ in no more bits than its threshold (a part with
threshold -1 is never probed).  ``plan_parts`` groups correlated bits, so that
some parts tell much and others little, and finds the thresholds that lead to
the fewest candidates on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.components import connected_components
from tidewater.llm.sampling import fixed_sample
from tidewater.session import checkpointed, ship_package

BITS = 64
ONE = np.uint64(1)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles, ASCII letters in lower case; 0 without a word.

    A bit is 1 if it is 1 in the XXH64 of over half the shingles, repeats
    counted.  A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), seed)
    ones = np.zeros(BITS, dtype=np.int64)
    step = 1 << 18
    for at in range(0, len(words) - shingle + 1, step):
        part = words[at:at + step + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        hashes = np.fromiter((xxh64_intdigest(g, seed) for g in grams), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(words) - shingle + 1, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], dtype=np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of_texts("text"))


@dataclass(frozen=True)
class Part:
    """Bits of a fingerprint that are looked up together, allowing ``threshold`` of them to differ."""
    bits: tuple[int, ...]
    threshold: int

    def keys(self, prints: np.ndarray) -> list[np.ndarray]:
        """The values under which fingerprints meet: their own, and those with up to ``threshold`` bits turned."""
        own = np.zeros(len(prints), dtype=np.uint64)
        for place, bit in enumerate(self.bits):
            own |= (prints >> np.uint64(bit) & ONE) << np.uint64(place)
        turned = [sum(1 << p for p in places) for n in range(self.threshold + 1)
                  for places in combinations(range(len(self.bits)), n)]
        return [own ^ np.uint64(mask) for mask in turned]


def plan_parts(sample: np.ndarray, total: int, max_distance: int = 3) -> list[Part]:
    """Choose the number of parts, their bits and thresholds from a sample of ``total`` fingerprints.

    The cost of a part at a threshold is the number of keys it writes plus the
    pairs that meet under them, estimated from the sample; for each number of
    parts a dynamic program over (part, thresholds left to give) finds the
    cheapest thresholds.
    """
    best: tuple[float, list[Part]] | None = None
    for n_parts in range(1, max_distance + 2):
        groups = _correlated_groups(sample, n_parts)
        budget = max_distance - n_parts + 1
        # plans[g]: cheapest (cost, parts) so far whose thresholds, each raised by 1, add up to g
        plans: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in groups:
            options = [(0.0, None)] + [(_cost(Part(bits, t), sample, total), Part(bits, t)) for t in range(min(budget, 2) + 1)]
            plans = {g: min(((plans[g - used][0] + cost, plans[g - used][1] + [part] * (part is not None))
                             for used, (cost, part) in enumerate(options) if g - used in plans), key=lambda p: p[0])
                     for g in range(budget + n_parts + 1) if any(g - used in plans for used in range(len(options)))}
        plan = plans.get(budget + n_parts)
        if plan and (best is None or plan[0] < best[0]):
            best = plan
    return best[1]


def _correlated_groups(sample: np.ndarray, n_parts: int) -> list[tuple[int, ...]]:
    """Deal the bits to parts of even width, each bit joining those it goes along with most."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits ** 2).sum(axis=0))
    alike = np.abs(bits.T @ bits) / np.maximum(np.outer(spread, spread), 1e-9)
    left, groups = set(range(BITS)), []
    for share in np.array_split(np.arange(BITS), n_parts):
        group = [min(left, key=lambda b: (-alike[b, sorted(left)].sum(), b))]
        left.remove(group[0])
        while len(group) < len(share):
            group.append(min(left, key=lambda b: (-alike[b, group].sum(), b)))
            left.remove(group[-1])
        groups.append(tuple(group))
    return groups


def _cost(part: Part, sample: np.ndarray, total: int) -> float:
    keys = part.keys(sample)
    own, sizes = np.unique(keys[0], return_counts=True)
    at = np.searchsorted(own, np.concatenate(keys)).clip(max=len(own) - 1)
    met = (sizes[at] * (own[at] == np.concatenate(keys))).sum() - len(sample)
    chance = len(sample) * len(keys) * len(sample) / 2.0 ** len(part.bits)  # pairs that a small sample can't show
    return len(keys) * total + max(met, chance) * (total / max(1, len(sample))) ** 2


def _meetings(parts: list[Part]):
    """Every fingerprint under each of its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for i, part in enumerate(parts):
                for keys in part.keys(prints):
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array(np.full(len(keys), i, dtype=np.int32)),
                        "key": pa.array(keys.view(np.int64)), "fingerprint": pa.array(prints.view(np.int64))})
    return run


def _link_groups(max_distance: int):
    """Links that join all fingerprints of a key that are close, from rows in the order of their keys.

    A key with ``n`` fingerprints gives fewer than ``n`` links, not all pairs.
    Only the fingerprints of one key are held, 8 bytes each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty((0, 2), dtype=np.int64), np.empty(0, dtype=np.uint64))
        for batch in batches:
            keys = np.stack([batch["part"].to_numpy(), batch["key"].to_numpy()], axis=1).astype(np.int64)
            keys = np.concatenate([held[0], keys])
            prints = np.concatenate([held[1], batch["fingerprint"].to_numpy().view(np.uint64)])
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else np.zeros(1, int)
            last = starts[-1]
            yield _links(starts, prints[:last], max_distance)
            held = keys[last:], prints[last:]
        yield _links(np.array([0, len(held[1])]), held[1], max_distance)
    return run


def _links(starts: np.ndarray, prints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    found = [np.empty((0, 2), dtype=np.uint64)]
    sizes = np.diff(starts)
    first = starts[:-1][sizes == 2]  # most keys with company have two fingerprints
    near = np.bitwise_count(prints[first] ^ prints[first + 1]) <= max_distance
    found.append(np.stack([prints[first], prints[first + 1]], axis=1)[near])
    for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
        found.append(spanning_links(np.unique(prints[start:start + size]), max_distance))
    links = np.concatenate(found).view(np.int64)
    return pa.RecordBatch.from_pydict({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})


def spanning_links(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """A forest over distinct fingerprints that joins exactly those that close pairs connect."""
    links = []
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                new, left = left[near], left[~near]
                links.append(np.stack([np.full(len(new), at, dtype=np.uint64), new], axis=1))
                reached += list(new)
    return np.concatenate(links) if links else np.empty((0, 2), dtype=np.uint64)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3, sample_size: int = 4_000) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to.  Equal
    fingerprints, those of null and empty texts too, are always linked.
    Repeated rows each keep a row.  A null id is returned as it is and never
    becomes a component's id unless the component has no other.

    The search runs on distinct fingerprints, so a group of equal copies of any
    size is one of them.
    """
    prints = checkpointed(with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    total = distinct.count()
    if total < 2:
        return prints.join(distinct, "fingerprint").select("doc_id", "fingerprint", F.col("first_id").alias("component_id"))
    sample = fixed_sample(distinct.select("fingerprint"), "fingerprint", sample_size, total)
    parts = plan_parts(sample.toPandas()["fingerprint"].to_numpy().view(np.uint64), total, max_distance)
    links = (distinct.select("fingerprint")
             .mapInArrow(_meetings(parts), "part int, key long, fingerprint long")
             .repartition("part", "key").sortWithinPartitions("part", "key")
             .mapInArrow(_link_groups(max_distance), "a long, b long"))
    groups = connected_components(links)
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
