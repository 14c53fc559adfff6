"""Language identification with bit-sliced Bloom filters of character trigrams.

Each language has a Bloom filter of its common trigrams.  The filters are stored
together, one bit per language in each place, so that one look-up returns all
languages that hold a trigram.  A text's language is the one that holds most of
its trigrams, less those expected by false positives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import slices
from tidewater.session import ship_package

UNKNOWN = "und"
HASHES = 4           # places of a trigram in the filters
BITS_PER_GRAM = 16
_STEP = 1 << 20      # characters of a text that are looked up at a time


class Trigrams:
    """Cuts texts into trigrams of lower-case letters, with any run of other characters as one boundary."""

    def __init__(self):
        self.letter = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=bool)

    def of(self, text: str) -> Iterator[np.ndarray]:
        """The trigrams whose middle is a letter, as numbers, a part of the text at a time."""
        for at in range(0, len(text), _STEP):
            part = text[max(0, at - 1):at + _STEP + 1].lower()
            points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
            points[~self.letter[points]] = 0
            if at == 0:
                points = np.r_[np.uint64(0), points]
            if at + _STEP + 1 > len(text):
                points = np.r_[points, np.uint64(0)]
            grams = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
            yield grams[points[1:-1] > 0]


@dataclass
class LanguageFilters:
    """``slices``: per 64 languages, the mask of those whose filter has each place set."""
    languages: list[str]
    slices: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        names = sorted(grams)
        most = max((len(g) for g in grams.values()), default=1)
        size = 1 << int(np.ceil(np.log2(max(64, most * BITS_PER_GRAM))))
        filters = cls(names, np.zeros((len(names) // 64 + 1, size), dtype=np.uint64))
        for i, name in enumerate(names):
            for places in filters.places(grams[name]):
                filters.slices[i // 64, places] |= np.uint64(1 << i % 64)
        return filters

    def places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        mixed = grams * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        step = mixed >> np.uint64(32) | np.uint64(1)
        for k in range(HASHES):
            yield (mixed + np.uint64(k) * step) & np.uint64(self.slices.shape[1] - 1)

    def false_positives(self) -> np.ndarray:
        """Per language, the chance that its filter holds a trigram it was not given."""
        full = [(self.slices[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(full) ** HASHES

    def held(self, grams: np.ndarray) -> np.ndarray:
        """Per language, how many of the trigrams its filter holds."""
        places = list(self.places(grams))
        counts = np.zeros(len(self.languages), dtype=np.int64)
        for row, masks in enumerate(self.slices):
            both = np.bitwise_and.reduce([masks[p] for p in places])
            for i in range(64 * row, min(64 * row + 64, len(counts))):
                counts[i] = np.count_nonzero(both & np.uint64(1 << i % 64))
        return counts


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trigrams, found = Trigrams(), {}
    for batch in slices(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for grams in trigrams.of(text):
                known = found.setdefault(lang, {})
                for gram, n in zip(*(a.tolist() for a in np.unique(grams, return_counts=True))):
                    known[gram] = known.get(gram, 0) + n
    for lang, known in found.items():
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(known), pa.string()),
                                          "gram": pa.array(known.keys(), pa.int64()), "n": pa.array(known.values(), pa.int64())})


def fit_languages(docs: DataFrame, texts_per_language: int = 2_000, coverage: float = 0.9, max_grams: int = 50_000) -> LanguageFilters:
    """Learn the filters from ``text`` and ``lang``; rows where either is null are skipped.

    About ``texts_per_language`` texts of each language are read, chosen by the
    hash of the text.  A filter gets the most common trigrams that make up the
    share ``coverage`` of its language's, ``max_grams`` at most; what is left out
    is mostly quotes in other languages and noise.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.of({})
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(1e6 * texts_per_language / n) + 1)))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")])
    counts = chosen.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    common = (counts.withColumns({"rank": F.row_number().over(ranked), "upto": F.sum("n").over(ranked),
                                  "total": F.sum("n").over(Window.partitionBy("lang"))})
              .where((F.col("rank") <= max_grams) & (F.col("upto") - F.col("n") < coverage * F.col("total"))))
    found = common.select("lang", "gram").toPandas()
    return LanguageFilters.of({lang: rows["gram"].to_numpy().astype(np.uint64) for lang, rows in found.groupby("lang")})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's trigrams that the language holds.

    A null text, or one without a letter, is ``und`` with score 0.  Of languages
    that hold equally many trigrams the first by name is taken.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        filters, trigrams = shared.value, Trigrams()
        false = filters.false_positives()
        for batch in batches:
            yield pd.DataFrame([_identify(text, filters, false, trigrams) for text in batch], columns=["lang_pred", "score"])

    return (docs.withColumn("_language", identified("text"))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language"))


def _identify(text: str | None, filters: LanguageFilters, false: np.ndarray, trigrams: Trigrams) -> tuple[str, float]:
    held, total = np.zeros(len(filters.languages)), 0
    for grams in trigrams.of(text or ""):
        held += filters.held(grams)
        total += len(grams)
    if not total or not len(held):
        return UNKNOWN, 0.0
    own = (held - false * total) / (1 - false)
    best = int(np.argmax(own))
    return filters.languages[best], float(np.clip(own[best] / total, 0, 1))
