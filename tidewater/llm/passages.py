"""Removal of passages that occur earlier in the corpus, located with Aho-Corasick automata.

Documents are dealt to batches of bounded size, and each batch gets an
automaton of its own: that of the recurring phrases its documents hold.  So no
automaton grows with the corpus, every text is streamed through one of them,
and a passage that millions of documents share costs one row per batch.

1. ``_phrases``: from every window of a text the phrase with the smallest hash
   is chosen, so equal passages give equal phrases.  Those that occur twice in
   the corpus go to the batches that hold them.
2. ``_locate``: a batch's automaton finds every occurrence of its phrases.  Only
   windows around them can recur; their hashes are compared across batches.
3. ``_strip``: each batch removes the words of its windows that start earlier.

All three steps read the same shuffled documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import covered, texts, window_hashes, word_hashes
from tidewater.session import ship_package

PHRASE = 5  # words of a phrase

# To the automaton a word is one character, taken from its hash: one of these,
# which are no surrogates.  Windows are compared by hashes of 64 bits afterwards.
_FIRST_CHARACTER, _CHARACTERS = 0x0800, 0xD000


def _as_characters(hashes: np.ndarray) -> str:
    return (hashes % np.uint64(_CHARACTERS) + np.uint64(_FIRST_CHARACTER)).astype("<u2").tobytes().decode("utf-16-le")


def _sliding(best: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every run of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values, width = best(values[:len(values) - step], values[step:]), width + step
    return values


def chosen_phrases(hashes: np.ndarray, window: int) -> np.ndarray:
    """Starts of the phrases that have the smallest hash of some window's phrases."""
    phrases = window_hashes(hashes, PHRASE)
    reach = window - PHRASE + 1
    if len(phrases) < reach:
        return np.empty(0, dtype=np.int64)
    least = np.pad(_sliding(np.minimum, phrases, reach), reach - 1)
    return np.flatnonzero(phrases == _sliding(np.maximum, least, reach))


def _phrases(window: int):
    """The chosen phrases of one batch's documents, each once, with its number of occurrences."""
    def run(docs: pa.Table) -> pa.Table:
        found: dict[str, int] = {}
        for text in texts(docs["text"]):
            hashes = word_hashes(text.split())
            line = _as_characters(hashes)
            for at in chosen_phrases(hashes, window).tolist():
                phrase = line[at:at + PHRASE]
                found[phrase] = found.get(phrase, 0) + 1
        return pa.table({"batch": pa.array([docs["batch"][0].as_py()] * len(found), pa.int64()),
                         "phrase": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
    return run


def _locate(window: int):
    """Windows of one batch that hold a recurring phrase: hash, first document and number of occurrences."""
    def run(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        found, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        docs = docs.sort_by("place")
        if docs.num_rows and phrases.num_rows:
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for phrase in phrases["phrase"].to_pylist():
                automaton.add_word(phrase)
            automaton.make_automaton()
            for text, place in zip(texts(docs["text"]), docs["place"].to_pylist()):
                hashes = word_hashes(text.split())
                if len(hashes) < window:
                    continue
                ends = np.fromiter((end for end, _ in automaton.iter(_as_characters(hashes))), dtype=np.int64)
                # A window holds a phrase if the phrase ends at its PHRASE-th word or later.
                ending = np.zeros(len(hashes) + 1, dtype=np.int64)
                ending[ends + 1] = 1
                upto = np.cumsum(ending)
                near = upto[window:] > upto[PHRASE - 1:len(upto) - window + PHRASE - 1]
                found.append(window_hashes(hashes, window)[near])
                places.append(np.full(len(found[-1]), place, dtype=np.int64))
        hashes, at, n = np.unique(np.concatenate(found), return_index=True, return_counts=True)
        batch = docs["batch"][0].as_py() if docs.num_rows else 0
        return pa.table({"batch": pa.array(np.full(len(hashes), batch, dtype=np.int64)),
                         "window": pa.array(hashes.view(np.int64)), "place": pa.array(np.concatenate(places)[at]), "n": pa.array(n.astype(np.int64))})
    return run


def _strip(window: int, joined: bool):
    """One batch's documents without the words of windows that start earlier."""
    def run(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        order = np.argsort(repeats["window"].to_numpy().view(np.uint64))
        known = repeats["window"].to_numpy().view(np.uint64)[order]
        started = repeats["elsewhere"].to_numpy()[order].copy()  # whether the window has occurred by now
        docs = docs.sort_by([("place", "ascending"), ("text", "ascending")])
        kept, n_words, n_removed = [], [], []
        for raw in texts(docs["text"]):
            words = raw.split()
            removed = np.zeros(len(words), dtype=bool)
            if len(known) and len(words) >= window:
                hashes = window_hashes(word_hashes(words), window)
                at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
                recurs = np.flatnonzero(known[at] == hashes)
                which, first = np.unique(at[recurs], return_index=True)
                repeated = np.zeros(len(hashes), dtype=bool)
                repeated[recurs] = True
                repeated[recurs[first[~started[which]]]] = False
                started[which] = True
                removed = covered(repeated, window)
            n_words.append(len(words))
            n_removed.append(int(removed.sum()))
            if n_removed[-1] or joined:
                kept.append(b" ".join([w for w, gone in zip(words, removed.tolist()) if not gone] if n_removed[-1] else words))
            else:
                kept.append(raw)
        out = docs.drop_columns(["batch", "place"])
        text = pc.if_else(pc.is_null(out["text"]), None, pa.chunked_array([pa.array(kept, pa.binary()).cast(pa.string())]))
        out = out.set_column(out.schema.get_field_index("text"), "text", text)
        return out.append_column("n_words", pa.array(n_words, pa.int64())).append_column("n_removed", pa.array(n_removed, pa.int64()))
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20, joined: bool = False, batch_bytes: int = 2 << 20) -> DataFrame:
    """``docs`` without the passages of ``window`` words or more that start earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one; a null id comes first, and rows of one id follow each other by text.
    Windows are judged on the texts as they come in.  ``text`` holds the words
    that are left, joined by one space; a text that loses none stays as it is,
    unless ``joined`` asks for single spaces there too.  A null text stays
    null.  New columns are ``n_words``, before the removal, and ``n_removed``;
    they replace columns of these names.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed", "batch", "place")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.withColumns({
        "batch": F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(size / batch_bytes) + 1)),
        "place": F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)),
    })
    by_batch = dealt.groupBy("batch")
    phrases = by_batch.applyInArrow(_phrases(window), "batch long, phrase string, n long")
    recurring = (phrases.withColumn("total", F.sum("n").over(Window.partitionBy("phrase")))
                 .where("total > 1").select("batch", "phrase"))
    located = by_batch.cogroup(recurring.groupBy("batch")).applyInArrow(_locate(window), "batch long, window long, place long, n long")
    alike = Window.partitionBy("window")
    repeats = (located.withColumns({"first": F.min("place").over(alike), "total": F.sum("n").over(alike)})
               .where("total > 1 and (place > first or n > 1)")
               .select("batch", "window", (F.col("place") > F.col("first")).alias("elsewhere")))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return by_batch.cogroup(repeats.groupBy("batch")).applyInArrow(
        _strip(window, joined), f"{schema}, n_words long, n_removed long")
