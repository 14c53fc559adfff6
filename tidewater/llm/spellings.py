"""Spelling variants: words of a corpus that are one edit away from a far more frequent word.

Words near each other are found by composing finite-state machines: an
acceptor of the vocabulary, a transducer that makes exactly one edit, and the
acceptor again.  The composed machine reads both words alike until the edit.
So it is cut at the states that half a word leads to: two words with their edit
in the second half start from the same such state, and two with their edit in
the first half do when read backwards.  Each state's part of the vocabulary is
small, however large the whole is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[A-Za-zÀ-ÿ]"


class NearWords:
    """Composition of the minimised acceptor of ``words`` (sorted, each once) with one edit and itself.

    A state is its final mark and its arcs; equal states are one, so what is
    found for a state serves all words that pass it.
    """

    def __init__(self, words: list[str]):
        known: dict[tuple, int] = {}
        path: list[list] = [[False]]  # states on the way to the last word, which may still get arcs
        before = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = known.setdefault(tuple(path.pop()), len(known))
                path[-1].append((before[len(path) - 1], state))

        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
            close(same)
            path += [[False] for _ in word[same:]]
            path[-1][0] = True
            before = word
        close(0)
        self.start = known.setdefault(tuple(path[0]), len(known))
        self.states = list(known)
        self.both: dict[tuple[int, int], list[str]] = {}

    def shared(self, left: int, right: int) -> list[str]:
        """Endings that both states accept: the machine after its edit."""
        found = self.both.get((left, right))
        waiting = [] if found is not None else [(left, right)]
        while waiting:  # not by recursion, since words may be long
            (final, *arcs), (other, *others) = self.states[waiting[-1][0]], self.states[waiting[-1][1]]
            targets = dict(others)
            alike = [(letter, (state, targets[letter])) for letter, state in arcs if letter in targets]
            unknown = [pair for _, pair in alike if pair not in self.both]
            if unknown:
                waiting += unknown
            else:
                found = self.both[waiting.pop()] = [""] * (final and other) + [letter + rest for letter, pair in alike for rest in self.both[pair]]
        return found

    def pairs(self) -> list[tuple[str, str]]:
        """Accepted pairs, the shorter or smaller word first."""
        done: list[list[tuple[str, str]]] = []
        for state, (_, *arcs) in enumerate(self.states):  # a state comes after those that its arcs lead to
            found = []
            for letter, target in arcs:
                found += [(letter + a, letter + b) for a, b in done[target]]
                # In a run of one letter, only the last place to insert another counts.
                found += [(rest, letter + rest) for rest in self.shared(state, target) if not rest.startswith(letter)]
            for (a, left), (b, right) in combinations(arcs, 2):
                found += [(a + rest, b + rest) for rest in self.shared(left, right)]
            done.append(found)
        return done[self.start]


def near_pairs(words: list[str]) -> list[tuple[str, str]]:
    """All pairs of ``words`` (sorted, each once) one edit apart; what all begin or end with is set aside first."""
    first, last = words[0], words[-1]
    head = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
    least = min(map(len, words)) - head
    tail = next((i for i in range(least) if len({w[-1 - i] for w in words}) > 1), least)
    cut = [w[head:len(w) - tail] for w in words]
    begin, end = first[:head], first[len(first) - tail:]
    return [(begin + a + end, begin + b + end) for a, b in NearWords(sorted(cut)).pairs()]


def vocabulary(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: runs of letters of ``text``, A-Z in lower case, of ``min_length`` code points or more that occur ``min_count`` times."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))).alias("word"))
    return runs.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, each once, and ``n``) that differ by one inserted, deleted or replaced code point.

    Returns ``a``, ``n_a``, ``b`` and ``n_b``, each pair once.  Words need two code points.
    """
    ship_package(words.sparkSession)
    size, half = F.col("size"), F.floor(F.col("size") / 2).cast("int")
    # A word of n letters meets others of n letters and, as the longer or the shorter one, those of n - 1 and n + 1.
    sized = words.withColumn("size", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)))
    ahead = F.struct(F.concat_ws(" ", size, F.substring("word", F.lit(1), half)).alias("shared"), F.substring("word", half + 1, size).alias("rest"))
    behind = F.struct(F.concat_ws(" ", size, F.lit(""), F.right("word", size - half)).alias("shared"),
                      F.reverse(F.substring("word", F.lit(1), F.char_length("word") - size + half)).alias("rest"))
    split = sized.select("n", F.explode(F.array(ahead, behind)).alias("cut")).select("cut.shared", "cut.rest", "n")
    sorted_parts = split.repartition("shared").sortWithinPartitions("shared", "rest")
    return sorted_parts.mapInArrow(_composed, "a string, n_a long, b string, n_b long")


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each group of rows with the same ``shared`` half; a group may span batches."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]).combine_chunks() if waiting else rows
        starts = _group_starts(rows["shared"])
        yield _pairs_of(rows, starts)
        waiting = rows.slice(starts[-1]) if len(starts) else None
    if waiting:
        yield _pairs_of(waiting, np.array([0, len(waiting)]))


def _group_starts(shared: pa.ChunkedArray) -> np.ndarray:
    if not len(shared):
        return np.empty(0, dtype=np.int64)
    changes = pc.not_equal(shared.slice(1), shared.slice(0, len(shared) - 1)).to_numpy()
    return np.concatenate([[0], np.flatnonzero(changes) + 1])


def _pairs_of(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
    """Pairs within the groups between two of ``starts``."""
    out: tuple[list, ...] = [], [], [], []
    several = np.flatnonzero(np.diff(starts) > 1)
    for start, stop in zip(starts[several].tolist(), starts[several + 1].tolist()):
        group = rows.slice(start, stop - start)
        size, *shared = group["shared"][0].as_py().split(" ")
        rests = group["rest"].to_pylist()
        counts = dict(zip(rests, group["n"].to_pylist()))
        part, longest = shared[-1], int(size) - len(shared[-1])
        if len(rests[0]) == len(rests[-1]) < longest and max(map(len, rests)) < longest:
            continue
        for a, b in near_pairs(rests):
            if len(b) < longest:
                continue  # found among the words of one letter less
            if len(shared) == 1:
                words = part + a, part + b
            elif len(a) < len(b) and b[::-1] == a[::-1] + part[0]:
                continue  # the same half goes before both, too
            else:
                words = a[::-1] + part, b[::-1] + part
            for column, value in zip(out, (words[0], counts[a], words[1], counts[b])):
                column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()),
                                       pa.array(out[2], pa.string()), pa.array(out[3], pa.int64())], ["a", "n_a", "b", "n_b"])


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Group a vocabulary (``word``, ``n``) by spelling.

    ``n_near`` counts the words one edit away.  The most frequent of them (the
    first in code-point order, if several are) is the word's ``form``, with
    ``form_n``, if it occurs ``ratio`` times as often.  ``root`` is where
    following the forms ends: the word itself, if it has none.
    """
    words = checkpointed(words.select("word", "n"))
    pairs = near_words(words)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("m")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("m")))
    near = (pairs.select(F.explode(both).alias("p")).select("p.*").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "other")).alias("best")))
    is_form = -F.col("best.m") >= ratio * F.col("n")
    found = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.m")).alias("form_n")))

    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by ``ratio`` with each step, so ways are short; every round doubles the steps taken.
    steps = math.log(max(found.agg(F.max("n")).first()[0] or 1, 2), max(ratio, 2))
    for _ in range(max(1, math.ceil(math.log2(steps + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
