"""Toxicity by a weighted finite-state grammar over clauses.

A clause is scored by what it does with an insult or a threat, not by the word
alone: small transducers rewrite its words to symbols and pass them on, one
after the other, until a single pattern is left for the clause.

* The lexicon transducer turns words into symbols: insult, threat, target
  (somebody who is addressed or spoken of), negation, reporting verb, other.
* The negation transducer marks an insult or threat that closely follows a negation.
* The reported-speech transducer marks one that follows a reporting verb.
* The target transducer tells whether the clause names somebody.

``fit_toxicity`` learns from labelled texts which words insult (besides the
short seed lists below) and how much each clause pattern weighs;
``score_toxicity`` joins the patterns of a text: ``1 - product(1 - weight)``, each
counted once, however often it is repeated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import slices
from tidewater.session import ship_package

# Seed words of each symbol, in English, German, French and Spanish.
INSULTS = "idiot moron loser scum trash stupid pathetic worthless disgusting clown dumm idiotin abschaum connard imbécile tonto estúpido".split()
THREATS = "kill murder hurt destroy stab strangle shoot töten ermorden umbringen tuer assassiner frapper matar asesinar golpear".split()
TARGETS = "you your he she they him her them du dich ihr sie tu te toi vous il elle tú usted él ella ellos".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais nunca ni".split()
REPORTS = "said says say called wrote claimed sagte sagt schrieb dit écrit dijo dice escribió".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "itanro"

STEMS = range(4, 9)  # lengths of the beginnings of words that are learned, so that inflected forms share one
NEGATION_REACH = 3  # words after a negation that it applies to

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass
class ToxicityModel:
    """Learned stems and the probability that a text with a given clause pattern is toxic.

    ``unseen`` names the patterns that no labelled text had: their weights are assumed.
    """
    stems: list[str]
    weights: dict[str, float] = field(default_factory=dict)
    unseen: list[str] = field(default_factory=list)


# Before any label is seen, a pattern counts as this many toxic and clean texts.
_PRIOR = {"insult": (3, 1), "threat": (2, 2), "negated": (1, 3), "reported": (1, 3)}


def negated(symbols: Iterable[str]) -> Iterator[str]:
    """Mark (in upper case) an insult or threat within reach of a negation."""
    left = 0
    for s in symbols:
        left = NEGATION_REACH if s == NEGATION else max(0, left - 1)
        yield "N" if left and s in (INSULT, THREAT) else s


def reported(symbols: Iterable[str]) -> Iterator[str]:
    """Mark an insult or threat that somebody else is said to have uttered."""
    open_report = False
    for s in symbols:
        open_report |= s == REPORT
        yield "R" if open_report and s in (INSULT, THREAT) else s


def accepted(symbols: Iterable[str]) -> str:
    """The clause's pattern: its most direct attack, and whether it has a target."""
    seen = set(symbols)
    kind = next((name for s, name in ((THREAT, "threat"), (INSULT, "insult"), ("R", "reported"), ("N", "negated"))
                 if s in seen and (s != THREAT or TARGET in seen)), "")
    return kind + " at target" * (TARGET in seen) if kind else ""


def composed(*transducers: Callable) -> Callable[[Iterable[str]], str]:
    def run(symbols):
        for step in transducers:
            symbols = step(symbols)
        return symbols
    return run


clause_pattern = composed(negated, reported, accepted)


def stems_of(word: str) -> set[str]:
    return {word[:n] for n in STEMS if n <= len(word)}


class ClauseGrammar:
    """Finds the clauses of a text that hold an insult or a threat and names their patterns."""

    def __init__(self, stems: Iterable[str]):
        self.stems = frozenset(stems)
        self.symbols = {w: s for s, words in ((OTHER, ()), (REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS),
                                              (THREAT, THREATS), (INSULT, INSULTS)) for w in words}
        self.attacks = ahocorasick.Automaton()
        for word in (*INSULTS, *THREATS, *self.stems):
            self.attacks.add_word(word, len(word))
        self.attacks.make_automaton()

    def symbol(self, word: str) -> str:
        return self.symbols.get(word) or (OTHER if self.stems.isdisjoint(stems_of(word)) else INSULT)

    def patterns(self, text: str) -> Counter[str]:
        """How many clauses of each pattern the text holds."""
        text = text.lower()
        found: Counter[str] = Counter()
        done = 0
        for last, length in self.attacks.iter(text):
            start = last - length + 1
            if start < done or start and text[start - 1].isalnum():
                continue
            begin = max(done, *(text.rfind(c, done, start) + 1 for c in ".!?;:\n"))
            end = _CLAUSE_END.search(text, last + 1)
            done = end.start() if end else len(text)
            if pattern := clause_pattern(map(self.symbol, _WORD.findall(text, begin, done))):
                found[pattern] += 1
        return found


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts per stem, and the words that follow each stem in toxic texts."""
    toxic: Counter[str] = Counter()
    clean: Counter[str] = Counter()
    uses: set[tuple[str, str]] = set()
    known = {*INSULTS, *THREATS}
    for batch in slices(batches):
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = _WORD.findall((text or "").lower())
            # What a known word begins with proves nothing about others: "path" does not insult because "pathetic" does.
            (toxic if label else clean).update({stem for w in {*words} - known for stem in stems_of(w)})
            if label:
                uses.update((stem, after) for w, after in {*zip(words, [*words[1:], ""])} if w not in known for stem in stems_of(w))
    stems = [*(toxic | clean)]
    yield pa.RecordBatch.from_pydict({
        "stem": pa.array(stems + [stem for stem, _ in uses], pa.string()),
        "after": pa.array([None] * len(stems) + [after for _, after in uses], pa.string()),
        "toxic": pa.array([toxic[s] for s in stems] + [0] * len(uses), pa.int64()),
        "clean": pa.array([clean[s] for s in stems] + [0] * len(uses), pa.int64()),
    })


def fit_toxicity(labelled: DataFrame, min_share: float = 0.97, min_reach: float = 0.004, max_stems: int = 5_000) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of a bounded set of labelled rows.

    A stem insults if several toxic texts hold it, they are at least
    ``min_share`` of all that do, and it stands before many different words
    there: the share ``min_reach`` of the number of toxic texts, 5 at least.
    (A rare word of a text with many copies always stands before the same
    ones.)  The ``max_stems`` most frequent are used.  Rows whose label is null
    are skipped.  Without any row the seed lists and prior weights remain.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("toxic is not null").select("text", "toxic")
    floor = max(5.0, min_reach * rows.where("toxic != 0").count())
    stems = (rows.mapInArrow(_count_stems, "stem string, after string, toxic long, clean long")
             .groupBy("stem").agg(F.count_distinct("after").alias("uses"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("uses") >= floor) & (F.col("toxic") >= 3) & (F.col("toxic") * (1 - min_share) >= F.col("clean") * min_share))
             .orderBy(F.desc("toxic"), "stem").limit(max_stems))
    model = ToxicityModel([r["stem"] for r in stems.collect()])

    def count_patterns(batches):
        grammar = ClauseGrammar(model.stems)
        found = Counter()
        for batch in slices(batches):
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found.update((p, bool(label)) for p in grammar.patterns(text or ""))
        yield pa.RecordBatch.from_pydict({
            "pattern": pa.array([p for p, _ in found], pa.string()), "toxic": pa.array([t for _, t in found], pa.bool_()),
            "n": pa.array(list(found.values()), pa.int64())})

    counted = (rows.mapInArrow(count_patterns, "pattern string, toxic boolean, n long")
               .groupBy("pattern", "toxic").agg(F.sum("n").alias("n")).collect())
    seen = {(r["pattern"], r["toxic"]): r["n"] for r in counted}
    for kind, (bad, good) in _PRIOR.items():
        for pattern in (kind, kind + " at target"):
            bad_n, good_n = bad + seen.get((pattern, True), 0), good + seen.get((pattern, False), 0)
            model.weights[pattern] = bad_n / (bad_n + good_n)
            if bad_n + good_n == bad + good:
                model.unseen.append(pattern)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``patterns``, the number of clauses of each pattern.

    Every row keeps its place, repeated ones too.  A null or empty text, like
    one without an insult or threat, scores 0.  Existing columns of these two
    names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("score double, patterns map<string,long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grammar = ClauseGrammar(model.stems)
        for batch in batches:
            found = [grammar.patterns(t or "") for t in batch]
            rest = [1.0] * len(found)
            for i, patterns in enumerate(found):
                for pattern in patterns:
                    rest[i] *= 1 - model.weights[pattern]
            yield pd.DataFrame({"score": [1 - r for r in rest], "patterns": [dict(p) for p in found]})

    result = scored(F.col("text"))
    return (docs.withColumn("_toxicity", result)
            .withColumns({"score": F.col("_toxicity.score"), "patterns": F.col("_toxicity.patterns")})
            .drop("_toxicity"))
