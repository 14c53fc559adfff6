"""Text quality by tokenizer fertility: how well public vocabularies fit a text.

Text that a vocabulary was made for needs few tokens.  Noise, encoded data and
broken encodings need many, fall back to single bytes, or repeat a few tokens
over and over.  How few tokens a good text needs depends on its language, so
each text is held against what is usual among the texts of its language and
script, besides fixed limits for its script.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import covered, slices, window_hashes, word_hashes
from tidewater.session import checkpointed, ship_package

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
KEPT_WORDS = 300_000  # words whose tokens a task remembers before it starts anew

# First code point of each stretch of scripts, in ascending order.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "other"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0780, "other"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "symbols"), (0x2E80, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
)


@dataclass(frozen=True)
class Band:
    """Fixed limits outside which no text is kept."""
    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float  # bits per token, for texts of ENTROPY_TOKENS or more


ENTROPY_TOKENS = 200
BANDS = {"latin": Band(1.4, 12.0, 0.15, 3.0), "symbols": Band(1.4, 12.0, 0.15, 3.0)}
OTHER_BAND = Band(0.0, 12.0, 0.9, 3.0)  # the vocabularies hold few words of other scripts; only the usual values tell

# A text is unusual if it lies so many times as far below the median as the lower quartile does, and this share of the median at least.
QUARTILES_BELOW = 3.5
LEAST_BELOW = 0.04


class Fertility:
    """Counts tokens word by word under a vocabulary with byte fallback and one of byte pairs."""

    def __init__(self, piece_model: bytes, byte_ranks: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.is_byte = np.array([self.pieces.is_byte(i) or self.pieces.is_unknown(i) for i in range(self.pieces.vocab_size())])
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks.splitlines())}
        self.bytes = tiktoken.Encoding("byte_pairs", pat_str=r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}  # row of each word in ``found``
        self.found = np.empty((0, 3), dtype=np.int64)  # first token in ``ids``, number of tokens, number of byte-pair tokens
        self.ids, self.n_ids = np.empty(0, dtype=np.int32), 0

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        pieces = self.pieces.encode(texts, num_threads=1)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(words))
        by_bytes = [len(self.bytes.encode_ordinary(t)) for t in texts]
        n_known, n_new = len(self.known), int(lengths.sum())
        self.found = _with_rows(self.found, n_known, np.column_stack([self.n_ids + np.cumsum(lengths) - lengths, lengths, by_bytes]))
        self.ids = _with_rows(self.ids, self.n_ids, np.fromiter(chain.from_iterable(pieces), dtype=np.int32, count=n_new))
        self.n_ids += n_new
        self.known.update(zip(words, range(n_known, n_known + len(words))))

    def measure(self, words: list[bytes], chars: int) -> tuple[int, float, float, float]:
        """Tokens, characters per token under the vocabulary that fits better, byte share and entropy."""
        if not words:
            return 0, 0.0, 0.0, 0.0
        if len(self.known) > KEPT_WORDS:
            self._forget()
        if new := set(words).difference(self.known):
            self._learn(list(new))
        first, lengths, by_bytes = self.found[np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))].T
        n_tokens, by_bytes = int(lengths.sum()), int(by_bytes.sum())
        places = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(n_tokens)
        counts = np.bincount(self.ids[places], minlength=len(self.is_byte))
        shares = counts[counts > 0] / max(1, n_tokens)
        return (n_tokens, chars / max(1, min(n_tokens or by_bytes, by_bytes)), float(counts[self.is_byte].sum() / max(1, n_tokens)),
                float(-(shares * np.log2(shares)).sum()))


def _with_rows(store: np.ndarray, used: int, rows: np.ndarray) -> np.ndarray:
    """``store`` with ``rows`` after its ``used`` ones; a full one is replaced by one at least twice as long."""
    if used + len(rows) > len(store):
        store = np.concatenate([store[:used], np.empty((used + len(rows), *store.shape[1:]), dtype=store.dtype)])
    store[used:used + len(rows)] = rows
    return store


def main_script(text: str) -> str:
    """The script of most characters above U+0040, ``latin`` without any."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    edges = np.array([start for start, _ in SCRIPTS[1:]], dtype=np.uint32)
    counts = np.bincount(np.searchsorted(edges, points[points > 64], side="right"), minlength=len(SCRIPTS))
    total: dict[str, int] = {}
    for (_, name), n in zip(SCRIPTS, counts.tolist()):
        total[name] = total.get(name, 0) + n
    return max(total, key=total.get)


def repeated_words(hashes: np.ndarray, size: int = 5) -> int:
    """Words in windows of ``size`` words that occur twice or more in the text."""
    windows = window_hashes(hashes, size)
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    return int(covered(times[which] > 1, size).sum())


COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
           "script string, n_tokens long, chars_per_token double, byte_share double, token_entropy double, kept boolean")


def judge_fertility(docs: DataFrame, piece_model: bytes, byte_ranks: bytes) -> DataFrame:
    """``doc_id`` with the measures of ``text`` and whether the text is kept.

    ``base_failed`` marks texts of under 10 words and those of which over a
    fifth are words in repeated 5-word windows; they are not kept.  Others are
    kept if they are within the fixed limits of their script and neither their
    characters per token nor their entropy is unusually low for their ``lang``
    and script.  Without a column ``lang`` the script alone counts, as it does
    among texts whose ``lang`` is null.  A null text is an empty one, which has
    no words and fails.  Repeated rows are measured each.

    The texts are measured once, when this is called, and the measures kept in
    the shared folder.  The two vocabularies (a sentencepiece model and a
    tiktoken rank file, under 2 MB each) are broadcast.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((piece_model, byte_ranks))
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = Fertility(*shared.value)
        for batch in slices(batches):
            rows = [_judge(text or "", fertility) for text in batch["text"].to_pylist()]
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], *columns], names=["doc_id", "lang", *names])

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    measured = checkpointed(docs.select("doc_id", lang.alias("lang"), "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, {COLUMNS}"))
    usual = usual_limits(measured.where("kept")).withColumnsRenamed({"lang": "_lang", "script": "_script"})
    fits = (F.col("chars_per_token") >= F.col("least_chars_per_token")) & (
        (F.col("n_tokens") < ENTROPY_TOKENS) | (F.col("token_entropy") >= F.col("least_entropy")))
    return (measured.join(F.broadcast(usual), F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("script") == F.col("_script")), "left")
            .withColumn("kept", F.col("kept") & fits).select("doc_id", *names))


def usual_limits(measured: DataFrame) -> DataFrame:
    """The least characters per token and entropy that are usual, per ``lang`` and ``script``.

    Values are rounded for this, so that a group of any size has few different ones.
    """
    def least(value):
        quartile, median = (F.percentile(F.round(value, 3), share) for share in (0.25, 0.5))
        return median - F.greatest(QUARTILES_BELOW * (median - quartile), LEAST_BELOW * median)

    return measured.groupBy("lang", "script").agg(
        least(F.col("chars_per_token")).alias("least_chars_per_token"),
        least(F.when(F.col("n_tokens") >= ENTROPY_TOKENS, F.col("token_entropy"))).alias("least_entropy"))


def _judge(text: str, fertility: Fertility) -> tuple:
    words = text.encode().split()
    hashes = word_hashes(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    n_repeated = repeated_words(hashes)
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    script = main_script(text)
    n_tokens, per_token, byte_share, entropy = fertility.measure(words, word_chars)
    band = BANDS.get(script, OTHER_BAND)
    fits = (band.min_chars_per_token <= per_token <= band.max_chars_per_token and byte_share <= band.max_byte_share
            and (n_tokens < ENTROPY_TOKENS or entropy >= band.min_entropy))
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), n_repeated, failed,
            script, n_tokens, per_token, byte_share, entropy, fits and not failed)
