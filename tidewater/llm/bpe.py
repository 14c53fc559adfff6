"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Greedy merging leaves every prefix of a word with exactly one last token.  It is
found without merging: of the vocabulary's tokens that end the prefix, it is the
one that fits the last token of what stands before it.  Two tokens fit if the
merges, applied to both together, end with just these two.  Following the last
tokens back from the end of the word gives its encoding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.words import texts
from tidewater.session import ship_package

END = "\n"  # stands for the end-of-word suffix; byte-level characters never include it
KEPT_BYTES = 64 << 20  # pieces and their encodings that a worker remembers before it starts anew
_ENTRY_BYTES = 200     # what an entry takes besides its piece and ids
_KEPT_PAIRS = 300_000  # pairs of tokens that it remembers, of about 100 bytes each
_WESTERN = "\t-\r -~\u00C0-\u00FF"  # white space, printable ASCII and letters of western Europe


class PrefixEncoder:
    """Encodes like the ``tokenizers`` library does with the definition ``config`` (JSON text of a BPE tokenizer).

    The definition must be of the kind that drops white space and lower-cases.
    The library's own normalizer and pre-tokenizer cut a text into pieces; the
    encoding of the pieces is done here.
    """

    def __init__(self, config: str):
        model = json.loads(config)["model"]
        tokenizer = Tokenizer.from_str(config)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in json.loads(config)["added_tokens"]}
        self.suffix = model["end_of_word_suffix"] or ""
        ids = {self._own(token): i for token, i in model["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {}
        for rank, (left, right) in enumerate(pairs):
            left, right = self._own(left), self._own(right)
            self.merges.setdefault((ids[left], ids[right]), (rank, ids[left + right]))
        self.base = {token: i for token, i in ids.items() if len(token.removesuffix(END)) == 1}
        # Encodings as 32-bit ids, by pieces as they stand in lower-cased western text, and by those in byte-level characters.
        self.western: dict[str, bytes] = {}
        self.byte_level: dict[str, bytes] = {}
        self.fits: dict[int, bool] = {}
        self.size = max(ids.values()) + 1
        self.kept = 0
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut_special = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if self.special else lambda word: [word]
        # In western text the library's steps come to this; any other text goes through the library.
        pattern = json.loads(config)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.western_pieces = re.compile(pattern.replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")).findall
        self.is_foreign = re.compile(f"[^{_WESTERN}]").search
        self.to_byte_level = {i: self.split(chr(i))[0][0] for i in range(0xC0, 0x100)}
        self.made: dict[int, int] = dict.fromkeys(self.base.values(), -1)  # when merging makes a token, by rank
        self.parts: dict[int, tuple[int, int]] = {}                         # and what it makes it of
        self.endings = ahocorasick.Automaton()
        for token, i in ids.items():
            left = self.symbols(token)
            if left == [i] or self._merge_into(left, i):  # others never come out of merging
                self.endings.add_word(token, (len(token), i))
        self.endings.make_automaton()

    def _own(self, token: str) -> str:
        return token[:-len(self.suffix)] + END if self.suffix and token.endswith(self.suffix) else token

    def symbols(self, token: str) -> list[int]:
        """The single characters that merging starts from; the last one holds the end of the word."""
        if not token.endswith(END):
            return [self.base[c] for c in token]
        return [self.base[c] for c in token[:-2]] + [self.base[token[-2:]]]

    def _merge_into(self, ids: list[int], token: int) -> bool:
        """Apply the merges to the characters of ``token``, the earliest learned and leftmost first; whether it comes out."""
        while len(ids) > 1:
            (rank, new), at = min((self.merges.get(pair, (len(self.merges), -1)), i) for i, pair in enumerate(zip(ids, ids[1:])))
            if new < 0:
                return False
            self.parts[token], self.made[token] = (ids[at], ids[at + 1]), rank
            ids = ids[:at] + [new] + ids[at + 2:]
        return ids == [token]

    def fit(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens beside each other.

        Merges are undone from the last one back.  The two tokens that meet at
        the border would have been merged if that came before the merge that
        used up one of them; of equal merges the left one comes first.
        """
        used = len(self.merges)
        while True:
            rank, _ = self.merges.get((left, right), (used, -1))
            if rank < used:
                return False
            if self.made[left] > self.made[right]:
                used = self.made[left]
                left = self.parts[left][1]
            elif self.made[right] >= 0:
                used = self.made[right] + 1
                right = self.parts[right][0]
            else:
                return True

    def piece(self, piece: str) -> list[int]:
        """Token ids of one piece of a text."""
        if self.suffix:
            piece += END
        last: list[int | None] = [None] * (len(piece) + 1)  # per prefix: its last token
        starts = [0] * (len(piece) + 1)                     # and where that starts
        fits = self.fits
        for end, (length, token) in self.endings.iter(piece):
            end += 1
            if last[end] is None:
                start = end - length
                if start:
                    before = last[start]
                    if before is None:
                        continue
                    pair = before * self.size + token
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.fit(before, token)
                    if not fit:
                        continue
                last[end], starts[end] = token, start
        out, at = [], len(piece)
        while at:
            out.append(last[at])
            at = starts[at]
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as 32-bit integers."""
        out: list[bytes] = []
        for i, part in enumerate(self.cut_special(text)):
            if i % 2:
                out.append(array("i", [self.special[part]]).tobytes())
                continue
            if self.is_foreign(part):
                known, pieces = self.byte_level, [piece for piece, _ in self.split(self.normalize(part))]
                new = {piece: piece for piece in set(pieces).difference(known)}
            else:
                known, pieces = self.western, self.western_pieces(part.lower())
                new = {piece: piece if piece.isascii() else piece.translate(self.to_byte_level) for piece in set(pieces).difference(known)}
            for piece, characters in new.items():
                found = known[piece] = array("i", self.piece(characters)).tobytes()
                self.kept += len(piece) + len(found) + _ENTRY_BYTES
            out.extend(map(known.__getitem__, pieces))
        if self.kept > KEPT_BYTES:
            self.western.clear()
            self.byte_level.clear()
            self.kept = 0
        if len(self.fits) > _KEPT_PAIRS:
            self.fits.clear()
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder_of(config: str) -> PrefixEncoder:
    """The encoder of ``config``, built once in a worker and kept for its next tasks."""
    return PrefixEncoder(config)


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer definition at ``path``, or the one called ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, config: str) -> DataFrame:
    """``docs`` with ``token_ids``, the encoding of ``text``; a null text is an empty one.

    The definition, a few MB at most, is broadcast.  Strings of special tokens
    in a text become their ids, as the library does by default.  A column called
    ``token_ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(config)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            found = [encoder.encode(text.decode()) for text in texts(batch)]
            ends = np.cumsum([0] + [len(f) // 4 for f in found], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))]))

    return docs.withColumn("token_ids", ids("text"))


def decoded(docs: DataFrame, config: str) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``token_ids``: a definition without a decoder joins tokens by a space."""
    definition = json.loads(config)
    if definition["decoder"] is not None:
        raise ValueError("only definitions without a decoder are supported")
    names = {i: t for t, i in definition["model"]["vocab"].items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}
    tokens = F.from_json(F.lit(json.dumps([names.get(i) for i in range(max(names) + 1)])), "array<string>")
    return docs.withColumn("decoded", F.array_join(F.transform("token_ids", lambda i: F.get(tokens, i)), " "))


def ids_digest(ids: str = "token_ids") -> Column:
    """SHA-256 of decimal ids joined by one space."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256)
