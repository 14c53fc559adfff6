"""Chat formatting that survives being read back.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``, a line break.  What is written is parsed again at once; as long
as the parser does not return the same turn, conflicting content is escaped one
level further.  Escaping puts a backslash into each ``<|`` (``<\\|``, and so on
where there are backslashes already), and the parser takes one away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import slices
from tidewater.session import ship_package

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
STOP = f"{END}\n"
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(STOP)}", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text and span of the text of every turn; ValueError where the grammar does not hold.

    Whatever begins like a control string has to be escaped inside a role or
    text: some tokenizer would make it a control token.
    """
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found or any("<|" in part for part in (*found[1].split(BREAK), found[2])):
            raise ValueError(f"no turn at character {at}")
        role = "\n".join(unescape(part) for part in found[1].split(BREAK))
        turns.append((role, unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped until the parser returns it unchanged."""
    shown = role, text
    while True:
        header = shown[0].replace("\n", BREAK)
        formatted = f"{START}{header}\n{shown[1]}{STOP}"
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
        if shown != (role, text):
            raise ValueError("escaping does not lead to the same turn")
        shown = escape(role), escape(text)


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted`` and the span ``loss_start`` to ``loss_stop`` in it that a model is trained on.

    A conversation is its turns' ``formatted`` in the order of ``turn``.  Only
    texts of the assistant are trained on; other spans are empty.  A null role
    or text counts as empty.
    """
    ship_package(turns.sparkSession)

    @F.pandas_udf("formatted string, loss_start long, loss_stop long")
    def written(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts):
            formatted = render(role or "", text or "")
            span = parse(formatted)[0][2:] if role == TRAINED_ROLE else (0, 0)
            rows.append((formatted, *span))
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_stop"])

    return (turns.withColumn("_written", written("role", "text"))
            .withColumns({c: F.col(f"_written.{c}") for c in ("formatted", "loss_start", "loss_stop")}).drop("_written"))


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, parsed from what ``format_turns`` wrote.

    ``turns_sha256`` is over role, line break, text and line break of each turn,
    ``loss_sha256`` over the unescaped text within the loss spans.  Turns are
    read one at a time in the order of ``turn``, then role and text, so a
    conversation may have any length; a turn stored twice counts twice.  Rows
    without a ``conv_id`` form one conversation.
    """
    ship_package(formatted.sparkSession)
    kind = dict(formatted.dtypes)["conv_id"]
    ordered = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_stop")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.mapInArrow(_digest, f"conv_id {kind}, {DIGESTS}")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None
    for batch in slices(batches):
        done = []
        for conv_id, formatted, start, stop in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_stop"))):
            if state is None or conv_id != current:
                done += [state.row(current)] if state else []
                current, state = conv_id, _Digest()
            state.add(formatted, start, stop)
        yield _rows(done, batch.schema.field("conv_id").type)
        kind = batch.schema.field("conv_id").type
    if state:
        yield _rows([state.row(current)], kind)


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", *(c.split()[0] for c in DIGESTS.split(", "))]
    kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


class _Digest:
    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int, stop: int) -> None:
        for role, text, *_ in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        trained = unescape(formatted[start:stop])
        self.loss.update(trained.encode())
        self.loss_chars += len(trained)
        self.formatted_chars += len(formatted)

    def row(self, conv_id) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars
