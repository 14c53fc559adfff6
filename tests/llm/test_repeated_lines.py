"""Shared lines against a plain count in memory, on small made-up rows."""

import random

import pytest

from tidewater.llm import repeated_lines

BLANK = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, n_lines string, key string, lines int"


@pytest.fixture(scope="module")
def corpus():
    random.seed(11)
    shared = [f"Licence {i}: this notice may be copied with the software" for i in range(30)]
    shared += ["short line", "é" * 40, "é" * 39, "x" * 40, " " + "y" * 39, "　" * 41]
    texts = [None, "", "\n", "\n\n" + shared[0]]
    for i in range(150):
        lines = [f"  {random.choice(shared[:i % 36 + 1]).upper() if i % 7 == 0 else random.choice(shared)}\t" for _ in range(random.randrange(6))]
        lines += [f"A line that only document {i} holds, whatever else is in it"] * random.randrange(3)
        random.shuffle(lines)
        texts.append("\n".join(lines))
    texts += [f"One line in a third of all documents, for everybody to read\n{i}" for i in range(80)]
    rows = [(i, t, "own", "k", 3) for i, t in enumerate(texts)]
    return rows + [rows[9], (None, texts[20], "", None, None), (None, texts[21], "", None, None), (10, texts[12], "", None, None)]


def expected(rows, least):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANK).translate(lower)
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc_id is None else doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= least}
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if gone.get(key(line), -1 if doc_id is None else doc_id) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("filter_bytes", [1, 1 << 24])
@pytest.mark.parametrize("part_bits", [1 << 8, 1 << 22])
def test_shared_lines_are_removed(spark, corpus, filter_bytes, part_bits):
    """Whatever the filters' size: full ones let more lines be counted, which changes no result."""
    docs = spark.createDataFrame(corpus, SCHEMA).repartition(6)
    rows = repeated_lines.remove_repeated_lines(docs, filter_bytes=filter_bytes, part_bits=part_bits).collect()
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in rows), key=str) == expected(corpus, 5)
    assert {r.key for r in rows} == {"k", None}


def test_lines_that_occur_once_are_not_shuffled(spark):
    rows = [(i, f"A line that only document {i} holds, whatever else is in it\nand a line that every one of the documents holds") for i in range(2000)]
    suspected = repeated_lines._suspected(spark.createDataFrame(rows, "doc_id long, text string"), 40, 1 << 24)
    assert suspected.count() < 2020


def test_no_documents(spark):
    assert repeated_lines.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
