"""The manifest against a plain tree built in memory, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, path string, rank int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, source, lang, n_chars, text = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """Root of ``nodes`` and the siblings of each, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for i in members[node]:
                    paths[i].append([nodes[k] for k in run if k != node])
        members = [[i for node in run for i in members[node]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources]
    trees = [tree([leaf_of(r) for r in part]) for part in parts]
    root, upper = tree([subroot for subroot, _ in trees])
    out = []
    for part, (subroot, paths), above in zip(parts, trees, upper):
        out += [(r[0], leaf_of(r), subroot, root, digest(*(d for level in path + above for d in level))) for r, path in zip(part, paths)]
    return sorted(out, key=str)


def corpus(sizes):
    rows = [(None if i == 7 else i * 3, s, "en" if i % 2 else None, i, None if i == 5 else "Añ 日" * (i % 4), "x", "y", 1)
            for s, size in sizes.items() for i in range(size)]
    return rows + rows[3:4]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, None: 16, "é": 1, "b": 17}, {f"s{i}": 1 + i % 3 for i in range(20)}, {"only": 40}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = corpus(sizes)
    made = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = manifest.prove(made, made.leaves).withColumn("digest", manifest.proof_digest()).withColumn("folded", manifest.folded(F.col("leaf"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in found), key=str) == expected(rows)
    assert {r.folded for r in found} == {made.root}


def test_a_changed_document_is_found(spark):
    docs = spark.createDataFrame(corpus({"a": 50, "b": 3}), SCHEMA)
    changed = manifest.document_digest(text=F.when(F.col("doc_id") == 30, "other").otherwise(F.col("text")))
    made = manifest.build_manifest(docs.withColumn("received", changed), carry=("received",))
    rows = manifest.prove(made, made.leaves.where("doc_id in (27, 30)")).withColumn("right", manifest.folded(F.col("received")) == F.col("root")).collect()
    assert {(r.doc_id, r.right) for r in rows} == {(27, True), (30, False)}


def test_no_documents(spark):
    made = manifest.build_manifest(spark.createDataFrame([], SCHEMA))
    assert made.root is None and manifest.prove(made, made.leaves).count() == 0
