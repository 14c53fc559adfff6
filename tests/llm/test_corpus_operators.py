"""Operators that compare documents, held against brute force on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import mixing, neighbours, passages, simhash
from tidewater.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, batch string"


@pytest.fixture(scope="module")
def corpus():
    """Random texts with exact and near copies, shared passages, hot rows, null and repeated rows."""
    random.seed(7)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(random.choice(words) for _ in range(n))
    passage = text(30)
    texts = [text(random.randrange(0, 120)) for _ in range(60)]
    texts += [texts[0]] * 20 + [f"{text(15)}\n{passage} {text(5)}" for _ in range(20)] + [None, "", "A b", "a  B"]
    texts += [texts[5].replace(" w1", " changed", 1), passage + " " + passage]
    random.shuffle(texts)
    rows = [(i, t, "en", random.choice(["a", "a", "a", "b", None]), 0, 9, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, text(40), None, "b", None, 9, None)]


def test_repeated_passages(spark, corpus):
    found = passages.remove_repeated_passages(spark.createDataFrame(corpus, SCHEMA).repartition(5), joined=True, batch_bytes=2000).collect()
    seen, want = set(), []
    for doc_id, text, *_ in sorted(corpus, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    order = lambda r: (r[0] is not None, r[0] or 0, -r[1], r[2])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text or "") for r in found), key=order) == sorted(want, key=order)


def test_near_duplicates(spark, corpus):
    rows = simhash.near_duplicates(spark.createDataFrame(corpus, SCHEMA)).collect()
    prints = [(r[0], simhash.fingerprint(r[1])) for r in corpus]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((prints[i][0] for i in range(len(prints)) if group[i] == g and prints[i][0] is not None), default=None) for g in group}
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=key) == sorted(((d, least[g]) for (d, _), g in zip(prints, group)), key=key)


def test_unequal_thresholds_miss_no_pair():
    """Half of the bits are nearly constant, so thresholds differ between parts; every close pair still meets."""
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 2 ** 20, size=3000, dtype=np.uint64) * np.uint64(0x100001))
    parts = simhash.plan_parts(prints, 10 ** 7)
    assert sum(p.threshold + 1 for p in parts) == 4
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, size=3, replace=False)) for _ in prints], dtype=np.uint64)
    meet = np.zeros(len(prints), dtype=bool)
    for part in parts:
        own = simhash.Part(part.bits, 0).keys(prints ^ flips)[0]
        for keys in part.keys(prints):
            meet |= keys == own
    assert meet.all()


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_mix(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    weigh = lambda names: [1, 2, 3][:len(names)]
    plan = mixing.mix_sources(docs, weigh)
    rows = mixing.taken_words(plan).collect()
    assert len(rows) == len(corpus)
    assert all(r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= mixing.BLOCK_WORDS
    again = mixing.taken_words(mixing.mix_sources(docs.repartition(7), weigh)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    words = mixing.mixed_documents(docs, plan).select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert words == sum(r.taken for r in rows)


def test_targets_stop_at_three_times_the_size():
    assert mixing.target_sizes([100, 10], [1, 1]) == [80.0, 30.0]
    assert mixing.target_sizes([], []) == []


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(600)]
    vectors += [(1000, vectors[0][1]), (1001, vectors[0][1]), (2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), vectors[5]]
    found = neighbours.nearest_neighbours(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    usable = {i: np.array(v) for i, v in vectors if i < 2000}
    hits = 0
    queries = [i for i in usable if i % 20 == 0]
    for q in queries:
        want = sorted((float(np.sqrt(((v - usable[q]) ** 2).sum())), i) for i, v in usable.items() if i != q)[:10]
        got = [(r.score, r.vec_id) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert got == sorted(got) and len(got) == 10
        hits += len({i for _, i in want} & {i for _, i in got})
    assert hits >= 0.9 * 10 * len(queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeated_passages(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert mixing.taken_words(mixing.mix_sources(docs, lambda names: [])).count() == 0
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_pipeline_stages(spark, corpus, tmp_path):
    spark.createDataFrame([(0, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(corpus, SCHEMA).drop("copy", "batch")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.count() > 0
    assert docs.where("n_tokens != size(token_ids)").count() == 0
