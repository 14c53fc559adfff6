"""Spelling variants against all pairs of words, on small made-up vocabularies."""

import random

import pytest

from tidewater.llm import spellings


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("letters,length", [("ab", 5), ("abcé", 4), ("a", 12)])
def test_composition_finds_every_pair_once(letters, length):
    random.seed(4)
    words = sorted({"".join(random.choice(letters) for _ in range(random.randrange(length + 1))) for _ in range(120)})
    found = spellings.NearWords(words).pairs()
    assert sorted(found) == sorted(tuple(sorted((a, b), key=lambda w: (len(w), w))) for i, a in enumerate(words) for b in words[i + 1:] if near(a, b))
    assert sorted(spellings.near_pairs(words)) == sorted(found)


def test_long_words_with_edits_all_over():
    word = "ab" * 1500
    words = sorted([word, "x" + word[1:], word[:-1] + "x", word[:900] + word[901:], "y" + word])
    assert len(spellings.near_pairs(words)) == 4


def test_forms_equal_all_pairs(spark):
    random.seed(6)
    counts = {"".join(random.choice("abé") for _ in range(random.randrange(7, 11))): 10 ** random.randrange(5) for _ in range(1500)}
    counts |= {"q" * 5000: 500, "q" * 5001: 5, "q" * 5002: 50, "straßen": 3, "strassen": 4}
    rows = spellings.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)).collect()
    forms = {}
    for word, n in counts.items():
        around = [w for w in counts if w != word and abs(len(w) - len(word)) < 2 and near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 10 * n else None, len(around))
    assert len(rows) == len(counts)
    for row in rows:
        form, n_near = forms[row.word]
        assert (row.form, row.n_near, row.n, row.form_n) == (form, n_near, counts[row.word], counts[form] if form else None)
        root = row.word
        while forms[root][0]:
            root = forms[root][0]
        assert row.root == root
    assert any(forms[r.form][0] for r in rows if r.form)


def test_vocabulary(spark):
    texts = [None, "", "Eleven eleven ELEVENTH eleventh×a", "éclairs Éclairs éclairs_éclairs", "sixsix sixsix", "x" * 70000 + "1" + "x" * 70000]
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string")
    assert {r.word: r.n for r in spellings.vocabulary(docs).collect()} == {"éclairs": 3, "x" * 70000: 2}
    assert spellings.spelling_forms(spellings.vocabulary(docs.where("text is null"))).count() == 0
