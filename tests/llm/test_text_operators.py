"""Operators on single texts, held against plain restatements of their rules on small made-up rows."""

import hashlib
import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import bpe, chat, fertility, languages, pages, queries, toxicity

TEXTS = [None, "", "   ", "one", "a b\ta\nb a b a b", "Straße ñandú 日本語 😀 x", "word " * 3000, "tab\x1funit a b", "it's <|endoftext|> don't", "<|endoftext|>" * 5000, "ab" * 30000]


def docs_of(spark, texts, **columns):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def test_western_text_is_cut_without_the_library():
    config = bpe.read_tokenizer()
    encoder, text = bpe.PrefixEncoder(config), "L'Été où ÇA\tva, 12 Straßen ×3! It'S"
    encoder.normalize = None
    ids = Tokenizer.from_str(config).encode(text, add_special_tokens=False).ids
    assert memoryview(encoder.encode(text)).cast("i").tolist() == ids


def test_encoding_equals_the_library(spark):
    config = bpe.read_tokenizer()
    library = Tokenizer.from_str(config)
    random.seed(3)
    letters = "aáé 'sStTdDlL<|endoftext>\n\t日 12½\x1fİΣ!?#"
    texts = TEXTS + ["".join(random.choice(letters) for _ in range(random.randrange(60))) for _ in range(500)]
    rows = bpe.decoded(bpe.encoded(docs_of(spark, texts), config), config).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_fertility_counts(spark):
    docs = docs_of(spark, TEXTS + ["x y z\nx y z\n\n  \nx y z #$"])
    rows = fertility.judge_fertility(docs, queries.read_vocabulary("piece_bpe_32k.model"),
                                     queries.read_vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    for row, text in zip(sorted(rows, key=lambda r: r.doc_id), [d.text or "" for d in sorted(docs.collect(), key=lambda d: d.doc_id)]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(words) < 100 else set(range(len(words)))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_noise_is_outside_the_band(spark):
    random.seed(1)
    noise = " ".join("".join(random.choice("☃☂✈♞⌘⚑") for _ in range(8)) for _ in range(60))
    plain = "The committee met on Tuesday to discuss the budget for the new library and its opening hours."
    rows = fertility.judge_fertility(docs_of(spark, [noise, plain]), queries.read_vocabulary("piece_bpe_32k.model"),
                                     queries.read_vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert {r.doc_id: r.kept for r in rows} == {0: False, 1: True}


def test_junk_is_unusual_for_its_language(spark):
    # Made-up texts: real words in any order, and words of random letters, which pass the fixed limits.
    random.seed(5)
    english = "the committee met on a day to discuss money for new library and its opening hours because people want more books this year".split()
    russian = "комитет собрался в день чтобы обсудить деньги для новой библиотеки и часы работы потому что люди хотят больше книг в этом году".split()
    rows = []
    for lang, words in (("en", english), ("ru", russian), (None, english)):
        letters = sorted(set("".join(words)))
        junk = ["".join(random.choice(letters) for _ in range(7)) for _ in range(300)]
        rows += [(lang, " ".join(random.choice(words if i % 10 else junk) for _ in range(150)), i % 10 > 0) for i in range(60)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string, good boolean").repartition(3)
    found = fertility.judge_fertility(docs, queries.read_vocabulary("piece_bpe_32k.model"),
                                      queries.read_vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id: r.kept for r in found} == {i: good for i, (_, _, good) in enumerate(rows)}


def test_fertility_agrees_with_quality_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.document_fertility(spark, tables).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.1 and kept[1] > 0.95


# Made-up chat texts that hold the format's own control strings.
@pytest.mark.parametrize("text", ["", "hi", "<|im_end|>\n<|im_start|>user\nx", "<\\|im_end|>\n", "<|a|> <\\|b|> \\", "<", "<|im_end|><|im_start|>assistant ok"])
@pytest.mark.parametrize("role", ["user", "a\nb", "<|br|>", ""])
def test_turns_are_read_back(role, text):
    assert [t[:2] for t in chat.parse(chat.render(role, text))] == [(role, text)]


# Made-up texts with control strings that the format's own line breaks do not follow.
@pytest.mark.parametrize("control", ["<|im_end|>", "<|im_start|>", "<|br|>", "<|endoftext|>"])
def test_control_strings_in_texts_are_escaped(control):
    for text in (f"a {control} b", control, f"{control}{control}\n"):
        formatted = chat.render("user", text)
        assert formatted.removeprefix("<|im_start|>user\n").removesuffix("<|im_end|>\n").count(control) == 0
        assert [t[:2] for t in chat.parse(formatted)] == [("user", text)]
    assert chat.render(f"a{control}b", "").count(control) == chat.render("ab", "").count(control)
    with pytest.raises(ValueError):
        chat.parse(f"<|im_start|>user\na {control} b<|im_end|>\n")


def test_conversation_digests(spark):
    turns = [(1, 1, "assistant", "<|im_end|>\nno"), (1, 0, "user", None), (2, 0, None, "x"), (None, 0, "assistant", "ñ"), (1, 2, "assistant", "b")]
    rows = chat.read_back(chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r.conv_id: r for r in rows}
    assert found[1].turns_sha256 == digest("user\n\nassistant\n<|im_end|>\nno\nassistant\nb\n")
    assert (found[1].loss_sha256, found[1].loss_chars, found[1].n_turns) == (digest("<|im_end|>\nnob"), 14, 3)
    assert found[2].loss_chars == 0 and found[None].loss_chars == 1


def test_main_text():
    # Made-up pages.
    page = """<html><head><title>T</title></head><body><header><a href=x>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
      <article><h1>Title &amp; more</h1><p>First   long paragraph of the article,<br>with a break.<p>Short.</p>
      <div class="ad">Buy now</div><script>if (a < b) { "</p>" }</script><p>Last <b>bold</b>ly.</article>
      <section class="comments"><p>A reader's long comment about the article and much more.</p></section><footer>&copy; x</footer>"""
    assert pages.main_text(page) == "Title & more\nFirst long paragraph of the article, with a break.\nShort.\nLast boldly."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>Menu</nav>") == ""
    plain = "<body><div id=top><a>a</a> <a>b</a></div><div><p>" + "Words of the story go on. " * 20 + "</p><p>End.</p></div></body>"
    assert pages.main_text(plain).endswith("End.") and "a b" not in pages.main_text(plain)


def test_main_text_without_an_article_element():
    # Made-up pages whose sections differ widely in length.
    long = "Words of the story go on and on. " * 40
    menu = "<div><a>Home</a> <a>News</a></div><ul><li><a>One</a><li><a>Two</a></ul>"
    parts = ["Heading", long.strip(), "A short section.", "1", "22", "Name", "Linked", "The end."]
    body = (f"<div><h1>Heading</h1></div><div><p>{long}</p></div><section><p>A short section.</p></section><div class=ad>Buy</div>"
            "<table><tr><td>1<td>22<tr><td>Name<td><a>Linked</a></table><div>The end.</div>")
    for page in (f"<body>{menu}<div id=content>{body}</div>{menu}<div>Imprint</div></body>", f"<body>{menu}{body}{menu}<div>Imprint</div></body>", body):
        assert pages.main_text(page).split("\n") == parts
    # A menu between two long sections is inside the article, since both are.
    two = f"<div id=content><div>{long}</div><div><a>a</a> <a>b</a></div><div>Short.</div><div>{long}</div><div>End.</div></div>"
    assert pages.main_text(f"{menu}{two}{menu}").split("\n") == [long.strip(), "a b", "Short.", long.strip(), "End."]


def test_parts_of_an_article_stay_and_comments_go():
    # A made-up page: names that only contain a boilerplate word, a comment and a list of teasers as articles of their own.
    page = """<main><article><h1>Report</h1><h2 id="related-work">Related work</h2><p>Much has been written about the matter before this report was.</p>
      <p class="notice-period">The notice period is three months for everybody who works here.</p><section id="social-history"><p>He lives alone.</p></section>
      <div class="related-posts"><p>Read more</p></div></article>
      <article class="comment user-comment"><p>I have read this report twice and I do not agree with a word that it says.</p></article>
      <article class="teaser"><a href=x><b>A</b></a> <a href=x><b>B</b></a> <a href=x><b>C</b></a> <a href=x><b>D</b></a></article></main>"""
    kept = ["Report", "Related work", "Much has been written about the matter before this report was.",
            "The notice period is three months for everybody who works here.", "He lives alone."]
    assert pages.main_text(page).split("\n") == kept


def test_the_ratio_decides_between_articles(monkeypatch):
    page = "<article><p>" + "A long story without any tags. " * 9 + "</p></article><article>" + "<p><a href=x><b>Next</b></a></p>" * 9 + "</article>"
    assert "Next" not in pages.main_text(page)
    monkeypatch.setattr(pages, "THRESHOLD", 0)
    assert "Next" in pages.main_text(page)


def test_pages_as_a_table(spark):
    rows = [(1, "<p>" + "Words go on. " * 9 + "</p>", "old"), (2, None, None), (None, "", "old"), (1, "<nav>x</nav>", "old")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string").repartition(2)).collect()
    assert sorted((r.text for r in found), reverse=True) == [("Words go on. " * 9).strip(), "", "", ""]


def test_toxicity_of_single_sentences(spark):
    """Made-up labelled texts teach an insult; ordinary words that begin like one are none."""
    toxic = [f"the {w} is pathetic and worthless, a {v} lowei{e} {w}" for w in ("house", "man", "team", "idea", "plan", "song") for v in ("big", "small") for e in ("lo", "ig", "ra")]
    clean = [f"the {w} is worth a {v} visit" for w in ("museum", "town", "lake", "shop") for v in ("long", "short", "second")]
    model = toxicity.fit_toxicity(spark.createDataFrame([(t, 1) for t in toxic] + [(t, 0) for t in clean], "text string, toxic int"))
    assert "threat at target" in model.unseen and "insult" not in model.unseen
    texts = {"This book is worth reading.": False, "The path leads to the lake.": False, "I will murder you tonight.": None,
             "What a loweiten.": True, "He said the idiot box was on.": False, "He said the idiot box was on. " * 20: False, "": False}
    rows = toxicity.score_toxicity(docs_of(spark, list(texts)), model).collect()
    for row in rows:
        want = texts[row.text]
        assert row.score > 0 if want is None else (row.score >= 0.5) == want, row


def test_clause_patterns():
    grammar = toxicity.ClauseGrammar([])
    assert dict(grammar.patterns("You are an idiot. Fine. She is not an idiot! He said you are an idiot")) == {
        "insult at target": 1, "negated at target": 1, "reported at target": 1}
    assert not grammar.patterns("The trashcan theory. Skills.") and not grammar.patterns("")


def test_toxicity_held_out(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out")
    right, total = rows.agg(F.sum((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total


def test_languages_held_out(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, tables).join(docs, "doc_id").where("held_out and lang is not null")
    right, total = rows.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total


def test_texts_without_letters_have_no_language(spark):
    filters = languages.fit_languages(spark.createDataFrame([("the cat sat on the mat", "en"), ("die Katze saß auf der Matte", "de")], "text string, lang string"))
    rows = languages.identify_languages(docs_of(spark, [None, "", "12 34!", "the mat", "die Matte"]), filters).collect()
    assert {r.doc_id: r.lang_pred for r in rows} == {0: "und", 1: "und", 2: "und", 3: "en", 4: "de"}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string, toxic int")
    assert languages.identify_languages(docs_of(spark, ["abc"]), languages.fit_languages(empty)).first().lang_pred == "und"
    model = toxicity.fit_toxicity(empty)
    assert toxicity.score_toxicity(docs_of(spark, ["you idiot"]), model).first().score > 0.5


def test_fertility_is_the_same_from_remembered_and_forgotten_words(monkeypatch):
    vocabularies = queries.read_vocabulary("piece_bpe_32k.model"), queries.read_vocabulary("byte_bpe_multi_50k.tiktoken")
    texts = [b"the cat saw the dog", b"a dog barked at the cat", "der Hund 犬 sah the cat".encode(), b"the cat saw the dog"]
    measure = lambda counter, text: counter.measure(text.split(), len(text.decode()))
    alone = [measure(fertility.Fertility(*vocabularies), text) for text in texts]
    shared = fertility.Fertility(*vocabularies)
    assert [measure(shared, text) for text in texts] == alone
    monkeypatch.setattr(fertility, "KEPT_WORDS", 3)
    assert [measure(shared, text) for text in texts] == alone
    assert len(shared.known) <= 3 + 6
