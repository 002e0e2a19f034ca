"""Tokens, benchmark passages, licences, languages, toxicity, scores and page text on small built tables."""

import math
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import bpe, decontaminate, language_id, licenses, lm_score, page_text, toxicity

ODD = [(1, None), (2, ""), (3, " \n"), (4, "x" * 50_000), (5, "a b " * 9000), (5, "a b " * 9000), (None, "word")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in ODD], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.lists(st.sampled_from(["Hello", "<|endoftext|>", "it's", "ΑΣ", "İ", "é", "é", " ", "\x1c", "　", "12", "!?", "ß"])).map("".join)))
def test_bpe_encodes_and_decodes_as_the_tokenizers_library(text):
    path = bpe.vocabulary_path(None)
    theirs = library(path)
    ids = theirs.encode(text, add_special_tokens=False).ids
    ours = bpe.load(path).encode(text)
    assert np.frombuffer(ours, "<u4").tolist() == ids
    assert bpe.load(path).decode(ours) == theirs.decode(ids, skip_special_tokens=False)


def test_every_latin_1_character_is_cut_as_in_the_tokenizers_library():
    path = bpe.vocabulary_path(None)
    for c in map(chr, range(256)):
        for text in (f"Ab{c}Cd {c}{c} 1{c}2 '{c}s", f"{c}\u0301 x{c}\u20ac"):
            assert np.frombuffer(bpe.load(path).encode(text), "<u4").tolist() == library(path).encode(text, add_special_tokens=False).ids


def test_latin_1_texts_are_encoded_without_cutting_pieces(monkeypatch):
    words = bpe.WordBpe(bpe.vocabulary_path(None))
    want = words.encode("Crème brûlée, façon GRAND-MÈRE, ½ l \u20ac")
    monkeypatch.setattr(words, "piece", None)
    monkeypatch.setattr(words, "cut", None)
    assert words.encode("Crème brûlée, façon GRAND-MÈRE, ½ l") == want[: -len(library(bpe.vocabulary_path(None)).encode("\u20ac", add_special_tokens=False).ids) * 4]


def library(path, loaded={}):
    if path not in loaded:
        loaded[path] = Tokenizer.from_file(os.fspath(path))
    return loaded[path]


def test_tokens_of_odd_rows(odd, none):
    got = bpe.decode(bpe.encode(odd)).collect()
    assert len(got) == len(ODD)
    assert {(r.ids, r.decoded) for r in got if r.doc_id in (1, 2, 3)} == {(b"", "")}
    assert bpe.decode(bpe.encode(none)).collect() == []


@pytest.mark.parametrize("block_words", [1, 1000])
def test_benchmark_passages(spark, odd, block_words):
    item = " ".join(f"q{i}" for i in range(20))
    items = spark.createDataFrame([(7, item), (10, "Short-item"), (9, None), (None, "b a b a")], "item_id long, text string")
    docs = [(1, "x, Q3 " + item[9:]), (2, item[:30]), (3, "a short item"), (4, "short"), (5, "b a b a b"), (6, None), (7, item + " " + item)]
    found = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), items, block_words=block_words)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}
    assert got == {
        1: (19, 17, ["7"], True), 2: (10, 0, [], False), 3: (3, 2, ["10"], True), 4: (1, 0, [], False),
        5: (5, 4, [], True), 6: (0, 0, [], False), 7: (40, 40, ["7"], True),
    }
    assert decontaminate.contamination(odd, items.limit(0)).count() == len(ODD)
    same_id = spark.createDataFrame([(1, item[:60]), (1, "a b " * 8), (None, "c"), (None, "c")], "doc_id long, text string")
    found = decontaminate.contamination(same_id, items, block_words=block_words)
    assert sorted((r.n_words, r.n_hit) for r in found.collect()) == [(1, 0), (1, 0), (16, 14), (18, 17)]
    assert sorted(r.text for r in decontaminate.without_contaminated(same_id, items).collect()) == ["c", "c"]


def test_license_notices(spark, odd, none):
    docs = [(1, "Under the MIT-license; under THE mit license."), (2, "Apache License, Version 2.0"), (3, "mit license under the"), (4, "x GNU General Public License")]
    got = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].notices, got[1].notice_labels) == (8, [0, 4], ["mit"])
    assert (got[2].notices, got[2].labels, got[2].score) == ([0], ["apache-2"], 1.0)
    assert (got[3].notices, got[3].labels) == ([], []) and 0 < got[3].score <= 0.5
    assert (got[4].notices, got[4].notice_labels, got[4].labels) == ([], [], ["gpl"])
    assert sorted(r.n_words for r in licenses.license_notices(odd).collect()) == [0, 0, 0, 1, 1, 18000, 18000]
    assert licenses.license_notices(none).collect() == []


def test_licences_are_known_by_their_wording_and_key_phrases(spark):
    # Made-up rewordings of well-known notices, between words of no licence.
    other = " ".join(f"w{i}" for i in range(70))
    texts = {
        "mit": "Permission is herewith granted, free of charge, to all people who obtain a copy of this software, to deal in it without restriction",
        "isc": "Permission to use, copy, change and distribute this software for any purpose with or without fee is granted",
        "agpl": "you can share it under the terms of the GNU Affero General Public License of the Free Software Foundation",
        "": "free of charge is a copy, " + 2 * (other + " ") + "this software comes without restriction",
        "epl,mpl": "Subject to the Mozilla Public License. " + other + " Or available under the Eclipse Public License 2.0",
    }
    docs = spark.createDataFrame([(i, f"{other} {t}. {other}") for i, t in enumerate(texts.values())], "doc_id long, text string")
    got = {r.doc_id: ",".join(r.labels) for r in licenses.license_notices(docs).collect()}
    assert got == dict(enumerate(texts))


def test_license_phrases_match_brute_force(spark):
    draw = random.Random(5)
    words = ["under", "The", "MIT", "license", "apache", "version", "2", "cc", "by", "nc"]
    phrases = [*licenses.NOTICES, "x"]
    texts = [" ".join(draw.choice([draw.choice(words), draw.choice(phrases)]) for _ in range(draw.randrange(60))) for _ in range(60)]
    got = {r.doc_id: r.notices for r in licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        have = text.lower().split()
        assert got[i] == sorted(s for p in licenses.NOTICES for s in range(len(have)) if have[s : s + len(p.split())] == p.split())


def test_languages_of_held_out_texts(spark, odd):
    words = {"xx": ["kalo", "mira", "tosk"], "yy": ["brun", "welt", "grau"], "zz": ["été", "où", "ça"]}
    draw = random.Random(1)
    texts = [(i, " ".join(draw.choices(words[lang], k=12)), lang) for i in range(90) for lang in [draw.choice(list(words))]]
    docs = spark.createDataFrame([*texts, (900, None, "xx"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 3 > 0"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert got == {i: lang for i, _, lang in texts} | {900: "und", 901: "und"}
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(odd, nothing).collect()} == {"und"}


def test_toxic_documents_and_their_sentences(spark, odd):
    draw = random.Random(2)
    clean = lambda: " ".join(draw.choices([f"w{i}" for i in range(200)], k=12)) + "."
    # Made-up insults stand for toxic words.
    texts = [(i, " ".join([clean(), f"You {draw.choice(['zorg', 'blarg'])} {clean()}" if i % 5 == 0 else clean(), clean()]), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.toxicity(docs, model).collect()}
    assert all((got[i].score >= 0.5) == bool(label) for i, _, label in texts)
    assert all(len(got[i].offending) == label and all("You" in s.sentence for s in got[i].offending) for i, _, label in texts)
    assert {r.doc_id for r in toxicity.without_toxic(docs, model).collect()} == {i for i, _, label in texts if not label}
    assert toxicity.without_toxic(odd, model).count() == len(ODD)
    assert toxicity.toxicity(odd, model).where("score between 0 and 0.5").count() == len(ODD)
    assert toxicity.fit([]).weights == {}


def test_scores_add_up_and_held_out_text_is_expected(spark, odd):
    draw = random.Random(3)
    texts = [(i, " ".join(draw.choices(["The", "cat", "sat", "mats", "éa"], k=30))) for i in range(200)]
    docs = spark.createDataFrame([*texts, (500, None), (501, "zzz qqq")], "doc_id long, text string")
    held_out = F.col("doc_id") % 4 == 0
    got = {r.doc_id: r for r in lm_score.lm_scores(docs, held_out).collect()}
    training = [t.replace("T", "t").split() + [None] for i, t in texts if i % 4] + [["zzz", "qqq", None]]
    counts = {}
    for words in training:
        for w in words:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, text in texts:
        words = text.replace("T", "t").split() + [None]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert got[i].n_tokens == len(words) == got[i].n_known and got[i].train_tokens == total
        assert got[i].base_score == pytest.approx(base)
        assert -31 < got[i].score < 0
    assert got[500].n_tokens == 1 and got[501].perplexity > got[0].perplexity
    assert lm_score.lm_scores(odd, F.lit(True)).where("n_known = 0 and score < 0").count() == len(ODD)


def test_rare_script_is_learned(spark):
    draw = random.Random(4)
    common = [(i, " ".join("".join(draw.choices([chr(c) for c in range(33, 127)], k=6)) for _ in range(40))) for i in range(300)]
    docs = spark.createDataFrame([*common, *[(1000 + i, "жюлы" * 30) for i in range(4)]], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_score.lm_scores(docs, F.col("doc_id") == 1000).collect()}
    assert -0.2 < got[1000] / len(("жюлы" * 30).encode()) < 0


PAGE = """<html><head><title>T{n}</title><style>p{{}}</style></head><body><nav><ul><li>Menu</ul></nav><div><p>Every page says so.</p></div>
<article><h1>Head &amp; {n}</h1><p><b>First<br>line.<p>Second {n}</p><form>Send</form><div class="comments">Nice</div></article><footer>f</footer>"""


def test_main_text_of_pages(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(n=i)) for i in range(6)]
    plain = "<title>{n}</title><div>Bar of the site</div><div>Text {n}</div><p>cut &am"
    pages += [(10 + i, f"http://b.example/{i}", plain.format(n=i)) for i in range(6)] + [(20, None, None), (21, "x", ""), (22, "x", "no markup <")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {i: f"Head & {i}\n\nFirst line.\n\nSecond {i}" for i in range(6)} | {10 + i: f"Text {i}\n\ncut &am" for i in range(6)}
    assert got == want | {20: "", 21: "", 22: "no markup <"}


def test_templates_are_shared_by_many_pages_and_lie_outside_articles(spark):
    shared = "<ul><li>Shared list</ul>"
    plain = [(i, f"http://a.example/{i}", f"<title>Site</title><div>Bar</div><p>Text {i}</p>{shared if i < 5 else ''}") for i in range(60)]
    marked = [(100 + i, f"http://b.example/{i}", f"<title>{i}</title><div>Bar</div><article><p>Text {i}</p>{shared}</article>") for i in range(6)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(plain + marked, "page_id long, url string, html string")).collect()}
    want = {i: f"Text {i}" + "\n\nShared list" * (i < 5) for i in range(60)}
    assert got == want | {100 + i: f"Text {i}\n\nShared list" for i in range(6)}


def test_articles_that_are_comments_or_teasers_do_not_hide_the_text():
    others = '<article class="comment">Nice</article><aside><article>Teaser</article></aside>'
    assert page_text.article(f"<div><p>The text.</p></div>{others}<article></article>", set()) == "The text."
    assert page_text.article(f"<div>Bar</div><main>The text.</main>{others}", set()) == "The text."
