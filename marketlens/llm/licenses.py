"""Licence notices in texts, by a positional index of rare licence words.

The index lists, for every licence template, where each of its words stands. Of
the licence words in a text, the rarest in the corpus are looked up: each place
of such a word suggests where the template would start. Where at least two of
the words agree, the template's key phrases are verified. All of it is DataFrame
functions, and no text leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import alnum_words
from marketlens.llm.license_templates import NOTICES, TEMPLATES, Template

LOOKED_UP = 8  # rare words of a text that are looked up for a template
SLACK_WORDS = 16  # by which rewording may shift the words of a notice

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return [w.decode() for w in alnum_words(text)]


def _strings(words: list[str]) -> Column:
    """A constant array, built in one call however many words it holds."""
    return F.split(F.lit(",".join(words)), ",")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _split(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The lower-case alphanumeric words of every text."""
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    plain = F.trim(F.regexp_replace(text, NOT_WORDS, " "))
    words = _with(plain, lambda t: F.when(t != "", F.split(t, " ")).otherwise(F.array().cast("array<string>")))
    return docs.select(F.col(id_col), words.alias("words"))


def _starts(template: list[str], slack: int) -> Column:
    """Where ``template`` may start: at least two of the text's rarest words in it agree on these places.

    With ``slack``, places count in steps of so many words, and each word also
    speaks for the step after its own, so that a shift cannot part them.
    """
    postings: dict[str, list[int]] = {}
    for place, word in enumerate(template):
        postings.setdefault(word, []).append(place)
    index = F.expr(f"map({', '.join(f"'{w}', array({str(places)[1:-1]})" for w, places in postings.items())})")

    def suggested(word: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) == word)
        starts = F.flatten(F.transform(at, lambda i: F.transform(index[word], lambda place: i - place)))
        if slack:
            step = lambda s: F.floor(s / slack).cast("int")
            starts = F.flatten(F.transform(starts, lambda s: F.array(step(s), step(s) + 1)))
        return F.array_distinct(starts)

    rarest = F.slice(F.array_intersect("known", _strings(list(postings))), 1, LOOKED_UP)
    in_order = F.array_sort(F.flatten(F.transform(rarest, suggested)))
    return F.array_distinct(_with(in_order, lambda found: F.filter(found, lambda s, i: (i > 0) & (F.get(found, i - 1) == s))))


def _has_all(words: list[str]) -> Column:
    return F.size(F.array_except(_strings(words), "known")) == 0


def _notice_places(phrase: str) -> Column:
    """Every place where the words of ``phrase`` stand one after another."""
    words = _words(phrase)
    here = lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(words)) == _strings(words))
    return F.when(_has_all(words), F.filter(_starts(words, 0), here)).otherwise(F.array().cast("array<int>"))


def _holds(template: Template) -> Column:
    """Whether a text holds ``template``, if reworded, with all of its key phrases."""
    words = _words(template.text)

    def verified(step: Column) -> Column:
        first = F.greatest((step - 1) * SLACK_WORDS, F.lit(0))
        passage = F.array_join(F.slice("words", first + 1, len(words) + 3 * SLACK_WORDS), " ")
        has = lambda text: F.forall(_strings(list(template.key_phrases)), lambda p: F.contains(text, F.concat(F.lit(" "), p, F.lit(" "))))
        return has(F.concat(F.lit(" "), passage, F.lit(" ")))

    keys = sorted({w for p in template.key_phrases for w in p.split()})
    return F.when(_has_all(keys), F.exists(_starts(words, SLACK_WORDS), verified)).otherwise(False)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that every text names or quotes.

    Words are lower-case runs of ASCII letters, digits and non-ASCII characters.
    Returns one row per input row: ``id_col``, ``n_words``, ``notices`` (word
    places, from 0, where a phrase of ``NOTICES`` starts), ``notice_labels`` and
    ``labels`` (sorted; the latter by ``TEMPLATES`` too) and ``score``: 1 if a
    notice or template was verified, else half the largest share of a template's
    key words that occur anywhere, weighted by rarity.

    Null and empty texts have no words and score 0.
    """
    vocabulary = sorted({w for text in [*NOTICES, *[t.text for t in TEMPLATES]] for w in _words(text)})
    split = _split(docs, id_col, text_col)
    # The empty word stands for every row, so that one pass counts rows too.
    found = F.concat(F.array(F.lit("")), F.array_intersect(_strings(vocabulary), "words"))
    counts = {r["word"]: r["count"] for r in split.select(F.explode(found).alias("word")).groupBy("word").count().collect()}
    by_rarity = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    known = split.select(id_col, "words", F.array_intersect(_strings(by_rarity), "words").alias("known"))

    places = {f"notice {i}": _notice_places(p) for i, p in enumerate(NOTICES)}
    held = {f"template {i}": _holds(t) for i, t in enumerate(TEMPLATES)}
    marked = known.select(id_col, F.size("words").cast("long").alias("n_words"), "known", *[c.alias(n) for n, c in {**places, **held}.items()])

    named = [F.when(F.size(n) > 0, F.lit(label)) for n, label in zip(places, NOTICES.values(), strict=True)]
    quoted = [F.when(F.col(n), F.lit(t.label)) for n, t in zip(held, TEMPLATES, strict=True)]
    labels = lambda of: F.array_sort(F.array_distinct(F.array_compact(F.array(*of))))

    rows = counts.get("", 0)
    rarity = {w: F.log(F.lit((rows + 1) / (counts.get(w, 0) + 0.5))) for w in vocabulary}

    def share(phrases: tuple[str, ...]) -> Column:
        words = sorted({w for p in phrases for w in p.split()})
        return sum(F.when(F.array_contains("known", w), rarity[w]).otherwise(0.0) for w in words) / sum(rarity[w] for w in words)

    likely = F.greatest(*[share(p) for p in [*[(n,) for n in NOTICES], *[t.key_phrases for t in TEMPLATES]]]) / 2
    return marked.select(
        id_col,
        "n_words",
        F.array_sort(F.concat(*places)).alias("notices"),
        labels(named).alias("notice_labels"),
        labels(named + quoted).alias("labels"),
        F.when(F.size(labels(named + quoted)) > 0, 1.0).otherwise(F.least(F.greatest(likely, F.lit(0.0)), F.lit(0.5))).alias("score"),
    )
