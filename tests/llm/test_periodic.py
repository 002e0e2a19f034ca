"""Periodic runs against every stretch of short texts, and on odd rows."""

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import periodic


def plain_runs(words):
    """Try every period and every stretch that no neighbour extends."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            if len(stretch) >= max(12, 2 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found)


# Pieces of few different words, repeated and put one behind the other.
pieces = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), min_size=1, max_size=9), st.integers(1, 9))


@settings(max_examples=500, deadline=None)
@given(st.lists(pieces, max_size=7))
def test_runs_equal_those_of_a_plain_search(parts):
    words = [w for piece, times in parts for w in piece * times]
    assert periodic.runs(words) == plain_runs(words)


def test_words_that_stand_alone_split_a_text():
    one, two = [b"x", b"y", b"z"] * 5, [b"p"] * 12
    assert periodic.runs([b"only", *one, b"once", *two, b"more"]) == [(1, 15, 3), (17, 12, 1)]
    assert periodic.runs([b"p"] * 11) == []


def test_odd_rows(spark):
    long = "a b " * 60_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (4, long), (None, "é\tü " * 6 + "é end"), (5, "word" * 50_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id int, text string, runs string")
    got = sorted((tuple(r) for r in periodic.periodic_runs(docs).collect()), key=repr)
    loop = (4, 120_000, [(0, 120_000, 2)], "a b")
    want = [(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), loop, loop, (None, 14, [(0, 13, 2)], "é ü end"), (5, 1, [], "word" * 50_000)]
    assert got == sorted(want, key=repr)
    assert periodic.periodic_runs(docs.limit(0)).collect() == []
