"""Exact, near and partial duplicates against brute force on small built tables."""

import re

import numpy as np
import pytest
import xxhash

from marketlens.llm import exact_dedup, simhash, substring_dedup
from marketlens.llm.components import components

SCHEMA = "doc_id long, text string, keep_id long, size string"
PASSAGE = " ".join(f"p{i}" for i in range(60))


def rows():
    """Made-up texts: copies, near copies, shared passages, repeats within a text, nulls and odd spaces."""
    long = " ".join(f"w{i % 97}x{i % 13}" for i in range(400))
    texts = [
        "one two  three", "one two three", "one\ttwo\nthree", "One two three", None, "", " ", " ", "x",
        long, long.replace("w5x5", "new", 1), long, long + " tail",
        "start " + PASSAGE, PASSAGE + " end", "other " + PASSAGE + " more words", PASSAGE[:100],
        "same " * 120, "same " * 70, "é ü " * 30,
    ]
    return [(i, t, -i, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN_BITS", 1)  # several rounds
    got = by_id(exact_dedup.exact_duplicates(docs))
    groups = {}
    for i, text, *_ in rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == want
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g[0] for g in groups.values()}


def test_exact_duplicates_of_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]


@pytest.mark.parametrize("operator", [exact_dedup.without_copies, simhash.one_per_group])
def test_one_row_of_each_group_stays_whatever_the_ids(spark, operator):
    rows = [(1, "a b c", 0), (1, "a b c", 0), (1, "d e f", 0), (2, "d e f", 1), (None, "g h i", 0), (None, "g h i", 0), (None, "a b c", 2), (3, None, 0)]
    got = operator(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert got.columns == ["doc_id", "text", "row"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], rows[2], rows[4], rows[7]], key=str)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    fps = {i: plain_fingerprint(t) for i, t, *_ in rows()}
    group = {i: i for i in fps}
    for _ in fps:
        group = {i: min(group[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 3) for i in fps}
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{fps[i]:016x}", group[i]) for i in fps}


def test_anchors_join_all_values_one_bit_apart():
    values = np.random.default_rng(3).integers(0, 2**31, 200, dtype=np.uint64)
    sent = [set(a[r == i].tolist()) for r, a in [simhash.anchors(values)] for i in range(len(values))]
    assert max(map(len, sent)) <= 16
    for bit in range(31):
        rows, anchors = simhash.anchors(values ^ np.uint64(1 << bit))
        for i, own in enumerate(sent):
            assert own & set(anchors[rows == i].tolist())


def test_components_of_chains_stars_and_void_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 60)] + [(59, 40), (70, 70), (None, 3), (5, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 40 for i in range(50, 60)}


def plain_removal(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][a : a + 50]), i)
    kept = {}
    for i, w in words.items():
        stays = [True] * len(w)
        for a in range(len(w) - 49):
            if first[tuple(w[a : a + 50])] < i:
                stays[a : a + 50] = [False] * 50
        kept[i] = (len(w), stays.count(False), " ".join(x for x, s in zip(w, stays, strict=True) if s))
    return kept


@pytest.mark.parametrize("bucket", [1, 1000])
def test_repeated_passages_match_brute_force(docs, monkeypatch, bucket):
    monkeypatch.setattr(substring_dedup, "BUCKET_STRINGS", bucket)
    got = by_id(substring_dedup.without_repeated_passages(docs))
    assert {i: (r.n_words, r.n_removed, r.kept_text) for i, r in got.items()} == plain_removal([r[:2] for r in rows()])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for operator in (exact_dedup.exact_duplicates, simhash.near_duplicates, substring_dedup.without_repeated_passages):
        assert operator(none).collect() == []
