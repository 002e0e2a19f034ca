"""The dataset manifest against a plain tree built level by level."""

from hashlib import sha256

import pytest

from marketlens.llm import merkle


def plain_digest(*values):
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + 3]).encode()).hexdigest() for i in range(0, len(last), 3)])
    return levels


def plain_path(levels, node):
    for level in levels[:-1]:
        first = node // 3 * 3
        yield level[first:node], level[node + 1 : first + 3]
        node //= 3


def plain_manifest(rows):
    groups = {}
    for doc, source, text, received in rows:
        order = (doc is not None, doc or 0, plain_digest(doc, text), plain_digest(doc, received))
        groups.setdefault(source, []).append((order, doc))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([order[2] for order, _ in sorted(groups[s], key=lambda g: g[0])]) for s in sources}
    dataset = plain_tree([trees[s][-1][0] for s in sources])
    for k, s in enumerate(sources):
        for i, (order, doc) in enumerate(sorted(groups[s], key=lambda g: g[0])):
            path = [*plain_path(trees[s], i), *plain_path(dataset, k)]
            node = order[3]
            for left, right in path:
                node = sha256("".join([*left, node, *right]).encode()).hexdigest()
            root = dataset[-1][0]
            yield doc, order[2], trees[s][-1][0], root, "".join(d for left, right in path for d in left + right), node, node == root


# Sizes around powers of three, a null and a non-ASCII group, null and repeated ids, null and empty texts.
ROWS = (
    [(i, "hot", f"text {i}", f"text {i}" if i % 4 else "changed") for i in range(100)]
    + [(i, f"g{n}", "é" * i, "é" * i) for n in (1, 2, 3, 4, 9, 10, 27, 28) for i in range(n)]
    + [(None, None, None, None), (7, None, "", None), (7, None, "", None), (7, None, "twice", "twice"), (None, "ü", "a", "a")]
)


@pytest.mark.parametrize("height", [2, 6])
def test_manifest_equals_a_plain_tree(spark, height):
    rows = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, source string, text string, received string, root string")
    found = merkle.manifest(rows, merkle.digest("doc_id", "text"), merkle.digest("doc_id", "received"), height=height)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_manifest(ROWS), key=repr)


def test_single_rows_and_empty_tables(spark):
    schema = "name string, kind int, text string"
    one = spark.createDataFrame([("only", 3, "x" * 100_000)], schema)
    leaf = merkle.digest("name", "text")
    row = merkle.manifest(one, leaf, leaf, "name", "kind").first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == "" and row.verified
    assert merkle.manifest(spark.createDataFrame([], schema), leaf, leaf, "name", "kind").collect() == []
