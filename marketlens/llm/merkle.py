"""A Merkle manifest of a dataset: digests that prove every row's place in the whole.

The rows of a group, in order, are the leaves of its tree; the roots of all groups
are the leaves of the dataset's tree. Every three neighbouring nodes hash into their
parent. A parent keeps a copy of its hash state before each child, so a child can be
replaced without hashing again what stands to its left.

Trees are built in pieces of bounded size: stretches of neighbouring nodes, each of
which becomes a single node of the next round. What leads from a stretch up to the
root is found once and shared by all its rows, so no task ever holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import slices, stored

ARITY = 3
HEIGHT = 6  # levels that are built in one piece
PATH = "array<struct<left: binary, right: binary>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values as text, each behind its length in bytes; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Stretch:
    """The subtree over neighbouring nodes, as hash states and siblings of every child."""

    def __init__(self, nodes: list[bytes], height: int):
        self.levels = []
        for _ in range(height):
            children, parents = [], []
            for first in range(0, len(nodes), ARITY):
                run = nodes[first : first + ARITY]
                state = sha256()
                for i, child in enumerate(run):
                    children.append((state.copy(), b"".join(run[:i]), b"".join(run[i + 1 :])))
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(children)
            nodes = parents
        self.top = nodes[0]

    def path(self, node: int) -> list[tuple]:
        """State before a node and each of its ancestors, and the siblings left and right of them."""
        found = []
        for children in self.levels:
            found.append(children[node])
            node //= ARITY
        return found


def fold(node: bytes, path: list[tuple]) -> bytes:
    """Digest at the end of ``path`` once ``node`` stands at its start."""
    for before, _, right in path:
        state = before.copy()
        state.update(node + right)
        node = state.hexdigest().encode()
    return node


def _height(nodes: int, most: int) -> int:
    """Levels above ``nodes`` nodes until one is left, ``most`` at most."""
    height = 0
    while height < most and ARITY**height < nodes:
        height += 1
    return height


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of a row in its tree from 0 on, and ``n``, the tree's size.

    Rows are sorted by range, so that one tree may span many tasks. Each task's rows
    of a tree follow those of the tasks before it.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(placed.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "merkle/placed")
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", "first", F.sum("rows").over(tree).alias("n"), (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("before"))
    return placed.join(parts, ["tree", "part"]).withColumn("at", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "first", "before")


def _stretches(nodes: DataFrame, height: int) -> DataFrame:
    """One row per stretch of neighbouring nodes; its ``at`` is its place among the tree's stretches."""
    span = ARITY**height
    values = [c for c in nodes.columns if c not in ("tree", "n", "at")]
    found = nodes.groupBy("tree", F.floor(F.col("at") / span).alias("stretch")).agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", *values))).alias("nodes")
    )
    return stored(found.withColumnRenamed("stretch", "at"), "merkle/stretches")


def _column(nodes: pa.ListScalar, name: str) -> pa.Array:
    """A field of the structs in a list."""
    return pa.RecordBatch.from_struct_array(nodes.values).column(name)


def _above(stretches: DataFrame, height: int) -> DataFrame:
    """For every stretch, the ``path`` from its top node to the ``root`` of its tree."""

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                Stretch(_column(nodes, "node").to_pylist(), _height(n.as_py(), height)).top
                for n, nodes in zip(batch.column("n"), batch.column("nodes"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("at"), batch.column("n"), pa.array(found, pa.binary())], ["tree", "at", "n", "node"])

    tops = stretches.mapInArrow(top, "tree string, at long, n long, node binary")
    tops = stored(tops.withColumn("n", F.ceil(F.col("n") / ARITY**height)), "merkle/tops")
    if tops.where("n > 1").isEmpty():
        return tops.select("tree", "at", F.array().cast(PATH).alias("path"), F.col("node").alias("root"))
    return _paths(_stretches(tops, height), height)


def _paths(stretches: DataFrame, height: int) -> DataFrame:
    """For every node of the stretches, the ``path`` to the ``root`` of its tree."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("path", pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))), ("root", pa.binary())])
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            stretch = Stretch([node["node"] for node in row["nodes"]], _height(row["n"], height))
            paths = [[{"left": left, "right": right} for _, left, right in stretch.path(i)] + row["path"] for i in range(len(row["nodes"]))]
            found = [{"tree": row["tree"], "at": node["at"], "path": path, "root": row["root"]} for node, path in zip(row["nodes"], paths, strict=True)]
            yield pa.RecordBatch.from_pylist(found, schema)

    return stretches.join(_above(stretches, height), ["tree", "at"]).mapInArrow(extend, f"tree string, at long, path {PATH}, root binary")


def manifest(rows: DataFrame, leaf: Column, received: Column, id_col: str = "doc_id", group_col: str = "source", height: int = HEIGHT) -> DataFrame:
    """Place every row in the dataset's tree and check a received copy of it against the root.

    ``leaf`` is the digest of a row as published, ``received`` that of the copy to
    check; ``digest`` makes both. Rows are ordered by ``id_col`` in their group, and
    groups by ``group_col`` as text, bytewise, null first.

    Returns one row per input row: ``id_col``, ``leaf``, ``subroot`` (the group's
    root), ``root``, ``proof`` (the digests of all siblings on the way to the root,
    64 characters each), ``folded_root`` (the root that the received copy leads to)
    and ``verified``, which tells whether that is the root.

    Null ids come first. Rows that repeat an id are ordered by their digests, and each
    is a leaf of its own. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.cast("binary").alias("node"), received.cast("binary").alias("received"))
    leaves = _stretches(_numbered(stored(leaves, "merkle/leaves"), ["id", "node", "received"]), height)
    above = stored(_above(leaves, height), "merkle/groups")

    groups = above.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("node"))
    groups = _numbered(groups, ["group"])
    dataset = _paths(_stretches(groups.select("tree", "n", "at", "node"), height), height)
    dataset = dataset.join(groups.select("at", "group"), "at").select(F.col("group").alias("tree"), F.col("path").alias("dataset_path"), F.col("root").alias("dataset_root"))
    above = above.join(dataset, "tree").select("tree", "at", F.concat("path", "dataset_path").alias("path"), F.col("root").alias("subroot"), F.col("dataset_root").alias("root"))

    names = [id_col, "leaf", "subroot", "root", "proof", "folded_root"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            n, nodes, above, subroot, root = (batch.column(c)[0] for c in ("n", "nodes", "path", "subroot", "root"))
            published = _column(nodes, "node")
            stretch = Stretch(published.to_pylist(), _height(n.as_py(), height))
            upper = [(sha256(step["left"]), step["left"], step["right"]) for step in above.as_py()]
            upper_proof = b"".join(left + right for _, left, right in upper)
            proofs, folded = [], []
            for i, node in enumerate(_column(nodes, "received").to_pylist()):
                path = stretch.path(i)
                proofs.append(b"".join([left + right for _, left, right in path]) + upper_proof)
                folded.append(fold(fold(node, path), upper))
            columns = [published, [subroot.as_py()] * len(published), [root.as_py()] * len(published), proofs, folded]
            texts = [(c if isinstance(c, pa.Array) else pa.array(c, pa.binary())).cast(pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([_column(nodes, "id"), *texts], names)

    id_type = rows.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, " + ", ".join(f"{name} string" for name in names[1:])
    checked = leaves.join(above, ["tree", "at"]).select("n", "nodes", "path", "subroot", "root").mapInArrow(check, schema)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
