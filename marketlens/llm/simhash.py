"""Near-duplicates by SimHash fingerprints and anchor points of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of their upper or of their lower half. Each half has 31 of its bits covered
by the perfect Hamming code: every value lies within one bit (the covering
radius) of one code word, its anchor. A value within one bit of it then lies
within two bits of that anchor. So each fingerprint is sent to all anchors
within two bits, 16 per half at most, and is compared with what it meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import LOWER_BYTES, encoded, first_of_each, numbered, slices, stored, whole_groups
from marketlens.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3  # the anchors are laid out for this distance
SEED = 42

_BITS = 31
_POSITIONS = np.arange(1, _BITS + 1, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if over half the hashes set it."""
    words = encoded(text).translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_digest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.frombuffer(b"".join([digest(joined[s:e], SEED) for s, e in spans]), np.uint8)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        counts += np.unpackbits(hashes[8 * at : 8 * (at + 65536)].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fp``, the fingerprint as a signed 64-bit number, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(run, f"id {id_type}, fp long")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the code words within two bits of each 31-bit value in ``half``."""
    syndrome = np.zeros(len(half), np.uint64)
    for p in _POSITIONS:
        syndrome ^= p * ((half >> (p - np.uint64(1))) & np.uint64(1))
    bit = lambda p: np.where(p > 0, np.uint64(1) << (np.maximum(p, 1) - np.uint64(1)), 0).astype(np.uint64)
    rows, found = [np.arange(len(half))], [half ^ bit(syndrome)]
    for p in _POSITIONS:  # flipping p and q gives a code word if p xor q is the syndrome
        q = syndrome ^ p
        at = np.flatnonzero((syndrome > 0) & (q > p))
        rows.append(at)
        found.append(half[at] ^ bit(np.full(len(at), p)) ^ bit(q[at]))
    return np.concatenate(rows), np.concatenate(found)


def _send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fps = batch["fp"].to_numpy().view(np.uint64)
        for side in (0, 1):
            rows, found = anchors((fps >> np.uint64(32 * side)) & np.uint64(2**_BITS - 1))
            yield pd.DataFrame({"anchor": (found | np.uint64(side << _BITS)).view(np.int64), "fp": batch["fp"].to_numpy()[rows], "id": batch["id"].to_numpy()[rows]})


def linked(fps: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Groups of two and more positions in ``fps`` that chains of links join."""
    left = np.arange(len(fps))
    while len(left) > 1:
        group, queue, left = [left[0]], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(fps[left] ^ fps[queue.pop()]) <= max_bits
            if near.any():
                group.extend(left[near])
                queue.extend(left[near])
                left = left[~near]
        if len(group) > 1:
            yield np.array(group)


def _meet(max_bits: int):
    """Compare the fingerprints at each anchor; a group of linked ones gives a star of links."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["anchor"]):
            anchor, fps, ids = frame["anchor"].to_numpy(), frame["fp"].to_numpy().view(np.uint64), frame["id"].to_numpy()
            starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            sizes = np.diff(np.r_[starts, len(anchor)])
            two = starts[sizes == 2]
            two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= max_bits]
            a, b = [ids[two]], [ids[two + 1]]
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                for group in linked(fps[s : s + n], max_bits):
                    members = ids[s + group]
                    b.append(members[members != members.min()])
                    a.append(np.full(len(b[-1]), members.min()))
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Join rows whose fingerprints differ in at most ``max_bits`` (0 to 3) bits, directly or by a chain.

    Ids are integers. Returns one row per input row: ``id_col``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest id of its group.

    Texts are lower-cased in A-Z. A text with fewer words than a shingle is one
    shingle; a null or empty text has fingerprint zero, which links like any
    other. Rows that repeat an id keep their own fingerprints. Rows with a null
    id take part in no group but that of their own fingerprint.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash/fingerprints")
    # Copies share a fingerprint: from here on, one row stands for each distinct one.
    distinct = stored(rows.groupBy("fp").agg(F.min("id").cast("long").alias("id")), "simhash/distinct")
    met = (
        distinct.where("id is not null")
        .mapInPandas(_send, "anchor long, fp long, id long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_meet(max_bits), "a long, b long")
    )
    groups = components(met)
    named = stored(
        distinct.join(groups, distinct["id"] == groups["node"], "left").select("fp", F.coalesce("component", "id").alias("component_id")),
        "simhash/components",
    )
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near-duplicates keeps one.

    That is the row with the smallest id, and the first of several with that id; a
    null id comes last. Ids may repeat: rows are told apart by themselves.
    """
    rows, row = numbered(docs, "simhash/rows")
    groups = near_duplicates(rows, row, text_col, shingle_words, max_bits).select(row, F.col("component_id").alias("group"))
    return first_of_each(rows, row, groups, id_col, "simhash")
