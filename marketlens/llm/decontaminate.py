"""Benchmark passages in documents, by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document that
holds a window holds all of its words, so the necessary prefix of a window is
one word: its rarest in the corpus. Only places of these words are candidates.
The word's place in the window fixes where the window would start, which must
leave room for all of it in the document; the words around are then compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import alnum_words, numbered, slices, stored

WINDOW_WORDS = 13
BLOCK_WORDS = 1_000_000  # words of benchmark text that the tasks hold at once
LEAST_SHARE = 20  # contaminated: one word in so many, at least, lies in a window

Item = tuple[str | None, list[bytes]]


def blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[Item]]:
    """The benchmark's items and their words, in blocks of about ``block_words`` words."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = alnum_words(text)
        if words:
            block.append((item_id, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_counts(docs: DataFrame, text_col: str, items: list[Item]) -> dict[bytes, int]:
    """Number of documents that hold each word of ``items``."""
    asked = frozenset(w for _, words in items for w in words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in batch.column(0):
                counts.update(asked.intersection(alnum_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(w): n for w, n in counted.collect()}


def prefix_index(items: list[Item], counts: dict[bytes, int], window_words: int) -> dict[bytes, list[tuple[int, int, int, int]]]:
    """Places of each window's rarest word: word -> (item, place, first and last window start it stands for)."""
    index = defaultdict(list)
    for i, (_, words) in enumerate(items):
        size = min(window_words, len(words))
        places: dict[int, list[int]] = defaultdict(list)
        for start in range(len(words) - size + 1):
            places[min(range(start, start + size), key=lambda p: (counts.get(words[p], 0), words[p], p))].append(start)
        for place, starts in places.items():
            index[words[place]].append((i, place, starts[0], starts[-1]))
    return dict(index)


def find_windows(words: list[bytes], items: list[Item], index: dict, window_words: int) -> tuple[set[int], set[int]]:
    """Places in ``words`` that lie in a window, and the items with such windows."""
    hits: set[int] = set()
    found: set[int] = set()
    candidates = index.keys() & set(words)
    if not candidates:
        return hits, found
    for at, word in enumerate(words):
        if word not in candidates:
            continue
        for item, place, first, last in index[word]:
            wanted, shift = items[item][1], at - place
            size = min(window_words, len(wanted))
            # Windows must start within the document and end within it.
            low, high = max(first, -shift), min(last, len(words) - size - shift)
            if low > high:
                continue
            left, right = place, place + 1  # the equal words around the place
            while left > low and words[left - 1 + shift] == wanted[left - 1]:
                left -= 1
            while right < high + size and words[right + shift] == wanted[right]:
                right += 1
            if right - size >= left:
                hits.update(range(left + shift, right + shift))
                found.add(item)
    return hits, found


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Words of each document that lie in a window of ``window_words`` words of a benchmark item.

    An item with fewer words is one window; one without words has none. Returns
    one row per input row: ``id_col``, ``n_words``, ``n_hit``, ``items`` (sorted
    ids of the items found, as strings) and ``contaminated``.

    Null texts have no words. Items with a null id count for the hits but are not
    named. Ids of documents may be null or repeat, and either table may be empty.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = list(blocks(benchmark, item_id_col, item_text_col, block_words)) or [[]]
    if len(parts) > 1:  # what the blocks find in a row is put together by the row's number
        docs, _ = numbered(docs, "decontaminate/rows")
    else:
        docs = docs.withColumn("row", F.lit(0).cast("long"))
    id_type = docs.schema["id"].dataType.simpleString()

    def scan(items: list[Item]) -> DataFrame:
        index = prefix_index(items, word_counts(docs, "text", items) if items else {}, window_words)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                sizes, hits, names = [], [], []
                for text in batch.column(1):
                    words = alnum_words(text.as_py())
                    places, found = find_windows(words, items, index, window_words)
                    sizes.append(len(words))
                    hits.append(sorted(places))
                    names.append(sorted({items[i][0] for i in found if items[i][0] is not None}))
                columns = [pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["id", "row", "n_words", "hits", "items"])

        return docs.mapInArrow(run, f"id {id_type}, row long, n_words long, hits array<int>, items array<string>")

    found = reduce(DataFrame.union, map(scan, parts))
    if len(parts) > 1:
        merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items")]
        found = found.groupBy("row", "id", "n_words").agg(*merged)
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.array_sort("items").alias("items"),
        ((n_hit > 0) & (LEAST_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``contamination`` leaves clean; their ids play no part."""
    rows, row = numbered(docs, "decontaminate/documents")
    found = contamination(rows, benchmark, row, text_col)
    rejected = stored(found.where("contaminated").select(row), "decontaminate/rejected")
    return rows.join(rejected, row, "left_anti").drop(row)
