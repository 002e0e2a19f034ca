"""Repeated passages, removed from all documents but the first, by super-k-mers.

A passage repeats if a window of fifty words does. Windows are grouped into
super-k-mers by their minimiser, which equal windows share:

1. Minimisers that occur in one document only are settled: nothing repeats there.
2. Super-k-mers that are equal as a whole repeat as a whole, but for the document
   with the smallest id.
3. Each distinct super-k-mer that shares its minimiser with others travels as one
   packed string to the minimiser's bucket. There, sorting its windows finds the
   first document of each.

Only steps for repeated minimisers carry text. A bucket in which very many strings
would meet is dissolved: its windows are compared one by one, by a grouping that
combines equal ones before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import encoded, slices, stored, whole_groups
from marketlens.llm.minimisers import WINDOW, rolling, super_kmers, word_hashes

BUCKET_STRINGS = 1000  # strings that meet in a bucket, at most


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Super-k-mers of every text: minimiser, hash of the whole, first window and number of windows."""
    for batch in slices(batches):
        rows, parts = [], []
        for i, text in enumerate(batch.column(1)):
            words = encoded(text.as_py()).split()
            keys, starts, sizes = super_kmers(words)
            if len(keys):
                # The windows' own hashes, summed in order, tell whole super-k-mers apart.
                windows = rolling(word_hashes(words), WINDOW)
                weights = np.arange(1, len(windows) + 1, dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64)
                whole = np.add.reduceat(windows * (2 * weights + np.uint64(1)), starts)
                parts.append((keys, whole, starts, sizes))
                rows.append(np.full(len(keys), i))
        if parts:
            keys, whole, starts, sizes = (np.concatenate(c) for c in zip(*parts, strict=True))
            columns = [batch.column(0).take(pa.array(np.concatenate(rows))), keys.view(np.int64), whole.view(np.int64), starts.astype(np.int32), sizes.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["id", "key", "whole", "start", "size"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted super-k-mers out of their texts: packed strings, or single windows' hashes for large buckets."""
    kinds = {"id": pa.int64(), "key": pa.int64(), "start": pa.int32(), "packed": pa.binary(), "window": pa.int64()}
    for batch in slices(batches):
        found = []
        for doc, text, wanted in zip(*batch.columns, strict=True):
            if not wanted.is_valid:
                continue
            words, doc = encoded(text.as_py()).split(), doc.as_py()
            for w in wanted.as_py():
                part = words[w["start"] : w["start"] + w["size"] + WINDOW - 1]
                if w["large"]:
                    windows = rolling(word_hashes(part), WINDOW).view(np.int64).tolist()
                    found += [(doc, w["key"], w["start"] + i, None, h) for i, h in enumerate(windows)]
                else:
                    found.append((doc, w["key"], w["start"], b" ".join(part), None))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds.values(), strict=True)], list(kinds))


def _sort_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of windows in each bucket that also stand in a document with a smaller id."""
    for frame in whole_groups(batches, ["key"]):
        hashes = [rolling(word_hashes(p.split()), WINDOW) for p in frame["packed"]]
        sizes = np.array([len(h) for h in hashes])
        row = np.repeat(np.arange(len(frame)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + frame["start"].to_numpy()[row]
        window = np.concatenate(hashes)
        doc, key = frame["id"].to_numpy()[row], frame["key"].to_numpy()[row]
        order = np.lexsort((doc, window, key))
        doc, key, window, place = doc[order], key[order], window[order], place[order]
        new = np.flatnonzero(np.r_[True, (window[1:] != window[:-1]) | (key[1:] != key[:-1])][: len(doc)])
        first = np.repeat(doc[new], np.diff(np.r_[new, len(doc)]))
        repeated = doc > first
        doc, place = doc[repeated], place[repeated]
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)][: len(doc)])
        ends = np.r_[starts[1:], len(doc)][: len(starts)] - 1
        yield pd.DataFrame({"id": doc[starts], "start": place[starts].astype(np.int32), "end": (place[ends] + WINDOW).astype(np.int32)})


def _remove(id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = encoded(text.as_py()).split()
                sizes.append(len(words))
                if spans.is_valid:
                    stays = np.ones(len(words), bool)
                    for span in spans.as_py():
                        stays[span["start"] : span["end"]] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_removed", "kept_text"])

    return run


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a window of fifty words that also stands in a document with a smaller id.

    Ids are integers. Words are separated by ASCII white space and compared as
    they are. Windows are judged on the texts as given, not on what is left.
    Returns one row per input row: ``id_col``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay, joined by single spaces.

    Null texts have no words. A passage that repeats within one document only
    stays. Rows that repeat an id and its text count as one document and share
    their result; rows with a null id are neither compared nor changed.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    segments = stored(
        texts.where("id is not null").mapInArrow(_segments, "id long, key long, whole long, start int, size int"), "substring_dedup/segments"
    )
    keys = segments.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    shared = stored(segments.join(stored(keys, "substring_dedup/keys"), "key", "left_semi"), "substring_dedup/shared")
    strings = stored(shared.groupBy("key", "whole").agg(F.min("id").alias("first")), "substring_dedup/strings")
    # Buckets in which different strings meet.
    buckets = strings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(buckets.select("key", (F.col("n") > BUCKET_STRINGS).alias("large")), "substring_dedup/buckets")

    placed = stored(shared.join(strings, ["key", "whole"]), "substring_dedup/placed")
    whole = placed.where("id > first").select("id", "start", (F.col("start") + F.col("size") + WINDOW - 1).alias("end"))
    wanted = placed.where("id = first").join(buckets, "key")
    wanted = stored(
        wanted.groupBy("id").agg(F.collect_list(F.struct("key", "large", "start", "size")).alias("wanted")), "substring_dedup/wanted"
    )
    packed = texts.join(wanted, "id", "left").mapInArrow(_pack, "id long, key long, start int, packed binary, window long")
    packed = stored(packed, "substring_dedup/packed")
    strings = packed.where("packed is not null").repartition("key").sortWithinPartitions("key")
    partial = strings.select("id", "key", "start", "packed").mapInPandas(_sort_windows, "id long, start int, end int")
    windows = packed.where("window is not null")
    firsts = stored(windows.groupBy("key", "window").agg(F.min("id").alias("first")), "substring_dedup/firsts")
    single = windows.join(firsts, ["key", "window"]).where("id > first").select("id", "start", (F.col("start") + WINDOW).alias("end"))
    spans = whole.union(partial).union(single).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = texts.join(spans, "id", "left").mapInArrow(_remove(id_col), f"`{id_col}` long, n_words long, n_removed long, kept_text string")
    return found.withColumn(id_col, F.col(id_col).cast(docs.schema[id_col].dataType))
