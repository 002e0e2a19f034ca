"""Stretches of text that repeat themselves over and over, found by word frequency.

In a run of period ``q`` every word comes back ``q`` words later, so a word that
stands only once in a segment of text is in no run there, and splits the segment.
In the smaller segments more words stand alone. Ordinary prose soon falls to pieces
this way; what withstands is compared with itself at every distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import encoded, slices

MIN_WORDS = 12  # in a run, which holds its period twice at least

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the segments in which every word occurs twice at least."""
    left = np.arange(len(words))
    while len(left):
        segment = np.cumsum(np.diff(left, prepend=-2) > 1)
        _, at, counts = np.unique(segment * len(words) + words[left], return_inverse=True, return_counts=True)
        stays = (counts[at] > 1) & (np.bincount(segment)[segment] >= MIN_WORDS)
        if stays.all():
            starts = np.flatnonzero(np.diff(segment, prepend=0))
            yield from zip(left[starts].tolist(), (left[np.append(starts[1:], len(left)) - 1] + 1).tolist())
            return
        left = left[stays]


def _scan(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of a segment, by comparing it with itself at every lag.

    Words that match at a lag for long enough hold a whole block of half that length.
    Blocks are compared first, by hash, which leaves few lags to compare word by word.
    """
    n, known = len(words), set()
    powers = np.cumprod(np.full(n, FACTOR))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)))
    for lag in range(1, n // 2 + 1):
        least = max(lag, MIN_WORDS - lag)
        block = (least + 1) // 2
        here, there = sums[: n - lag + 1 : block], sums[lag::block]
        if not ((here[1:] - here[:-1]) * powers[lag - 1] == there[1:] - there[:-1]).any():
            continue
        breaks = np.concatenate(([-1], np.flatnonzero(words[lag:] != words[:-lag]), [n - lag]))
        for at in np.flatnonzero(np.diff(breaks) > least).tolist():
            start, end = int(breaks[at]) + 1, int(breaks[at + 1]) + lag
            # The same stretch at a smaller lag: this one is a multiple of its period.
            if (start, end) not in known:
                known.add((start, end))
                yield start, end - start, lag
        if (0, n) in known:
            return


def runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in ``words``, by start, then period."""
    numbers = defaultdict(count().__next__)
    coded = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return sorted((start + at, length, period) for start, end in _segments(coded) for at, length, period in _scan(coded[start:end]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text, and collapse each to its first period.

    A run is a stretch of at least twelve words in which words ``period`` places apart
    are the same, for the smallest such period; it holds its period at least twice and
    ends where the next word would break it. Words are separated by ASCII white space
    and compared as they are.

    Returns one row per input row: ``id_col``, ``n_words``, ``runs`` (``start``, the
    first word's number from 0 on, ``length`` and ``period``; by start, then period)
    and ``collapsed``, the words that are in no run after its first period, joined by
    single spaces.

    Null texts have no words. Rows that repeat an id or have none are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, found, kept = [], [], []
            for text in batch.column(1):
                words = encoded(text.as_py()).split()
                sizes.append(len(words))
                found.append(runs(words))
                if found[-1]:
                    stays = np.ones(len(words), bool)
                    for start, length, period in found[-1]:
                        stays[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(RUN)), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)
