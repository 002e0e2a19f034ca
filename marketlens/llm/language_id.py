"""Language identification with a Bloom filter of language bitmasks.

The filter is bit-sliced: each slot holds one bit per language, so that a single
look-up returns all languages that contain an n-gram. An n-gram belongs to the
languages in which it is about as frequent as where it is most frequent. For a
text, the n-grams of each language are counted, and the number that a filter so
full would report by chance is taken off. The largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import slices

TRAINING_DOCS = 2000  # per language, about; predictions cover all rows
SLOT_BITS = 20
UNDETERMINED = "und"

MIN_COUNT = 3  # times an n-gram occurs in a language's sample, at least
MIN_RATIO = 0.3  # of its highest frequency in any language, at least

LETTER = regex.compile(r"\p{L}")
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))
# ASCII letters and the bytes of other characters stay; all else separates words.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of lower-cased ``texts``, spaces included, and where each text's begin."""
    data = [b" " + b" ".join(t.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b"    " for t in texts]
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    grams = joined[:-3] | joined[1:-2] << 8 | joined[2:-1] << 16 | joined[3:] << 24
    ends = np.cumsum([len(d) for d in data])
    return grams, np.concatenate(([0], ends[:-1])).astype(np.int64)


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The filter's slots of every n-gram, one array per hash function."""
    mixed = grams ^ grams >> np.uint32(15)
    return [mixed * f >> np.uint32(32 - SLOT_BITS) for f in _FACTORS]


@dataclass(frozen=True)
class Model:
    """Languages and their filter: rows of slots, each row for 64 languages."""

    languages: list[str]
    masks: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of every text and its share of all languages' n-grams."""
        grams, starts = ngrams(texts)
        at = slots(grams)
        blank = 0x20202020
        sizes = np.add.reduceat((grams != blank).astype(np.int64), starts)
        counts = np.zeros((len(self.languages), len(texts)))
        for row, masks in enumerate(self.masks):
            found = np.where(grams == blank, 0, masks[at[0]] & masks[at[1]]).astype(np.uint64)
            for i in range(64 * row, min(64 * row + 64, len(self.languages))):
                bit = np.uint64(i % 64)
                hits = np.add.reduceat((found >> bit & np.uint64(1)).astype(np.int64), starts)
                chance = float((masks >> bit & np.uint64(1)).mean()) ** len(at)
                counts[i] = np.maximum(0, hits - chance * sizes) / (1 - chance)
        best, total = counts.argmax(axis=0), counts.sum(axis=0)
        return best, counts.max(axis=0) / np.maximum(total, 1e-12)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", about: int = TRAINING_DOCS) -> Model:
    """Fill a filter from ``about`` so many texts of each language, or all if it has fewer, drawn by a hash of their ids.

    Rows with a null text or language are left out.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    drawn = F.pmod(F.xxhash64("id"), F.lit(2**31)) * F.col("size") < float(about * 2**31)
    sample = known.join(F.broadcast(sizes), "lang").where(drawn)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs = np.array(batch.column(1).to_pylist())
            texts = np.array(batch.column(0).to_pylist(), object)
            for lang in np.unique(langs):
                grams, n = np.unique(ngrams(texts[langs == lang].tolist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= MIN_COUNT).toPandas()
    languages = sorted(rows["lang"].unique())
    masks = np.zeros((max(1, -(-len(languages) // 64)), 2**SLOT_BITS), np.uint64)
    rows["share"] = rows["n"] / rows.groupby("lang")["n"].transform("sum")
    rows = rows[rows["share"] >= MIN_RATIO * rows.groupby("gram")["share"].transform("max")]
    for i, lang in enumerate(languages):
        grams = rows.loc[rows["lang"] == lang, "gram"].to_numpy().astype(np.uint32)
        for at in slots(grams):
            masks[i // 64, at] |= np.uint64(1) << np.uint64(i % 64)
    return Model(languages, masks)


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every text.

    Returns one row per input row: ``id_col``, ``lang_pred`` and ``score`` (0 to 1,
    the language's share of the n-grams found). A text that is null or has no
    letter is ``und`` with score 0, as are all texts if nothing was learned. Of
    equal shares, the alphabetically first language wins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            readable = [i for i, t in enumerate(texts) if LETTER.search(t)]
            if readable and model.languages:
                best, share = model.predict([texts[i] for i in readable])
                scores[readable] = share
                for i, b in zip(readable, best, strict=True):
                    names[i] = model.languages[b]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")
