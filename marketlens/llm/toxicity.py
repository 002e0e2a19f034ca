"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels are known per document only. A sentence with evidence words scores by a
logistic function of their weights, one without scores zero, and a document is
toxic unless all of its sentences are clean (noisy-or). Fitting the documents'
labels therefore also tells which sentences offend.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import WORD_BYTES, encoded, slices

# Labelled documents to fit on, at most; scoring covers all rows.
MAX_TRAINING_DOCS = 6000
TOXIC = 0.5  # the score from which on a document counts as toxic
MIN_DOCS = 3  # labelled documents that hold an evidence word, at least
MIN_DEVIATIONS = 5.0  # by which toxic documents among them exceed the expected number
# A sentence's logit before its evidence counts: a word must earn its weight.
BIAS = -4.0

# As for alphanumeric words, but the ends of sentences and lines become line feeds.
SENTENCE_BYTES = bytes(10 if c in b".!?\n\r" else WORD_BYTES[c] for c in range(256))


@dataclass(frozen=True)
class Model:
    """Evidence words with their weights, and a document's score without evidence."""

    weights: dict[bytes, float]
    leak: float

    def score(self, text: str | None) -> tuple[float, list[tuple[str, float]]]:
        """Score of a document and the sentences that offend, with their scores."""
        data = encoded(text)
        plain = data.translate(SENTENCE_BYTES)
        clean, offending = 1 - self.leak, []
        if not self.weights.keys().isdisjoint(plain.split()):
            start = 0
            for sentence in plain.split(b"\n"):
                found = self.weights.keys() & set(sentence.split())
                if found:
                    p = 1 / (1 + np.exp(-BIAS - sum(self.weights[w] for w in found)))
                    clean *= 1 - p
                    if p >= 0.5:
                        offending.append((data[start : start + len(sentence) + 1].decode("utf-8", "replace").strip(), float(p)))
                start += len(sentence) + 1
        return float(1 - clean), offending


def evidence_words(texts: list[bytes], toxic: np.ndarray) -> list[bytes]:
    """Words that toxic documents hold far more often than their share of the documents explains."""
    docs, hits = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = set(text.split())
        docs.update(words)
        if label:
            hits.update(words)
    share = toxic.mean() if len(toxic) else 0
    deviations = {w: (k - docs[w] * share) / np.sqrt(docs[w] * share * (1 - share)) for w, k in hits.items() if docs[w] >= MIN_DOCS and share < 1}
    strong = sorted((-z, w) for w, z in deviations.items() if z >= MIN_DEVIATIONS)
    return [w for _, w in strong]


def fit(rows: list[tuple[str | None, int]], steps: int = 400, rate: float = 0.1, decay: float = 3e-5) -> Model:
    """Fit a model to texts labelled 1 (toxic) or 0 by gradient steps on the noisy-or likelihood."""
    texts = [encoded(t).translate(SENTENCE_BYTES) for t, _ in rows]
    toxic = np.array([y for _, y in rows], float)
    words = evidence_words(texts, toxic)
    number = {w: i for i, w in enumerate(words)}
    doc, sentence, word = [], [], []
    for d, text in enumerate(texts):
        if number.keys().isdisjoint(text.split()):
            continue
        for part in text.split(b"\n"):
            if found := number.keys() & set(part.split()):
                sentence += [len(doc)] * len(found)
                word += [number[w] for w in found]
                doc.append(d)
    doc, sentence, word = (np.array(x, int) for x in (doc, sentence, word))
    theta = np.r_[np.full(len(words), 1.0), -4.0]  # the weights, and the leak's logit
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    for step in range(1, steps + 1):
        p = sigmoid(BIAS + np.bincount(sentence, theta[word], len(doc)))
        leak = sigmoid(theta[-1])
        clean = (1 - leak) * np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(rows)))
        # Slope of the loss by the logit of any one cause of a document, over its score.
        slope = np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        by_sentence = slope[doc] * p
        gradient = np.r_[np.bincount(word, by_sentence[sentence], len(words)), (slope * leak).sum()]
        gradient = gradient / max(1, len(rows)) + decay * np.r_[theta[:-1], 0]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(dict(zip(words, theta[:-1].tolist(), strict=True)), float(sigmoid(theta[-1])))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_docs: int = MAX_TRAINING_DOCS
) -> Model:
    """Fit a model to ``max_docs`` labelled documents at most, drawn by a hash of their ids.

    Rows of ``labels`` with a null id or label are left out. Without any toxic
    label, every document scores near zero.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64(id_col), id_col).limit(max_docs)
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(drawn), id_col)
    return fit([(r.text, r.label) for r in rows.select("text", "label").toLocalIterator()])


def toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text and name the sentences that offend.

    Returns one row per input row: ``id_col``, ``score`` (0 to 1) and
    ``offending``, an array of sentences with their own scores. Null and empty
    texts get the score of a text without evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        for batch in slices(batches):
            scored = [model.score(t.as_py()) for t in batch.column(1)]
            offending = [[{"sentence": s, "score": p} for s, p in found] for _, found in scored]
            columns = [batch.column(0), pa.array([s for s, _ in scored], pa.float64()), pa.array(offending, kind)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "score", "offending"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, score double, offending array<struct<sentence: string, score: double>>"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``TOXIC``, decided where they are read."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([model.score(t.as_py())[0] < TOXIC for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
