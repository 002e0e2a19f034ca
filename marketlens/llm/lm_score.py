"""Log-probability and perplexity of documents under a model of the whole corpus.

Two models are learned from the training documents: token counts, for a smoothed
unigram baseline, and a hierarchical Pitman-Yor model of the text's bytes. The
vocabulary and the byte model grow with the corpus, so they are never sent to every
task. Documents are packed into runs of bounded size; each run lists its own distinct
words and distinct grams (a byte and the context before it) with their training counts.
The lists of all runs make up the models, which are kept in parts, and each run receives
the counts and probabilities of just what it listed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import pitman_yor as py
from marketlens.llm.common import LOWER_BYTES, encoded, slices, stored

RUN_BYTES = 16_000_000  # text in a run, at most, unless a single one is longer
HELD_BYTES = 2_000_000  # text whose grams are sorted at once
TOP = 2  # bytes of the longest contexts that are seated on the driver
GROUP_GRAMS = 50_000  # distinct grams that are seated together, on average
STEPS = 2000  # to which a log10 probability is rounded, in one
TEXTS = 30  # scored at once, so that arrays stay in the processor's cache
END = b""  # the end of a text counts as a token of its own
FACTOR, OTHER_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def tokens(text: str | None) -> list[bytes]:
    """Words of ``text``, lower-cased in A-Z, and its end."""
    return [*encoded(text).translate(LOWER_BYTES).split(), END]


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - 2**63


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put neighbouring documents into runs: their ids, and their words in one compressed block, a line for each text."""
    task, number, size, held = TaskContext.get().partitionId(), 0, 0, []

    def packed() -> pa.RecordBatch:
        ids, texts, held_out = zip(*held, strict=True)
        columns = [pa.array([task * 2**32 + number]), pa.array([ids], pa.list_(kind)), pa.array([held_out]), pa.array([zstandard.compress(b"\n".join(texts))])]
        return pa.RecordBatch.from_arrays(columns, ["run", "ids", "held_out", "texts"])

    for batch in slices(batches):
        kind = batch.column(0).type
        for doc, text, held_out in zip(*batch.columns, strict=True):
            plain = b" ".join(tokens(text.as_py())[:-1])
            if held and size + len(plain) > RUN_BYTES:
                yield packed()
                number, size, held = number + 1, 0, []
            held.append((doc.as_py(), plain, held_out.as_py() is not False))
            size += len(plain)
    if held:
        yield packed()


def _texts(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(b"\n")


def _distinct(texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of ``texts``, sorted, and how often each occurs."""
    found, held, size = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > HELD_BYTES:
            found.append(np.unique(py.grams(held), return_counts=True))
            held, size = [], 0
    found.append(np.unique(py.grams(held), return_counts=True))
    return _merged(found)


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    keys, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _packed(values: np.ndarray) -> bytes:
    """Integers, compressed: their lowest bytes first, then the next ones, as high bytes are much alike."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").reshape(-1)


def _sorted(data: bytes) -> np.ndarray:
    """Keys that were packed as differences."""
    return np.cumsum(_unpacked(data))


def _part(keys: np.ndarray, parts: int, is_word: bool) -> np.ndarray:
    """Part of the model, 0 to ``parts`` - 1, that has each key. Keys close to each other share one, so their differences are small."""
    spread = keys.view(np.uint64) if is_word else (keys >> 24).view(np.uint64) * FACTOR
    return ((spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _by_part(keys: np.ndarray, parts: int, is_word: bool) -> dict[int, np.ndarray]:
    """Places of the keys that each part has."""
    part = _part(keys, parts, is_word)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return {p: order[a:b] for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b}


def _words(texts: list[bytes], held_out: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct tokens of a run, and their training counts."""
    words: Counter[bytes] = Counter()
    for text, held in zip(texts, held_out, strict=True):
        found = (*text.split(), END)
        words.update(dict.fromkeys(found, 0) if held else found)
    return _merged([(np.fromiter(map(_hash, words), np.int64, len(words)), np.fromiter(words.values(), np.int64, len(words)))])


def _grams(texts: list[bytes], held_out: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams of a run, and their training counts."""
    unseen = _distinct(text for text, held in zip(texts, held_out, strict=True) if held)[0]
    return _merged([_distinct(text for text, held in zip(texts, held_out, strict=True) if not held), (unseen, np.zeros(len(unseen), np.int64))])


KINDS = {True: _words, False: _grams}


def _ask(parts: int):
    """Distinct words and grams of each run with their training counts: a row for each part of the model and kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            texts = _texts(row["texts"])
            for is_word, distinct in KINDS.items():
                keys, counts = distinct(texts, row["held_out"])
                found = [
                    {"run": row["run"], "part": part, "is_word": is_word, "keys": _packed(np.diff(keys[at], prepend=0)), "counts": _packed(counts[at])}
                    for part, at in _by_part(keys, parts, is_word).items()
                ]
                yield pa.RecordBatch.from_pylist(found)

    return run


class _Counts(dict):
    """Training count of every word of a run, looked up by hash when first asked for."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self.hashes, self.counts = hashes, counts

    def __missing__(self, word: bytes) -> int:
        key = _hash(word)
        at = int(np.searchsorted(self.hashes, key))
        self[word] = n = int(self.counts[at]) if at < len(self.hashes) and self.hashes[at] == key else 0
        return n


class _Probabilities:
    """Log10 probability of every gram of a run.

    A gram's slot in the first table holds its probability, unless others share it;
    those have slots of their own in the second, and what shares one there is searched.
    """

    def __init__(self, grams: np.ndarray, log10: np.ndarray):
        self.grams, self.log10, self.tables = grams, log10, []
        self.shift = np.uint64(63 - len(grams).bit_length())
        left = np.arange(len(grams), dtype=np.int32)
        for factor in (FACTOR, OTHER_FACTOR):
            slots = self._slots(grams[left], factor)
            last = np.zeros(2 ** (64 - int(self.shift)), np.int32)
            last[slots] = left
            table = np.full(len(last), np.nan, np.float32)
            table[slots] = log10[left]
            table[slots[last[slots] != left]] = np.nan
            self.tables.append((factor, table))
            left = left[np.isnan(table[slots])]

    def _slots(self, grams: np.ndarray, factor: np.uint64) -> np.ndarray:
        return (grams.view(np.uint64) * factor >> self.shift).view(np.int64)

    def of(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of each text and its end."""
        grams = py.grams(texts)
        (factor, table), (other_factor, other_table) = self.tables
        found = table[self._slots(grams, factor)]
        left = np.flatnonzero(np.isnan(found))
        found[left] = other_table[self._slots(grams[left], other_factor)]
        left = left[np.isnan(found[left])]
        found[left] = self.log10[np.searchsorted(self.grams, grams[left])]
        sizes = np.array([len(t) + 1 for t in texts])
        return np.add.reduceat(found.astype(np.float64), np.cumsum(sizes) - sizes)


def _total(rows: pa.Table) -> pa.Table:
    """Training counts of one kind of keys in a part of the model, summed over all runs."""
    keys, counts = _merged([(_sorted(k.as_py()), _unpacked(n.as_py())) for k, n in zip(rows["keys"], rows["counts"], strict=True)])
    return pa.table({"part": pa.array([rows["part"][0].as_py()] * len(keys), pa.int64()), "is_word": pa.array([rows["is_word"][0].as_py()] * len(keys), pa.bool_()), "key": keys, "n": counts})


def byte_model(counted: DataFrame, parts: int) -> DataFrame:
    """Log10 probability of every gram in ``counted``, negative and in ``STEPS``, learned from all their training counts.

    Contexts of up to ``TOP`` bytes are few whatever the corpus and are seated on
    the driver. The subtrees below them are dealt into groups of bounded size. The
    two take turns: each is seated given the other's last state.
    """
    groups = counted.count() // GROUP_GRAMS + 1
    below = counted.groupBy(F.col("gram").bitwiseAND(F.lit(py.shorter(TOP + 1))).alias("gram")).agg(F.max("n").alias("n"))
    tables = below.select(F.col("gram").bitwiseAND(F.lit(py.shorter(TOP))).alias("gram"), F.least("n", F.lit(1)).alias("n"))

    def top(tables: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        seats = tables.groupBy("gram").agg(F.sum("n").alias("n")).toPandas().sort_values("gram")
        grams = seats["gram"].to_numpy(np.int64)
        root = np.zeros(1, np.int64), np.full(1, 1 / 256)
        return grams, py.fit(grams, seats["n"].to_numpy(np.int64), 0, TOP, root, 0)[0]

    subtree = F.shiftright("gram", 8).bitwiseAND(F.lit(py.shorter(TOP)))
    subtrees = counted.withColumn("group", F.pmod(F.xxhash64(subtree), F.lit(groups))).groupBy("group")

    def seated(above: tuple[np.ndarray, np.ndarray], rows: pa.Table, sweeps: int) -> tuple[np.ndarray, ...]:
        grams, counts = rows["gram"].to_numpy(), rows["n"].to_numpy()
        order = np.argsort(grams)
        return grams[order], *py.fit(grams[order], counts[order], TOP + 1, py.MAX_CONTEXT, above, rows["group"][0].as_py(), sweeps)

    first = top(tables)

    def send(rows: pa.Table) -> pa.Table:
        _, _, above, customers = seated(first, rows, py.FIRST_SWEEPS)
        return pa.table({"gram": above, "n": customers})

    second = top(subtrees.applyInArrow(send, "gram long, n long"))

    def predict(rows: pa.Table) -> pa.Table:
        grams, predicted, _, _ = seated(second, rows, py.SWEEPS)
        return pa.table({"part": _part(grams, parts, False), "is_word": np.zeros(len(grams), bool), "key": grams, "value": np.rint(-STEPS * np.log10(predicted)).astype(np.int64)})

    return subtrees.applyInArrow(predict, "part long, is_word boolean, key long, value long")


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What a part of the model has for the keys that each run lists, in the order of the list."""
    keys, values = model["key"].to_numpy(), model["value"].to_numpy()
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    found = [_packed(values[np.searchsorted(keys, _sorted(k.as_py()))]) for k in asked["keys"]]
    return pa.table({**{c: asked[c] for c in ("run", "part", "is_word")}, "found": pa.array(found, pa.binary())})


def lm_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with models of the rows for which ``held_out`` is false.

    Returns one row per input row: ``id_col``, ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (smoothed unigram),
    ``score`` (both log10 probabilities of the whole text) and ``perplexity`` per
    token under the model.

    Null and empty texts consist of their end alone. Without training rows all
    bytes are equally likely. Words are told apart by 64-bit hashes.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), held_out.alias("held_out"))
    runs = stored(rows.mapInArrow(_pack_runs, f"run long, ids array<{id_type}>, held_out array<boolean>, texts binary"), "lm_score/runs")
    parts = max(1, runs.count())
    asked = stored(runs.mapInArrow(_ask(parts), "run long, part long, is_word boolean, keys binary, counts binary"), "lm_score/asked")
    counted = stored(asked.drop("run").groupBy("part", "is_word").applyInArrow(_total, "part long, is_word boolean, key long, n long"), "lm_score/counted")
    words = counted.where("is_word")
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()

    model = byte_model(counted.where("not is_word").select(F.col("key").alias("gram"), "n"), parts)
    model = model.union(words.select("part", "is_word", "key", F.col("n")))
    answers = asked.drop("counts").groupBy("part", "is_word").cogroup(model.groupBy("part", "is_word")).applyInArrow(_answer, "run long, part long, is_word boolean, found binary")

    def score(run: pa.Table, answers: pa.Table) -> pa.Table:
        all_texts, held_out = _texts(run["texts"][0].as_py()), run["held_out"][0].as_py()
        # The run lists its keys again; only what was found for them has travelled.
        found = {}
        for is_word, distinct_keys in KINDS.items():
            keys = distinct_keys(all_texts, held_out)[0]
            values, places = np.zeros(len(keys), np.int64), _by_part(keys, parts, is_word)
            for answer in answers.filter(pc.equal(answers["is_word"], is_word)).to_pylist():
                values[places[answer["part"]]] = _unpacked(answer["found"])
            found[is_word] = keys, values
        words, probabilities = _Counts(*found[True]), _Probabilities(found[False][0], (found[False][1] / -STEPS).astype(np.float32))
        sizes, seen, base, model = [], [], [], []
        for start in range(0, len(all_texts), TEXTS):
            texts = all_texts[start : start + TEXTS]
            for text in texts:
                n = np.fromiter(map(words.__getitem__, (*text.split(), END)), np.int64)
                sizes.append(len(n))
                seen.append(int((n > 0).sum()))
                base.append(float(np.log10(n + 0.1).sum() - len(n) * np.log10(total + 0.1 * (distinct + 1))))
            model.append(probabilities.of(texts))
        ids = run["ids"].combine_chunks().flatten()
        return pa.table({id_col: ids, "n_tokens": pa.array(sizes, pa.int64()), "n_known": pa.array(seen, pa.int64()), "base_score": pa.array(base, pa.float64()), "score": np.concatenate(model)})

    schema = f"`{id_col}` {id_type}, n_tokens long, n_known long, base_score double, score double"
    scored = runs.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(score, schema)
    return scored.select(
        id_col, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")
    )
