"""Byte-pair encoding and decoding with a published vocabulary.

Texts in Latin-1 characters, English and most of Western Europe's, are cut into
words at once. Others are cut at white space first, and each distinct piece is
encoded once per worker. Within a word, a priority queue holds the possible
merges by rank over a doubly linked list of symbols; an entry whose symbols have
changed meanwhile is stale and skipped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.common import slices

VOCABULARY = "word_bpe_49k.json"
CACHED = 150_000  # pieces whose tokens a worker remembers, and as many words

# Words of a lower-cased Latin-1 text: clitics, letters, single digits, other signs.
SPACES, LETTERS, DIGITS = " \t-\r\x85\xa0", "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{SPACES}{LETTERS}{DIGITS}]+")
BEYOND_LATIN_1 = re.compile("[^\x00-\xff]")
# Python counts these as white space, Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[^\\S\x1c-\x1f]+")


class WordBpe:
    """A vocabulary with word-end symbols, its merge ranks and its special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | special).items()}
        self.packed = {i: struct.pack("<I", i) for i in self.tokens}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        # Byte symbols: printable bytes stand for themselves, the others for the code points from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
        self.inner = [vocabulary[names[b]] for b in range(256)]
        self.final = [vocabulary[names[b] + suffix] for b in range(256)]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        # Letters and cases beyond Latin-1 are those of the Unicode version that the vocabulary's library has.
        rules = Tokenizer.from_file(path)
        self.normalize, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to ``symbols``, lowest rank first and leftmost among equals."""
        find, n = self.merges.get, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for i in range(n - 1):
            if found := find((symbols[i], symbols[i + 1])):
                queue.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue  # stale
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := find((merged, symbols[k])):
                    heapq.heappush(queue, (found[0], i, merged, symbols[k], found[1]))
            h = before[i]
            if h >= 0 and (found := find((symbols[h], merged))):
                heapq.heappush(queue, (found[0], h, symbols[h], merged, found[1]))
        return [s for s in symbols if s >= 0]

    def word(self, word: str) -> bytes:
        """Packed token ids of one word."""
        ids = self.words.get(word)
        if ids is None:
            data = word.encode("utf-8", "replace")
            symbols = [self.inner[b] for b in data]
            symbols[-1] = self.final[data[-1]]
            if len(self.words) >= CACHED:
                self.words.clear()
            ids = self.words[word] = b"".join([self.packed[s] for s in self.merge(symbols)])
        return ids

    def split(self, part: str) -> list[str]:
        """Lower-case words of ``part``."""
        if not BEYOND_LATIN_1.search(part):
            return WORDS.findall(part.lower())
        plain = self.normalize(part)
        return [plain[start:end] for _, (start, end) in self.cut(plain)]

    def piece(self, piece: str) -> bytes:
        """Packed token ids of a piece of text without white space."""
        ids = b""
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                ids += self.packed[self.special[part]]
            elif part:
                ids += b"".join(map(self.word, self.split(part)))
        if len(self.pieces) >= CACHED:
            self.pieces.clear()
        self.pieces[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers; null counts as empty."""
        text = text or ""
        if not BEYOND_LATIN_1.search(text) and not (self.special_pattern and self.special_pattern.search(text)):
            known, word = self.words.get, self.word
            return b"".join([word(w) if (ids := known(w)) is None else ids for w in WORDS.findall(text.lower())])
        pieces = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        known, piece = self.pieces.get, self.piece
        return b"".join([piece(p) if (ids := known(p)) is None else ids for p in pieces])

    def decode(self, ids: bytes | None) -> str:
        """The vocabulary's strings for packed ``ids``, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary in the file ``path``, read once per process."""
    return WordBpe(path)


def vocabulary_path(path: str | None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """Token ids of every text, without special tokens around it.

    Returns one row per input row: ``id_col`` and ``ids``, packed as
    little-endian unsigned 32-bit integers. Null and empty texts have none. The
    strings of special tokens within a text become those tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary_path(path))
        for batch in slices(batches):
            ids = pa.array([bpe.encode(t.as_py()) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, f"`{id_col}` {id_type}, ids binary")


def decode(tokens: DataFrame, ids_col: str = "ids", path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that packed token ids stand for; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary_path(path))
        for batch in slices(batches):
            texts = [bpe.decode(i.as_py()) for i in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, decoded string")
