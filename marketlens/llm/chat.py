"""Conversations as training text: windows of bounded length that teach every answer once.

A conversation is cut at turns, by running totals of their tokens. Each window starts
with the system turn, repeats a little of what came before, and goes on with new turns.
Only new answers are under the loss mask, so none is learned twice.

A turn reads ``<s>role``, a line break, its text, ``</s>`` and a line break. Control
strings of chat models that stand in a text get a backslash behind their first
character; one that has backslashes there gets one more, so ``read`` can undo it.

Long conversations are dealt out in segments of many windows each. Running totals tell
where a segment starts, so no task needs to see the whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import bpe
from marketlens.llm.common import slices, stored

BUDGET = 2048  # tokens in a window
HISTORY = 512  # tokens of earlier turns that it repeats, at most
SEGMENT = 32  # windows' worth of tokens that are cut together

CONTROL = ["<s>", "</s>", "[INST]", "[/INST]"]
_heads = [(re.escape(c[0]), r"(?=\\*" + re.escape(c[1:]) + ")") for c in CONTROL]
ESCAPE = re.compile("|".join(f"(?<={first}){rest}" for first, rest in _heads))
UNESCAPE = re.compile("|".join(rf"(?<={first})\\{rest}" for first, rest in _heads))
TURN = re.compile("<s>(.*)\n((?s:.*?))</s>\n")

SPANS = "array<struct<start: long, end: long>>"
Turn = dict  # before, own, role, text, tokens


def opening(role: str) -> str:
    """The start of a turn; line breaks in a role's name are written as ``\\n``."""
    return "<s>" + ESCAPE.sub(r"\\", role.encode("unicode_escape").decode()) + "\n"


def written(role: str, text: str) -> str:
    """A turn as it stands in a window."""
    return opening(role) + ESCAPE.sub(r"\\", text) + "</s>\n"


def read(window: str, new_from: int, loss: list[dict]) -> tuple[list[tuple[str, str]], list[str]]:
    """Role and text of a window's new turns, and the texts under its loss mask."""
    turns = [(UNESCAPE.sub("", role).encode().decode("unicode_escape"), UNESCAPE.sub("", text)) for role, text in TURN.findall(window, new_from)]
    return turns, [UNESCAPE.sub("", window[span["start"] : span["end"]]) for span in loss]


def bpe_tokens(text: str) -> int:
    """Number of tokens of ``text`` in the default vocabulary."""
    return len(bpe.load(bpe.vocabulary_path(None)).encode(text)) // 4


def _cut(turns: list[Turn], budget: int, history: int) -> Iterator[tuple[int, int, int, bool]]:
    """First repeated, first new and last turn of every window over a segment's turns but the system turn."""
    starts = np.array([t["before"] for t in turns])
    ends = starts + [t["tokens"] for t in turns]
    new = next((i for i, t in enumerate(turns) if t["own"]), len(turns))
    while new < len(turns):
        room = budget - (history if new else 0)
        end = max(new + 1, int(np.searchsorted(ends, starts[new] + room, "right")))
        spare = max(0, min(history, budget - int(ends[end - 1] - starts[new])))
        yield int(np.searchsorted(starts, starts[new] - spare)), new, end
        new = end


def _windows(turns: list[Turn], budget: int, history: int) -> Iterator[dict]:
    """Format the windows of a segment."""
    system = turns[0] if turns[0]["before"] == 0 and turns[0]["role"] == "system" else None
    head, rest = (written("system", system["text"]), turns[1:]) if system else ("", turns)
    head_tokens = system["tokens"] if system else 0
    cuts = list(_cut(rest, budget - head_tokens, history))
    if system and system["own"] and not cuts:
        cuts = [(0, 0, 0)]
    texts = [written(t["role"], t["text"]) for t in rest]
    for k, (old, new, end) in enumerate(cuts):
        first = system and system["own"] and k == 0  # the window in which the system turn is new
        at = new_from = len(head) + sum(map(len, texts[old:new]))
        loss = []
        for turn, text in zip(rest[new:end], texts[new:end], strict=True):
            if turn["role"] == "assistant":
                loss.append({"start": at + len(opening("assistant")), "end": at + len(text) - len("</s>\n")})
            at += len(text)
        yield {
            "at": 0 if first else rest[new]["before"],
            "tokens": head_tokens + sum(t["tokens"] for t in rest[old:end]),
            "text": head + "".join(texts[old:end]),
            "new_from": 0 if first else new_from,
            "loss": loss,
        }


def training_windows(
    turns: DataFrame,
    budget: int = BUDGET,
    history: int = HISTORY,
    count: Callable[[str], int] = bpe_tokens,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format conversations as windows of ``budget`` tokens at most, as told by ``count``.

    Returns one row per window: ``id_col``, ``at`` (tokens of the conversation before
    the window's new turns, which orders its windows), ``tokens``, ``text``,
    ``new_from`` (where the new turns start in it) and ``loss`` (where new texts of the
    role ``assistant`` stand), both in code points.

    A conversation's first turn is kept at the head of all its windows if its role is
    ``system``. Turns are never cut: a window exceeds the budget only if one new turn
    and the system turn do so alone.

    Null roles and texts count as empty. Null turn numbers come first; rows that repeat
    a number are all turns, ordered by role and text. Rows without an id form one
    conversation. An empty table gives no windows.
    """
    span = SEGMENT * budget
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))
    )

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens of every turn, and of those before it in the same conversation and task."""
        last, total = None, 0
        for batch in slices(batches):
            tokens, before = [], []
            for doc, role, text in zip(batch.column("id").to_pylist(), batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if doc != last:
                    last, total = doc, 0
                before.append(total)
                tokens.append(max(1, count(written(role, text))))
                total += tokens[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64()), pa.array(before, pa.int64())], [*batch.schema.names, "tokens", "within"])

    id_type = turns.schema[id_col].dataType.simpleString()
    placed = rows.repartitionByRange("id", "turn").sortWithinPartitions("id", "turn", "role", "text")
    placed = placed.select("id", "role", "text", F.spark_partition_id().alias("part"))
    placed = stored(placed.mapInArrow(sizes, f"id {id_type}, role string, text string, part int, tokens long, within long"), "chat/turns")

    conversation = Window.partitionBy("id")
    parts = placed.groupBy("id", "part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select(
        F.col("id").alias("of"), F.col("part").alias("of_part"), F.sum("tokens").over(conversation).alias("total"), (F.sum("tokens").over(conversation.orderBy("part")) - F.col("tokens")).alias("earlier")
    )
    placed = placed.join(parts, F.col("id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))).withColumn("before", F.col("within") + F.col("earlier"))

    # The system turn goes to all segments, the end of a segment also to the next one.
    own = F.floor(F.col("before") / span)
    needed = (
        F.when((F.col("before") == 0) & (F.col("role") == "system"), F.sequence(F.lit(0).cast("long"), F.floor(F.col("total") / span)))
        .when((own + 1) * span - F.col("before") <= history, F.array(own, own + 1))
        .otherwise(F.array(own))
    )
    dealt = placed.select("*", own.alias("home"), F.explode(needed).alias("segment"))
    turn = F.struct("before", (F.col("home") == F.col("segment")).alias("own"), "role", "text", "tokens")
    segments = dealt.groupBy("id", "segment").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"at": pa.int64(), "tokens": pa.int64(), "text": pa.string(), "new_from": pa.int64(), "loss": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}
        for batch in slices(batches, 50):
            found = [(i, w) for i, turns in enumerate(batch.column("turns").to_pylist()) for w in _windows(turns, budget, history)]
            ids = batch.column("id").take(pa.array([i for i, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([w[name] for _, w in found], kind) for name, kind in kinds.items())], [id_col, *kinds])

    return segments.select("id", "turns").mapInArrow(cut, f"`{id_col}` {id_type}, at long, tokens long, text string, new_from long, loss {SPANS}")
