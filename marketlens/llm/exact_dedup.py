"""Exact duplicates by a tree-merge of digest runs, with DataFrame functions only.

Every input partition yields a run of text digests. In each round, groups of
``2 ** FAN_IN_BITS`` neighbouring runs exchange their digests and merge into one
run, which keeps the smallest id and the number of copies per digest. The last
run holds one row per distinct text. The answer then travels down the same tree,
so that even a text that fills a third of the table never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import first_of_each, numbered, stored

FAN_IN_BITS = 6
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the rows whose texts are equal up to runs of white space.

    Returns one row per input row: ``id_col``, ``keep_id`` (the group's smallest
    id), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    A null text counts as empty. Rows that repeat an id and its text share their
    verdict. A null id is never the one that stays, unless all ids of its group
    are null; ``keep_id`` is then null. An empty table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    # Equal digests are verified by the length and a second, unrelated hash.
    key = ["digest", "length", "check"]
    rows = stored(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("length"),
            F.xxhash64("text").alias("check"),
            F.spark_partition_id().alias("run"),
        ),
        "exact_dedup/runs",
    )
    last_run = rows.agg(F.max("run")).first()[0] or 0

    runs = [rows.groupBy(*key, "run").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("size"))]
    while True:
        merged = runs[-1].withColumn("run", F.shiftright("run", FAN_IN_BITS)).groupBy(*key, "run")
        runs.append(stored(merged.agg(F.min("keep_id").alias("keep_id"), F.sum("size").alias("size")), "exact_dedup/merged"))
        last_run >>= FAN_IN_BITS
        if not last_run:
            break

    answer = runs.pop()
    for run in reversed(runs):
        parts = run.select(*key, F.col("run").alias("part"), F.shiftright("run", FAN_IN_BITS).alias("run"))
        answer = parts.join(answer, [*key, "run"]).select(*key, F.col("part").alias("run"), "keep_id", "size")
    return rows.join(answer, [*key, "run"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one.

    That is the row with the smallest id, and the first of several with that id.
    A null id comes last. Rows are told apart by themselves, not by their ids: a
    row delivered twice stays once, and an id with two texts can lose one of them.
    """
    rows, row = numbered(docs, "exact_dedup/rows")
    groups = exact_duplicates(rows, row, text_col).select(row, F.col("keep_id").alias("group"))
    return first_of_each(rows, row, groups, id_col, "exact_dedup")
