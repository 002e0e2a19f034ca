"""Cleaning a document corpus for training, in five stages.

Toxic documents go, then exact copies, near copies and documents with benchmark
passages; what is left is encoded into tokens. Every stage is a function of
``(spark, docs, base_dir)``. ``run`` writes each stage's result under the shared
working folder, so that a failure never repeats earlier stages and a lost
executor takes no data with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from marketlens.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below one half; the model learns from all labels of ``docs``."""
    model = toxicity.train(docs, read_table(spark, base_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return decontaminate.without_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, packed as 32-bit integers, with a digest of the decoded text."""
    tokens = bpe.decode(bpe.encode(docs))
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir`` and return the tokens."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline/{name}")
    return docs
