"""The corpus operators applied to the tables of a folder, with production parameters.

Each query takes ``(spark, base_dir)`` and returns one row per document or page.
Texts, token ids and spans are condensed into digests and counts, so that results
stay small and can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, decontaminate, exact_dedup, language_id, licenses, lm_score, page_text, simhash, substring_dedup, toxicity
from marketlens.llm.common import fold_of, read_table

LM_FOLDS = 10
TOXICITY_FOLDS = 5
LANGUAGE_FOLDS = 4


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's BPE tokens, and the digest of the decoded text."""
    tokens = bpe.decode(bpe.encode(read_table(spark, base_dir, "documents")))
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is held out from training."""
    held_out = fold_of("doc_id", LM_FOLDS) == 0
    found = lm_score.lm_scores(read_table(spark, base_dir, "documents"), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold_of("doc_id", TOXICITY_FOLDS) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("offending").alias("n_offending")
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in 13-word windows of benchmark items."""
    found = decontaminate.contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document: their number, first and last place, and labels."""
    found = licenses.license_notices(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("notices").cast("long").alias("n_base"),
        F.array_min("notices").cast("long").alias("first_word"),
        F.array_max("notices").cast("long").alias("last_word"),
        F.array_join("notice_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and a digest of the rest."""
    found = substring_dedup.without_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold_of("doc_id", LANGUAGE_FOLDS) == 2
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = page_text.main_text(read_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it is linked to."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))
