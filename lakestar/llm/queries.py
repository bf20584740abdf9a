"""Each corpus operator over a whole ``documents`` table, with production settings.

Every function takes the session and the folder that holds the tables, and returns the
operator's result; texts and spans that an operator returns are handed on as counts and hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import (
    decontamination,
    license_scan,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    substrings,
    token_counts,
)
from lakestar.llm.common import read_table


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document; live-looking ones told from widely copied examples."""
    found = secret_scan.find_secrets(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live", "n_copied", "held")


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that occurred before are cut out."""
    cut = substrings.remove_repeated_substrings(read_table(spark, source_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality signals of every document and the verdict of the weighted rules."""
    judged = quality_rules.judge(read_table(spark, source_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and copied license notices in every document."""
    return license_scan.scan_licenses(read_table(spark, source_dir, "documents")).drop("notices")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(read_table(spark, source_dir, "documents")).drop("text_key")


def tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by the vocabulary in ``piece_bpe_32k.model``.

    The file lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = token_counts.read_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), vocabulary)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth of the ids."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = labels.filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, known))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents")).drop("text_key")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps when only one of all like lines stays in the corpus."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select(
        "doc_id", F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return decontamination.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")).drop("text_key")
