"""Subword encoding jobs over the clean corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import subwords
from quill.plans.corpus import load_clean_corpus
from quill.sources.tables import read_table


def _vocab(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    return subwords.vocabulary(read_table(spark, tables_dir, "subword_vocab"))


def encode_subwords(spark: SparkSession, tables_dir: str, max_length: int = 256) -> DataFrame:
    """Fixed-length subword ids and attention masks for every clean document."""
    vocab = _vocab(spark, tables_dir)
    clean = load_clean_corpus(spark, tables_dir).select("row_id", "text", "label")
    enc = subwords.encode(subwords.document_pieces(clean, vocab, keep=("label",)), vocab, max_length)
    return enc.select("row_id", "input_ids", "attention_mask", "label")


def subword_budget_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: documents over the 256 and 510 subword budgets, and the longest."""
    vocab = _vocab(spark, tables_dir)
    clean = load_clean_corpus(spark, tables_dir).select("row_id", "text", "label")
    counts = subwords.piece_counts(clean, vocab, keep=("label",))
    return counts.groupBy("label").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("n_pieces") > 254).alias("truncated_256"),
        F.count_if(F.col("n_pieces") > 508).alias("over_510"),
        F.max("n_pieces").alias("max_pieces"),
    )


def truncate_to_token_budget(spark: SparkSession, tables_dir: str, budget: int = 510) -> DataFrame:
    """Clean documents cut back to ``budget`` tokens where they exceed it."""
    vocab = _vocab(spark, tables_dir)
    clean = load_clean_corpus(spark, tables_dir).select("row_id", "text", "label")
    return subwords.truncate_to_budget(clean, vocab, budget, keep=("label",))
