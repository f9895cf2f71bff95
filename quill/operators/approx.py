"""Cheap summaries of a very large corpus: distinct counts, frequent terms, length quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.operators.features import document_terms

EXACT_BELOW = 1000


def distinct_texts_per_label(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct texts per label, and over all labels (label null).

    A HyperLogLog++ sketch per group in one pass. Groups whose estimate is
    small enough that the true count may be under ``EXACT_BELOW`` are then
    counted exactly; their distinct sets are small, so the exact pass
    shuffles at most a few thousand rows per task.
    """
    est = valid.rollup("label").agg(F.approx_count_distinct("text", rsd).alias("distinct_texts"))
    rows = est.collect()  # at most three rows: each label and the total
    margin = EXACT_BELOW * (1 + 10 * rsd)
    small = [r.label for r in rows if r.distinct_texts < margin]
    if not small:
        return est
    labels = [x for x in small if x is not None]
    scope = valid if None in small else valid.where(F.col("label").isin(labels))
    exact = scope.rollup("label").agg(F.count_distinct("text").alias("distinct_texts"))
    keep = F.col("label").isin(labels) | (F.col("label").isNull() if None in small else F.lit(False))
    exact = exact.where(keep)
    spark = valid.sparkSession
    large = spark.createDataFrame([r for r in rows if r.label not in small], est.schema)
    return large.unionByName(exact.select("label", F.col("distinct_texts").cast("bigint")))


def top_terms(docs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent unigram and bigram terms and their total counts.

    One hash aggregation with map-side combining, then a bounded top-k; the
    counts are exact, which meets any error allowance.
    """
    terms = document_terms(docs.select("text")).select(F.explode_outer("terms").alias("term")).where(F.col("term").isNotNull())
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("term")).limit(k)


def length_quantiles(docs: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per label, approximate quantiles of the word count (rank error <= n / accuracy)."""
    words = docs.select("label", F.size(F.split("text", " ")).alias("w"))
    q = words.groupBy("label").agg(F.percentile_approx("w", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"), F.col("v").alias("words"))
    return q.select("label", F.inline(pairs)).select("label", "q", F.col("words").cast("bigint"))
