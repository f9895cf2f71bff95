"""Pretrained word vectors: parsing a text file of vectors, and joining them to a word index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.text import PLAIN_DECIMAL, WHITE_SPACE_CLASS
from quill.operators.features import per_document

DIM = 300


def parse_vector_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Split ``line_no, line`` rows into ``word`` and ``dim`` single-precision values.

    A line is valid when, after trailing white space is removed, it splits on
    single spaces into exactly ``dim + 1`` fields whose last ``dim`` fields are
    plain decimal numbers. Adds ``reason`` (null when valid). Each decimal is
    cast straight to float, so it is rounded once, to the nearest float.
    """
    stripped = F.regexp_replace("line", WHITE_SPACE_CLASS + r"+\z", "")
    fields = F.split(stripped, " ", -1)
    nums = F.slice(fields, 2, dim)
    reason = (F.when(F.size(fields) != dim + 1, F.lit("field_count"))
              .when(~F.forall(nums, lambda x: x.rlike(PLAIN_DECIMAL)), F.lit("bad_number")))
    return lines.select(
        "line_no",
        fields[0].alias("word"),
        F.when(reason.isNull(), F.transform(nums, lambda x: x.cast("float"))).alias("vector"),
        reason.alias("reason"),
    )


def first_field(line_col: str = "line"):
    """The word of a vector line, without parsing its numbers."""
    return F.substring_index(F.col(line_col), " ", 1)


def embedding_table(index: DataFrame, lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Each indexed word's vector from its last valid line, or zeros; ``found`` tells which.

    Lines are semi-joined to the (bounded, broadcast) index on their first
    field before any number is parsed, so unmatched lines cost one split.
    """
    words = F.broadcast(index.select("word"))
    hits = lines.withColumn("word", first_field()).join(words, "word", "left_semi")
    parsed = parse_vector_lines(hits.select("line_no", "line"), dim).where(F.col("reason").isNull())
    last = parsed.groupBy("word").agg(F.max_by("vector", "line_no").alias("vector"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    # An index was numbered in one partition; the vectors, far larger, are spread over all.
    joined = per_document(index, "word_id").join(last, "word", "left")
    return joined.select("word_id", "word", F.coalesce("vector", zeros).alias("vector"), F.col("vector").isNotNull().alias("found"))


def embedding_coverage(index: DataFrame, lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Valid vector lines that hit the index (repeats count), index size, and distinct hits."""
    words = F.broadcast(index.select("word"))
    hits = lines.withColumn("word", first_field()).join(words, "word", "left_semi")
    parsed = parse_vector_lines(hits.select("line_no", "line"), dim).where(F.col("reason").isNull())
    per_word = parsed.groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    joined = index.select("word").join(per_word, "word", "left")
    summary = joined.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("matched"),
        F.count(F.lit(1)).alias("vocab_size"),
        F.count("lines").alias("distinct_found"),
    )
    return summary.withColumn("share", F.col("distinct_found") / F.col("vocab_size"))
