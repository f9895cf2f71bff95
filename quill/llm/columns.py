"""Small helpers for columns and batches that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.functions.batches import slices

__all__ = ["id_and_text", "slices", "tasks_for"]


def id_and_text(docs: DataFrame, id_col: str, text_col: str, as_bytes: bool = False) -> DataFrame:
    """``doc_id, text`` alone, so that no other column of ``docs`` can clash; a null text is empty."""
    text: Column = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), (text.cast("binary") if as_bytes else text).alias("text"))


def tasks_for(docs: DataFrame) -> int:
    """Tasks that a shuffle of ``docs`` should have: the session's setting, or one for each input split if more."""
    spark = docs.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
