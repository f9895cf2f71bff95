"""Mixing sources to target weights.

Every document gets a hash-random key. Within each source the documents are
put in the order of their keys, by ranges: the sizes of the ranges give running
totals, and only inside a range are documents sorted. A document's running total
then tells whether the source's budget reaches it. A budget beyond a source's
size repeats the source, and the last pass ends at the exact word.

All of it is built-in SQL functions; no task sees more than one range of a
source, and no range grows with a source's share of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quill.session import stored

RANGE_BITS = 12


def budgets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Share the total size of all sources among them by weight.

    ``sources`` has one row for each source: ``source_size`` and ``weight`` (above
    zero). No target exceeds ``max_epochs`` times its source's size; what is
    left over goes to the others by weight. Adds ``target``.
    """
    limit = F.col("source_size") * max_epochs
    # In this order, once a source's share stays below its limit, so do those of all that follow.
    # One row for each source, so one task can hold them.
    order = Window.orderBy(limit / F.col("weight"), "weight", "source_size")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    share = F.greatest(left, F.lit(0)) / F.sum("weight").over(after)
    shared = sources.withColumn("_share", share).withColumn("_limited", limit <= F.col("weight") * F.col("_share"))
    level = F.max(F.when(~F.col("_limited"), F.col("_share"))).over(everything)  # the first; each later one has less to share
    target = F.when(F.col("_limited"), limit).otherwise(F.col("weight") * level).cast("double")
    return shared.withColumn("target", target).drop("_share", "_limited")


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: int = 3, seed: int = 42,
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How much of every document a mixture of all sources takes.

    ``weights`` has one row ``source, weight`` for each source, the null source
    included. ``size`` is a document's size, such as its number of tokens; null
    counts as 0. The mixture is as large as all documents together. Returns
    ``doc_id, source, size, source_size, target, taken``, where ``taken`` counts
    repeats. The taken sizes of a source sum to its target, rounded. A document
    is taken whole or not at all in each pass, except for the one at which the
    budget ends.

    Null and repeated ids are allowed: equal ids are ordered by size, and rows equal in
    both are interchangeable. Empty texts take no part of a budget. Without documents
    there are no rows. The same documents and seed give the same mixture again.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    # Written once: the ranges' sizes and the running totals both read it, and it holds no texts.
    slim = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              F.coalesce(size, F.lit(0)).cast("long").alias("size"), key.alias("key")), "mixture_sizes")
    slim = slim.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = slim.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    sizes = budgets(sources.join(weights.select("source", "weight"), sources["source"].eqNullSafe(weights["source"]))
                    .select(sources["source"], "source_size", "weight"), max_epochs)
    starts = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    placed = ranges.select("source", "range", starts.alias("start")).alias("r")
    placed = placed.join(sizes.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select("r.*", "source_size", "target")
    rows = slim.alias("d").join(placed.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")))
    rows = rows.select("d.*", "start", "source_size", "target")
    order = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("start") + F.sum("size").over(order) - F.col("size")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.least(budget - passes * F.col("source_size") - before, F.col("size")), F.lit(0))
    return rows.select("doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + last).cast("long").alias("taken"))
