"""Exact top-k inner-product search with a KD-tree in every shard.

Vectors are dealt over shards and queries over blocks. A task builds the tree
of its shard by median splits and keeps the tight bounding box of every leaf.
The largest inner product that a box can hold bounds all its vectors, so each
query visits leaves from the best bound down and stops at the first bound below
its k-th score so far. Queries first search one shard; the k-th score found
there goes with them to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.session import work_root

FOUND = "query_id long, vec_id long, score long"
LEAF_ROWS = 256
# Below every score.
NO_SCORE = -(2**62)


def split_by_median(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of the leaves of a KD-tree that halves the widest dimension at its median."""
    leaves, waiting = [], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        part = vectors[rows]
        order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(rows) // 2)
        waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search_tree(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query number, id, score`` of each query's k best vectors that score at least ``least``.

    Ties go to the smaller id; a query never finds its own id. Products are
    exact, as whole numbers below 2**53 are in double precision.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order].astype(np.float64)
    queries = queries.astype(np.float64)
    leaves = split_by_median(vectors)
    low = np.array([vectors[rows].min(axis=0) for rows in leaves])
    high = np.array([vectors[rows].max(axis=0) for rows in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    # The k best rows of each query so far, best first: scores, and row numbers in order of id.
    scores = np.full((len(queries), k), float(NO_SCORE))
    rows = np.full((len(queries), k), len(ids))
    for turn in range(len(leaves)):
        leaf_of = visits[:, turn]
        reach = bounds[np.arange(len(queries)), leaf_of]
        active = np.flatnonzero(reach >= np.maximum(scores[:, -1], least))
        if not len(active):
            break
        for leaf in np.unique(leaf_of[active]):
            who, here = active[leaf_of[active] == leaf], leaves[leaf]
            found = queries[who] @ vectors[here].T
            found[ids[here] == query_ids[who, None]] = NO_SCORE
            found[found < least[who, None]] = NO_SCORE
            both = np.hstack([scores[who], found])
            number = np.hstack([rows[who], np.where(found == NO_SCORE, len(ids), here)])
            best = np.lexsort((number, -both), axis=1)[:, :k]
            scores[who], rows[who] = np.take_along_axis(both, best, 1), np.take_along_axis(number, best, 1)
    query, rank = np.nonzero(rows < len(ids))
    return query, ids[rows[query, rank]], scores[query, rank].astype(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int,
                       shard_rows: int = 16384, block_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k largest inner products.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers;
    vectors are compared with those of the same length. Rows that hold no
    usable vector must be left out before. Fewer than k candidates give fewer
    rows, an empty table none.
    """
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // block_rows) or 1

    def dealt(rows: DataFrame, parts: int) -> DataFrame:
        # Aliases make the columns of queries and vectors distinct where both come from one table.
        return rows.select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), F.size("vector").alias("dims"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))

    def search(rows: Iterator[pa.Table], asking: Iterator[pa.Table]) -> Iterator[pa.Table]:
        rows, asking = pa.concat_tables(rows), pa.concat_tables(asking)
        names = ["query_id", "vec_id", "score"]
        if not rows.num_rows or not asking.num_rows or not rows["dims"][0].as_py():
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        query_ids = asking["vec_id"].to_numpy()
        query, ids, scores = search_tree(rows["vec_id"].to_numpy(), _matrix(rows["vector"]), query_ids,
                                         _matrix(asking["vector"]), asking["least"].to_numpy(), k)
        return pa.table([query_ids[query], ids, scores], names=names)

    def visit(asking: DataFrame) -> DataFrame:
        """Searches each query's ``shard``; a shard meets one block of queries at a time."""
        copies = dealt(vectors, shards).withColumnRenamed("part", "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        keys = ("dims", "shard", "block")
        return copies.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(lambda a, b: search([a], [b]), FOUND)

    asking = dealt(queries, blocks).withColumnRenamed("part", "block")
    home = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int")
    first = visit(asking.withColumn("shard", home).withColumn("least", F.lit(NO_SCORE).cast("long")))
    if shards > 1:
        work_root(vectors.sparkSession)  # a local session may not have a checkpoint folder yet
        first = first.checkpoint()
        kth = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("found"), F.min("score").alias("kth"))
        least = F.when(F.col("found") >= k, F.col("kth")).otherwise(F.lit(NO_SCORE)).cast("long")
        others = (asking.join(kth, "vec_id", "left").withColumn("least", least)
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home))
        first = first.unionByName(visit(others.select(*asking.columns, "least", "shard")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
