"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a hash ring, and a row belongs to the first
point clockwise from its key's hash. A shard takes no more rows than its
capacity; what overflows continues clockwise to the next point whose shard has
room. The ring is cut into equal cells, so the walk needs only the number of
rows in each cell, never the rows themselves.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_points(shards: int, virtual_nodes: int, cell_bits: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise; a shard's points don't depend on the number of shards."""
    hashes = sorted((xxhash.xxh64_intdigest(f"shard-{s}/{v}"), s) for s in range(shards) for v in range(virtual_nodes))
    return [(h >> (64 - cell_bits), s) for h, s in hashes]


def walk_ring(cell_rows: dict[int, int], points: list[tuple[int, int]], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of each cell: ``(cell, first, end, shard, slot)``.

    Rows ``first`` to ``end`` (exclusive) of the cell go to ``shard``, from
    ``slot`` on. All cells offer their rows to their own point first; the rest
    moves on one point at a time.
    """
    starts = [cell for cell, _ in points]
    used = [0] * len(capacity)
    placed = []
    waiting = [(cell, 0, n, bisect_left(starts, cell)) for cell, n in sorted(cell_rows.items())]
    while waiting:
        moving = []
        for cell, first, end, at in waiting:
            shard = points[at % len(points)][1]
            taken = min(end - first, capacity[shard] - used[shard])
            if taken:
                placed.append((cell, first, first + taken, shard, used[shard]))
                used[shard] += taken
            if first + taken < end:
                moving.append((cell, first + taken, end, at + 1))
        waiting = moving
    return placed


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0,
                  virtual_nodes: int = 64, cell_bits: int = 16) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    A shard's capacity is its even share of ``(1 + slack)`` times the rows:
    with no slack, row counts differ by one at most; more slack moves fewer
    rows when shards are added. Rows with a null key share one place on the
    ring and spread clockwise like any others. Columns of ``rows`` that are
    named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    cell = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - cell_bits)
    cell_rows = {r.cell: r.n for r in rows.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    total = int(sum(cell_rows.values()) * (1 + slack))
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    placed = walk_ring(cell_rows, ring_points(shards, virtual_nodes, cell_bits), capacity)
    places = spark.createDataFrame(placed, "cell long, first long, end long, shard int, slot long")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    ranked = rows.select(cell.alias("cell"), F.struct(*kept).alias("row")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64(F.col("row")[key]), "row")) - 1)
    here = (ranked["cell"] == places["cell"]) & (ranked["rank"] >= places["first"]) & (ranked["rank"] < places["end"])
    return ranked.join(F.broadcast(places), here).select(
        "row.*", places["shard"], (places["slot"] + ranked["rank"] - places["first"]).alias("slot"))
