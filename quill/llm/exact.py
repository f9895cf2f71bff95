"""Exact deduplication by an extendible-hash index on shared storage.

The leading bits of a text's hash lead through a directory to a bucket. The
directory starts with one entry and doubles as long as a bucket holds more
than its share of bytes, so buckets follow the data. Texts are written to the
bucket's file under the shared work folder; the task that owns a file groups
its rows by hash and full text, which chains colliding hashes and tells them
apart by their bytes.

Copies are first combined within each batch of rows, so a text that makes up
a third of the corpus reaches its bucket as a few rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.columns import id_and_text
from quill.llm.work_files import WorkFiles


def grow_directory(cell_bytes: dict[int, int], depth_limit: int, capacity: int) -> tuple[int, list[int]]:
    """Double the directory until no bucket that can be split is overfull.

    ``cell_bytes`` has the bytes below each hash prefix of ``depth_limit``
    bits. Returns the directory's depth and, for each prefix of that many
    bits, the number of its bucket.
    """
    sizes = [dict(cell_bytes)]
    for _ in range(depth_limit):
        above: dict[int, int] = {}
        for prefix, size in sizes[0].items():
            above[prefix >> 1] = above.get(prefix >> 1, 0) + size
        sizes.insert(0, above)
    buckets, waiting = [], [(0, 0)]
    while waiting:
        depth, prefix = waiting.pop()
        if depth < depth_limit and sizes[depth].get(prefix, 0) > capacity:
            waiting += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
        else:
            buckets.append((depth, prefix))
    depth = max(d for d, _ in buckets)
    return depth, [n for n, (d, _) in enumerate(buckets) for _ in range(1 << (depth - d))]


def _combine_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(["bucket", "hash", "text"])
        merged = groups.aggregate([("keep_id", "max"), ("group_size", "sum")])
        merged = merged.rename_columns(["bucket", "hash", "text", "keep_id", "group_size"])
        yield from merged.select(batch.schema.names).cast(batch.schema).to_batches()


def text_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               bucket_bytes: int = 32 << 20, depth_limit: int = 16, files: WorkFiles | None = None) -> DataFrame:
    """One row for each distinct text: ``text, keep_id, group_size``.

    ``keep_id`` is the largest id among the copies (null if all are null). A
    null text counts as empty. An empty table gives no rows. The index
    is a folder of ``files``, by the name ``text_index``; without ``files`` it stays.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col).withColumn("hash", F.xxhash64("text"))
    prefix = F.shiftrightunsigned("hash", 64 - depth_limit)
    cells = (rows.groupBy("hash").agg(F.max(F.octet_length("text")).alias("size"))
             .groupBy(prefix.alias("cell")).agg(F.sum("size").alias("size")).collect())
    depth, directory = grow_directory({r.cell: r.size for r in cells}, depth_limit, bucket_bytes)
    entries = spark.createDataFrame(list(enumerate(directory)), "entry long, bucket int")
    entry = F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0)
    keyed = rows.withColumn("entry", entry.cast("long")).join(F.broadcast(entries), "entry").select(
        "bucket", "hash", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    buckets = directory[-1] + 1
    name = f"text_index_{uuid.uuid4().hex}"
    (keyed.mapInArrow(_combine_copies, keyed.schema).repartition(buckets, "bucket")
     .write.bucketBy(buckets, "bucket").option("path", (files or WorkFiles(spark)).folder("text_index"))
     .option("compression", "zstd").saveAsTable(name))
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog's entry only; the files are read below
    index = rows.groupBy("bucket", "hash", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return index.select("text", "keep_id", "group_size")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Of equal texts the row with the largest id is kept. Rows that repeat both
    id and text are all marked alike. A null id is never kept beside others.
    """
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    files = WorkFiles(docs.sparkSession)
    groups = files.save(text_index(docs, id_col, text_col, **settings, files=files).select(digest, "keep_id", "group_size"), "copies")
    files.remove("text_index")
    rows = id_and_text(docs, id_col, text_col).select("doc_id", digest)
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
