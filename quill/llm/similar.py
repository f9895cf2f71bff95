"""Exact Jaccard similarity join of word-shingle sets by pivots.

Jaccard distance is a metric, so pivots can cut the documents into regions that
are joined apart from each other. Whole documents are poor pivots at first:
unrelated texts are all at distance 1 from each other, and the triangle
inequality then rules nothing out. The first pivots are therefore sets of one
shingle. A document is equally near to each of its own, and one order for all,
rare shingles first, breaks the tie. If two documents are within the distance,
the farther one lacks so few of the other's shingles that they share one of
the first ``distance * n + 1``: a document is copied to the regions of these
pivots and to no others.

Inside a region with many documents, the one with the smallest id is the next
pivot, and regions with the same one become one. Its exact distances link most
of the region at once. What stays apart from it meets the whole region in cells
of bounded size. A cell takes a document of its own as the last pivot, and the
triangle inequality tells which distances to it two near documents can have.
That is enough for the components. The number of links needs every pair, so
cells of the whole region count them and send on only sums; a pair that shares
several regions counts in the one with the smallest centre.

Documents with equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.llm.columns import id_and_text, slices
from quill.llm.word_hashes import WordHashes, group_hashes, mixed
from quill.llm.work_files import WorkFiles
from quill.session import work_root

# Regions up to this size are joined pair by pair at once.
SMALL_REGION = 8
# Documents on either side of a cell that counts links, and shingles that it compares at a time. A region's documents
# are sent to as many cells as it has blocks, so larger cells send less.
CELL_DOCUMENTS = 2048
SHINGLES_AT_ONCE = 2048


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words, sorted; fewer words make one shingle, none an empty set."""
    if not len(words):
        return np.empty(0, np.uint64)
    return np.unique(group_hashes(words, min(size, len(words))))


def _shingle_sets(batch: pa.RecordBatch, hashes: WordHashes, size: int) -> list[np.ndarray]:
    split = [text.lower().split() for text in batch["text"].to_pylist()]  # bytes: only A to Z and ASCII white space count
    words = hashes([w for one in split for w in one])
    ends = np.cumsum([0, *map(len, split)])
    return [shingle_set(words[a:b], size) for a, b in zip(ends, ends[1:])]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).view(np.int64)))


def _first_pivots(texts: DataFrame, size: int, distance: float, common: np.ndarray) -> DataFrame:
    """``doc_id, n, one, two, pivots``: size and fingerprint of each set, and its first pivots with ``common`` ones last."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, common = WordHashes(), shared.value
        for batch in slices(batches, "text"):
            sets = _shingle_sets(batch, hashes, size)
            pivots = []
            for s in sets:
                take = int(len(s) * distance + 1e-9) + 1
                if len(common):
                    at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    last = common[at] == s
                    s = np.concatenate([s[~last][:take], s[last][:take]])
                pivots.append(s[:take])
            one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            two = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            counts = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, pa.array(one), pa.array(two), _lists(pivots)], ["doc_id", "n", "one", "two", "pivots"])

    return texts.mapInArrow(run, "doc_id long, n long, one long, two long, pivots array<long>")


def _sets_of(texts: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(_shingle_sets(batch, hashes, size))], ["doc_id", "shingles"])

    return texts.mapInArrow(run, "doc_id long, shingles array<long>")


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, common, either``: sizes of the intersection and union of each pair's sets."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return pairs.join(right, "b").join(left, "a").select(
        "a", "b", common.alias("common"), (F.size("left") + F.size("right") - common).alias("either"))


def links_in_cell(cell: pa.Table, similarity: int) -> pa.Table:
    """``a, b``: links that put together the components of a cell's documents, as far as documents marked ``apart`` have them."""
    ids, labels, lists = cell["doc_id"].to_numpy(), cell["component"].to_numpy().copy(), cell["shingles"].combine_chunks()
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    held = np.zeros(codes.max() + 1, np.int32)

    def shared(own: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        held[own] = 1
        common = np.add.reduceat(held[codes], np.cumsum(lengths) - lengths)
        held[own] = 0
        return common

    common = shared(codes[:lengths[0]], codes, lengths)
    away = 1 - common / (lengths + lengths[0] - common)
    order = np.argsort(away, kind="stable")
    ends = np.cumsum(lengths)
    codes = np.concatenate([codes[ends[i] - lengths[i]:ends[i]] for i in order])
    ids, labels, lengths, away, apart = ids[order], labels[order], lengths[order], away[order], cell["apart"].to_numpy()[order]
    ends = np.r_[0, np.cumsum(lengths)]
    reach = 1 - similarity / 100 + 1e-9
    lows, highs = np.searchsorted(away, away - reach), np.searchsorted(away, away + reach, "right")
    found = []
    for x in np.flatnonzero(apart):
        low, high = lows[x], highs[x]
        if (labels[low:high] == labels[x]).all():
            continue
        common = shared(codes[ends[x]:ends[x + 1]], codes[ends[low]:ends[high]], lengths[low:high])
        near = low + np.flatnonzero(100 * common >= similarity * (lengths[low:high] + lengths[x] - common))
        others, first = np.unique(labels[near], return_index=True)
        found += [(ids[x], ids[y]) for y in near[first[others != labels[x]]]]
        labels[np.isin(labels, others)] = labels[x]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _links_of_rest(large: DataFrame, found: DataFrame, sets: DataFrame, similarity: int, cell_shingles: int) -> DataFrame:
    """Links between components of the same large region; ``large`` has ``centre, doc_id, n``.

    A link between two components has an end that is not in the centre's. These
    ends are cut into blocks, and the whole region into others; each pair of
    blocks is a cell.
    """
    found = found.withColumnRenamed("node", "doc_id")
    large = large.join(found, "doc_id", "left").join(found.toDF("centre", "main"), "centre", "left").select(
        "centre", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"),
        (F.coalesce("component", "doc_id") != F.coalesce("main", "centre")).alias("apart"))
    blocks = large.groupBy("centre").agg(
        F.ceil(F.sum(F.when(F.col("apart"), F.col("n"))) / cell_shingles).alias("lefts"), F.ceil(F.sum("n") / cell_shingles).alias("rights")).where("lefts > 0")
    own, lefts, rights = F.xxhash64("doc_id"), F.col("lefts"), F.col("rights")
    as_left = F.transform(F.sequence(F.lit(0).cast("long"), rights - 1), lambda right: F.pmod(own, lefts) * rights + right)
    as_right = F.transform(F.sequence(F.lit(0).cast("long"), lefts - 1), lambda left: left * rights + F.pmod(own, rights))
    cells = F.when(F.col("apart"), F.array_union(as_left, as_right)).otherwise(as_right)
    placed = large.join(blocks, "centre").select("centre", "doc_id", "component", "apart", F.explode_outer(cells).alias("cell"))
    return placed.join(sets, "doc_id").groupBy("centre", "cell").applyInArrow(lambda cell: links_in_cell(cell, similarity), "a long, b long").distinct()


def overlaps(lists: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values the lists at ``left`` share with those at ``right``; values are distinct within a list."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    _, code, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    number = np.cumsum(held > 1) - 1  # what only one list holds is not shared
    row, code = row[held[code] > 1], number[code[held[code] > 1]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, SHINGLES_AT_ONCE):
        a, b = np.searchsorted(code, [start, start + SHINGLES_AT_ONCE])
        has = np.zeros((len(lists), int(code[b - 1]) + 1 - start), np.float32)
        has[row[a:b], code[a:b] - start] = 1
        common += (has[left] @ has[right].T).astype(np.int32)
    return common


def links_per_document(cell: pa.Table, similarity: int) -> pa.Table:
    """``node, n_links``: links between block ``low`` and block ``high`` of a region whose ends share no ``earlier`` region."""
    block, low, high = cell["block"].to_numpy(), cell["low"][0].as_py(), cell["high"][0].as_py()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    shingles = cell["shingles"].combine_chunks()
    n = shingles.value_lengths().to_numpy().astype(np.int64)
    common = overlaps(shingles, left, right)
    near = 100 * common >= similarity * (n[left][:, None] + n[right] - common)
    near &= overlaps(cell["earlier"].combine_chunks(), left, right) == 0
    if low == high:
        np.fill_diagonal(near, False)
        rows, counts = left, near.sum(axis=1)
    else:
        rows, counts = np.r_[left, right], np.r_[near.sum(axis=1), near.sum(axis=0)]
    return pa.table({"node": cell["doc_id"].to_numpy()[rows[counts > 0]], "n_links": counts[counts > 0].astype(np.int64)})


def _link_counts(links: DataFrame, large: DataFrame, sets: DataFrame, similarity: int, cell_shingles: int) -> DataFrame:
    """``node, n_links`` of every document with links; ``links`` has all those between documents without a large region in common."""
    centres = large.groupBy("doc_id").agg(F.collect_set("centre").alias("centres"))
    left, right = centres.toDF("a", "left"), centres.toDF("b", "right")
    alone = links.join(left, "a", "left").join(right, "b", "left").where(~F.coalesce(F.arrays_overlap("left", "right"), F.lit(False)))
    blocks = large.groupBy("centre").agg(F.ceil(F.greatest(F.sum("n") / (2 * cell_shingles), F.count("*") / CELL_DOCUMENTS)).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    placed = large.join(blocks, "centre").join(centres, "doc_id").withColumn("block", block).select(
        "centre", "doc_id", "block", F.filter("centres", lambda c: c < F.col("centre")).alias("earlier"), F.explode_outer(cells).alias("cell"))
    counted = placed.select("centre", "doc_id", "block", "earlier", "cell.low", "cell.high").join(sets, "doc_id").groupBy(
        "centre", "low", "high").applyInArrow(lambda cell: links_per_document(cell, similarity), "node long, n_links long")
    one = F.lit(1).cast("long")
    return counted.union(alone.select("a", one)).union(alone.select("b", one)).groupBy("node").agg(F.sum("n_links").alias("n_links"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of an undirected graph with edges ``a, b``: the smallest node that links reach.

    Every round passes the smallest label on to neighbours and then follows
    labels to their own labels, so long chains shrink quickly.
    """
    files = WorkFiles(links.sparkSession)
    edges = files.save(links.select("a", "b").union(links.select("b", "a")).toDF("node", "next").distinct(), "edges")
    labels = edges.groupBy("node").agg(F.least("node", F.min("next")).alias("component")).checkpoint()
    while True:
        seen = edges.join(labels.withColumnRenamed("node", "next"), "next").groupBy("node").agg(F.min("component").alias("seen"))
        lower = labels.join(seen, "node").select("node", F.least("component", "seen").alias("mid"), F.col("component").alias("was"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        moved = lower.join(jump, "mid").select("node", F.least("mid", "far").alias("component"), "was").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> was").isEmpty():
            files.remove("edges")
            return labels


def similar_documents(docs: DataFrame, similarity: int = 80, size: int = 5, most_common: int = 1_000_000,
                      cell_shingles: int = 1 << 18, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every document.

    Two documents link if their shingle sets have a Jaccard similarity of at
    least ``similarity`` percent. ``component_id`` is the smallest id that links
    reach, ``n_links`` the number of other distinct sets that the document links
    with. Null and empty texts link with
    nothing. Ids must be unique.

    Up to ``most_common`` frequent pivots are known to all tasks and come last
    in the order of pivots, and a cell of a large region holds about
    ``cell_shingles`` of either side; the result depends on neither.
    """
    spark = docs.sparkSession
    work_root(spark)
    files = WorkFiles(spark)
    distance = 1 - similarity / 100
    texts = id_and_text(docs, id_col, text_col, as_bytes=True)

    def close(common: Column, either: Column) -> Column:
        return 100 * common >= similarity * either

    frequent = (_first_pivots(texts, size, 1.25 * distance, np.empty(0, np.uint64)).select(F.explode_outer("pivots").alias("pivot"))
                .groupBy("pivot").agg(F.count("*").alias("n")).where(F.col("pivot").isNotNull() & (F.col("n") > SMALL_REGION))
                .orderBy(F.desc("n"), "pivot").limit(most_common).toPandas())
    common = np.sort(frequent["pivot"].to_numpy(np.int64).view(np.uint64))
    sketches = files.save(_first_pivots(texts, size, distance, common), "sketches")

    classes = sketches.where("n > 0").groupBy("n", "one", "two").agg(F.min("doc_id").alias("doc_id"))
    # One exchange by pivot serves the sizes of the regions and their members.
    copies = sketches.join(classes.select("doc_id"), "doc_id", "left_semi").select("doc_id", "n", F.posexplode_outer("pivots").alias("at", "pivot")).where(
        "pivot is not null").repartition("pivot")
    regions = copies.groupBy("pivot").agg(F.count("*").alias("members"), F.min(F.struct("doc_id", "n", "at")).alias("centre")).where("members > 1")
    members = files.save(copies.join(regions, "pivot"), "regions")

    def may_link(na: Column, at_a: Column, nb: Column, at_b: Column) -> Column:
        """Whether two sets can be near if this is the first pivot they share: what stands before it is not in both."""
        most = F.least(na - at_a, nb - at_b)
        return close(most, na + nb - most)

    few = members.where(F.col("members") <= SMALL_REGION).select("pivot", "doc_id", "n", "at")
    pairs = few.toDF("pivot", "a", "na", "pa").join(few.toDF("pivot", "b", "nb", "pb"), "pivot").where(
        (F.col("a") < F.col("b")) & may_link(F.col("na"), F.col("pa"), F.col("nb"), F.col("pb")))
    stars = members.where((F.col("members") > SMALL_REGION) & (F.col("centre.doc_id") < F.col("doc_id"))
                          & may_link(F.col("n"), F.col("at"), F.col("centre.n"), F.col("centre.at")))
    pairs = files.save(pairs.select("a", "b").union(stars.select("centre.doc_id", "doc_id")).distinct(), "pairs")
    large = files.save(members.where(F.col("members") > SMALL_REGION).select(F.col("centre.doc_id").alias("centre"), "doc_id", "n").distinct(), "large_regions")
    files.remove("regions")
    involved = pairs.select("a").union(pairs.select("b")).union(large.select("doc_id")).distinct().withColumnRenamed("a", "doc_id")
    sets = files.save(_sets_of(texts.join(involved, "doc_id", "left_semi"), size), "shingle_sets")
    links = files.save(_measured(pairs, sets).where(close(F.col("common"), F.col("either"))).select("a", "b"), "links")
    ends = files.save(_link_counts(links, large, sets, similarity, cell_shingles), "link_counts")
    found = components(links)
    more = files.save(_links_of_rest(large, found, sets, similarity, cell_shingles), "more_links")
    files.remove("pairs", "large_regions", "shingle_sets")
    if not more.isEmpty():
        links = links.union(more)
        found = components(links)

    classes = classes.select("n", "one", "two", F.col("doc_id").alias("node")).join(found, "node", "left").join(ends, "node", "left").select(
        "n", "one", "two", F.coalesce("component", "node").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    result = sketches.drop("pivots").join(classes, ["n", "one", "two"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    result = files.save(result, "similar_documents")
    files.remove("sketches", "links", "more_links", "link_counts")
    return result
