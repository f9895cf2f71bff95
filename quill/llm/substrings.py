"""Removal of repeated passages by super-k-mer partitioning.

A window is a fixed number of consecutive words. The minimiser of a window is
the smallest hash among the short word groups inside it; equal windows have
equal minimisers. Consecutive windows that share a minimiser travel as one
packed string to the bucket of that minimiser, so a word is sent about three
times and not once for every window. Sorting the windows of a bucket brings
equal ones together, and every occurrence but the first is marked.

A string that occurs again within one task's buffer is not sent again: all its
windows are repeats, whatever the other tasks hold. So a passage that a third
of all documents share reaches its bucket once for each buffer.

The windows across the edges of such a passage differ from document to document
but can share its minimiser. The packed words of each minimiser are therefore
counted first, in a sample of the documents. Windows of those with more than a
fair share travel alone, as two hashes, to buckets that depend on the whole
window. Equal windows still meet, whichever minimisers the sample finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quill.llm.columns import id_and_text, slices, tasks_for
from quill.llm.word_hashes import WordHashes, group_hashes, mixed

# Words in a group whose hash can be a minimiser.
GROUP_WORDS = 3
# Words that a task buffers before it sends its strings.
BUFFER_WORDS = 1_500_000
# Parts of a bucket that are sorted one after another, to bound memory; as many again hold the windows that travel alone.
PARTS = 4
# One of so many documents is in the sample that finds frequent minimisers.
SAMPLED = 32

PACKED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64()), ("words", pa.large_binary())])
WINDOWS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("one", pa.uint64()), ("two", pa.uint64())])
RANGES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive numbers."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:len(x) - step], x[step:])
        have += step
    return x


def merged_ranges(doc: np.ndarray, start: np.ndarray, width: int) -> pa.Table:
    """Ranges of words that the windows at these starts cover; sorted by document and start."""
    if not len(doc):
        return RANGES.empty_table()
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + width)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(doc)] - 1
    return pa.table([doc[first], start[first], start[last] + width], schema=RANGES)


def to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


@dataclass
class Runs:
    """Runs of consecutive windows with the same minimiser: their document, and first and last word there and in the buffer."""

    word_hashes: np.ndarray
    minimiser: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def only(self, rows: np.ndarray) -> Runs:
        return Runs(self.word_hashes, *(x[rows] for x in (self.minimiser, self.doc, self.start, self.begin, self.end)))


def runs_of(docs: list[tuple[int, list[bytes]]], hashes: WordHashes, window: int) -> Runs:
    """The runs of documents that all have at least ``window`` words."""
    lengths = np.array([len(words) for _, words in docs])
    word_hashes = hashes([w for _, doc in docs for w in doc])
    ids = np.array([doc_id for doc_id, _ in docs], np.int64)
    first_word = np.cumsum(lengths) - lengths
    doc_of = np.repeat(np.arange(len(docs)), lengths)
    minimiser = sliding_minimum(group_hashes(word_hashes, GROUP_WORDS), window - GROUP_WORDS + 1)
    at = np.flatnonzero(doc_of[:len(minimiser)] == doc_of[window - 1:])  # windows within one document
    own = minimiser[at]
    new = np.r_[True, (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)]
    run = np.flatnonzero(new)
    begin, end = at[run], at[np.r_[run[1:], len(at)] - 1] + window
    return Runs(word_hashes, own[run], ids[doc_of[begin]], begin - first_word[doc_of[begin]], begin, end)


def window_hashes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of every window; together they tell windows apart."""
    return group_hashes(words, window), group_hashes(mixed(words + np.uint64(1)), window)


def by_part(key: np.ndarray, table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Each key and its rows."""
    order = np.argsort(key, kind="stable")
    key, table = key[order], table.take(order)
    cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield int(key[a]), table.slice(a, b - a)


def pack_windows(runs: Runs, window: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """``bucket, part, data`` of the single windows of these runs; of equal ones only the earliest is sent, the others are repeats."""
    if not len(runs.begin):
        return
    counts = runs.end - runs.begin - window + 1
    run_of = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(run_of)) - (np.cumsum(counts) - counts)[run_of]
    one, two = (h[runs.begin[run_of] + step] for h in window_hashes(runs.word_hashes, window))
    windows = pa.table([runs.doc[run_of], runs.start[run_of] + step, one, two], schema=WINDOWS)
    first, again = split_windows(windows)
    if len(again):
        yield int(one[0] % np.uint64(buckets)), -1, to_bytes(covered(windows, again, window))
    key = (one[first] % np.uint64(buckets * PARTS)).astype(np.int64)
    for key, table in by_part(key, windows.take(first)):
        yield key // PARTS, PARTS + key % PARTS, to_bytes(table)


def pack_buffer(docs: list[tuple[int, list[bytes]]], hashes: WordHashes, window: int, buckets: int,
                frequent: np.ndarray = np.empty(0, np.uint64)) -> Iterator[tuple[int, int, bytes]]:
    """``bucket, part, data`` of a buffer's packed strings, and of its ranges known to be repeats (part -1).

    Windows with a ``frequent`` minimiser travel alone, in parts from ``PARTS`` on.
    """
    docs = [d for d in docs if len(d[1]) >= window]
    if not docs:
        return
    words = [w for _, doc in docs for w in doc]
    runs = runs_of(docs, hashes, window)
    if len(frequent):
        alone = np.isin(runs.minimiser, frequent)
        yield from pack_windows(runs.only(alone), window, buckets)
        runs = runs.only(~alone)
        if not len(runs.begin):
            return
    own, doc, start, begin, end = runs.minimiser, runs.doc, runs.start, runs.begin, runs.end
    packed = np.array([b" ".join(words[a:b]) for a, b in zip(begin.tolist(), end.tolist())], object)
    # Of equal strings only the earliest is sent.
    earliest: dict[bytes, int] = {}
    order = np.lexsort((start, doc))
    sent = np.fromiter((earliest.setdefault(packed[i], i) == i for i in order.tolist()), bool, len(order))
    again = order[~sent]
    if len(again):
        repeats = pa.table([doc[again], start[again], start[again] + end[again] - begin[again]], schema=RANGES)
        yield int(own[again[0]] % np.uint64(buckets)), -1, to_bytes(repeats)
    sent = order[sent]
    bucket, part = (own[sent] % np.uint64(buckets)).astype(np.int64), (own[sent] // np.uint64(buckets) % np.uint64(PARTS)).astype(np.int64)
    table = pa.table([doc[sent], start[sent], end[sent] - begin[sent], pa.array(packed[sent], pa.large_binary())], schema=PACKED)
    for key, rows in by_part(bucket * PARTS + part, table):
        yield key // PARTS, key % PARTS, to_bytes(rows)


def split_windows(windows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the earliest of equal windows, and of the others."""
    doc, start, one, two = (windows[name].to_numpy() for name in WINDOWS.names)
    order = np.lexsort((start, doc, two, one))
    one, two = one[order], two[order]
    again = np.r_[False, (one[1:] == one[:-1]) & (two[1:] == two[:-1])][:len(order)]
    return order[~again], order[again]


def covered(windows: pa.Table, rows: np.ndarray, window: int) -> pa.Table:
    """Ranges that these rows' windows cover."""
    doc, start = windows["doc_id"].to_numpy()[rows], windows["start"].to_numpy()[rows]
    order = np.lexsort((start, doc))
    return merged_ranges(doc[order], start[order], window)


def repeated_windows(strings: pa.Table, hashes: WordHashes, window: int) -> pa.Table:
    """Ranges covered by windows that occur earlier among these strings; windows are told apart by 128 bits."""
    lengths = strings["n_words"].to_numpy()
    words = hashes(b" ".join(strings["words"].to_pylist()).split())
    string_of = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(string_of[:len(words) - window + 1] == string_of[window - 1:])
    one, two = (h[at] for h in window_hashes(words, window))
    doc = strings["doc_id"].to_numpy()[string_of[at]]
    start = strings["start"].to_numpy()[string_of[at]] + at - (np.cumsum(lengths) - lengths)[string_of[at]]
    windows = pa.table([doc, start, one, two], schema=WINDOWS)
    return covered(windows, split_windows(windows)[1], window)


def frequent_minimisers(texts: DataFrame, window: int, buckets: int, sampled: int = SAMPLED) -> np.ndarray:
    """Minimisers with more packed words than a part of a bucket has on average, from one of ``sampled`` documents; sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            split = [(0, text.as_py().split()) for text in batch["text"]]
            docs = [d for d in split if len(d[1]) >= window]
            if docs:
                runs = runs_of(docs, hashes, window)
                own, at = np.unique(runs.minimiser, return_inverse=True)
                words = np.bincount(at, runs.end - runs.begin).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(words)], ["minimiser", "words"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(sampled)) == 0)
    counts = sample.mapInArrow(count, "minimiser long, words long").groupBy("minimiser").agg(F.sum("words").alias("words")).persist(StorageLevel.DISK_ONLY)
    total = counts.agg(F.sum("words")).first()[0] or 0
    found = counts.where(F.col("words") * buckets * PARTS > total).select("minimiser").toPandas()["minimiser"]
    counts.unpersist()
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def packed_windows(texts: DataFrame, window: int, buckets: int, sampled: int = SAMPLED) -> DataFrame:
    """``bucket, part, data``: what each task sends to the buckets."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_minimisers(texts, window, buckets, sampled))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0

        def flush() -> pa.RecordBatch:
            rows = list(pack_buffer(held, hashes, window, buckets, shared.value))
            held.clear()
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))], ["bucket", "part", "data"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append((doc_id, text.as_py().split()))
                size += len(held[-1][1])
                if size >= BUFFER_WORDS:
                    size = 0
                    yield flush()
        yield flush()

    return texts.mapInArrow(pack, "bucket int, part int, data binary")


def repeated_ranges(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, end``: word ranges covered by windows that start earlier elsewhere.

    Earlier means in a document with a smaller id, or before in the same
    document. Ranges of a document can overlap. Ids must be unique and not null.
    """
    buckets = tasks_for(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, part = WordHashes(), [], -1

        def repeats() -> list[pa.RecordBatch]:
            table = pa.concat_tables(held)
            found = repeated_windows(table, hashes, window) if part < PARTS else covered(table, split_windows(table)[1], window)
            return found.to_batches()

        for batch in batches:
            for this, data in zip(batch["part"].to_pylist(), batch["data"]):
                if this < 0:
                    yield from from_bytes(data.as_py()).to_batches()
                    continue
                if this != part and held:
                    yield from repeats()
                    held = []
                part = this
                held.append(from_bytes(data.as_py()))
        if held:
            yield from repeats()

    packed = packed_windows(id_and_text(docs, id_col, text_col, as_bytes=True), window, buckets)
    return packed.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("part").mapInArrow(
        count, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   whole_rows: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every document without its repeated words, which one space joins.

    Words are runs of anything but ASCII white space. A null or empty text has
    no words. Documents shorter than a window stay whole. ``whole_rows`` adds
    each document's row as it was, in a column ``row``.
    """
    ranges = repeated_ranges(docs, window, id_col, text_col)
    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"].to_pylist()):
                words = text.as_py().split()
                if not ranges:
                    rows.append((len(words), 0, b" ".join(words)))
                    continue
                keep = np.ones(len(words), bool)
                for r in ranges:
                    keep[r["start"]:r["end"]] = False
                left = [words[i] for i in np.flatnonzero(keep)]
                rows.append((len(words), len(words) - len(left), b" ".join(left)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))] if rows else [
                pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary())]
            names = ["doc_id", "n_words", "n_removed", "text"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, *(batch[c] for c in carried)], [*names, *carried])

    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, text binary")
    if whole_rows:
        # The text is taken from the row after the join, so it is sent once.
        rows = docs.select(F.col(id_col).alias("doc_id"), F.struct("*").alias("row")).join(by_doc, "doc_id", "left")
        texts = rows.select("doc_id", F.coalesce(F.col("row")[text_col].cast("string"), F.lit("")).cast("binary").alias("text"), "ranges", "row")
        schema = schema.add(rows.schema["row"])
    else:
        texts = id_and_text(docs, id_col, text_col, as_bytes=True).join(by_doc, "doc_id", "left")
    carried = texts.columns[3:]
    cut = texts.mapInArrow(remove, schema)
    return cut.withColumn("text", F.col("text").cast("string"))
