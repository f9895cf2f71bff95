"""Cross-tokenizer alignment: which tokens of one tokenizer stand for which of another.

Both tokenizers cut the same bytes, so tokens correspond where their byte ranges
overlap. Copies of a text are found first, by a shuffle of full texts; each
distinct text is tokenised and aligned once, and its copies only add weight to
the counts of its token pairs. Measures go back to the documents by text digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quill.llm.byte_pairs import Ranks
from quill.llm.columns import slices
from quill.llm.memory import kept_by_worker
from quill.session import stored

ALIGNED = ("text_sha binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, links array<int>")
SLICE_BYTES = 1 << 20
# Pairs whose counts are broadcast at a time, 20 bytes each.
BLOCK_PAIRS = 2_000_000


def _runs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order, and how often each occurs."""
    numbers = np.sort(numbers)
    firsts = np.flatnonzero(np.diff(numbers, prepend=-1))
    return numbers[firsts], np.diff(np.append(firsts, len(numbers)))


class Aligner:
    """Tokenises texts twice and aligns the tokens, within one task."""

    def __init__(self, ranks: Ranks, piece_model: bytes):
        import sentencepiece
        import tiktoken

        self.bytewise = tiktoken.Encoding("ranks", pat_str=ranks.pattern, mergeable_ranks=ranks.tokens, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.length_a = np.zeros(max(ranks.tokens.values()) + 1, np.int64)
        self.length_a[list(ranks.tokens.values())] = [len(token) for token in ranks.tokens]
        self.data_b = np.array([self._piece(i) for i in range(self.pieces.get_piece_size())], object)
        self.length_b = np.array([len(data) for data in self.data_b])
        # An id as it is written inside a group, and at its end.
        self.text_a, self.text_b = ([np.array([f"{i}{end}" for i in range(len(lengths))], object) for end in ends]
                                    for lengths, ends in ((self.length_a, ",|"), (self.length_b, ",;")))

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[str], list[np.ndarray], list[np.ndarray]]:
        """For the texts: ``(n_a, n_b, n_groups, n_links)``, groups, distinct pairs, and the number of links of each pair."""
        want = [b" " + text.encode() for text in texts]
        a_ids, b_ids = [self.bytewise.encode_ordinary(" " + text) for text in texts], self.pieces.encode(texts, num_threads=1)
        n_a, n_b = (np.array([len(i) for i in ids]) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
        # The byte-level tokenizer always gives the text back; the other may change it.
        given = b"".join(self.data_b[b].tolist())
        stops = np.concatenate([[0], self.length_b[b].cumsum()])[np.concatenate([[0], n_b.cumsum()])].tolist()
        same = np.array([len(w) > 1 and given[i:j] == w for w, i, j in zip(want, stops, stops[1:])], bool)
        a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
        n_a, n_b = n_a * same, n_b * same
        a_ends, b_ends = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        text_ends = np.concatenate([[0], a_ends])[n_a.cumsum()]
        # Each stretch between neighbouring ends lies in one token of either side: one link.
        ends, sides = _runs(np.concatenate([a_ends, b_ends]))
        shared = ends[sides == 2]
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        linked_a, linked_b = a[np.searchsorted(a_ends, starts, "right")], b[np.searchsorted(b_ends, starts, "right")]
        n_groups, n_links = (np.diff(np.searchsorted(e, text_ends, "right"), prepend=0) for e in (shared, ends))
        # A text's number and a pair fit into one integer.
        n_pairs = len(self.length_a) * len(self.length_b)
        pairs, links = _runs(np.repeat(np.arange(len(texts)), n_links) * n_pairs + linked_a * len(self.length_b) + linked_b)
        cuts = np.searchsorted(pairs, np.arange(1, len(texts)) * n_pairs)
        pairs = pairs % n_pairs
        pairs = pairs // len(self.length_b) << 32 | pairs % len(self.length_b)
        groups = self._groups(a, b, a_ends, b_ends, shared, n_a + n_b)
        return [n_a, n_b, n_groups, n_links], groups, np.split(pairs, cuts), np.split(links, cuts)

    def _groups(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, shared: np.ndarray,
                lengths: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text."""
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        tokens = np.concatenate([
            np.where(shared[a_group] == a_ends, self.text_a[1][a], self.text_a[0][a]),
            np.where(shared[b_group] == b_ends, self.text_b[1][b], self.text_b[0][b])])
        tokens = tokens[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")].tolist()
        stops = lengths.cumsum().tolist()
        return ["".join(tokens[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]


def _lists(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *[len(x) for x in arrays]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).astype(dtype)))


def align_distinct(docs: DataFrame, ranks: Ranks, piece_model: bytes, text_col: str = "text") -> DataFrame:
    """One row for each distinct text: its digest, copies, aligned tokens and token pairs.

    ``groups`` lists the ids between byte offsets where tokens of both sides
    end. ``pairs`` holds the distinct pairs of overlapping tokens (the first
    tokenizer's id in the upper 32 bits) and ``links`` how often each occurs.
    A text that a tokenizer doesn't give back byte by byte has no tokens. Null
    and empty texts have no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, piece_model))
    key = (ranks.digest, ranks.pattern, hashlib.sha256(piece_model).hexdigest())
    text = F.col(text_col).cast("string")
    distinct = docs.select(text.alias("text")).where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_by_worker(key, lambda: Aligner(*shared.value))
        for batch in slices(batches, "text", SLICE_BYTES):
            counts, groups, pairs, links = aligner.align(batch["text"].to_pylist())
            columns = [batch["text_sha"], batch["copies"], *map(pa.array, counts), pa.array(groups), _lists(pairs, np.int64), _lists(links, np.int32)]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in ALIGNED.split(", ")])

    return distinct.select(_digest(F.col("text")).alias("text_sha"), "copies", "text").mapInArrow(align, ALIGNED)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every token pair, in how many documents it is linked, and whether no pair of its first id has more."""
    pairs = aligned.select("copies", F.explode_outer("pairs").alias("pair")).where(F.col("pair").isNotNull())
    counts = pairs.groupBy("pair").agg(F.sum("copies").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "documents", (F.col("documents") == most).alias("best"))


def _measured(aligned: DataFrame, block: DataFrame) -> DataFrame:
    """Every text's links among the pairs of ``block``: how many are the best of their first id, and the sum of their counts."""
    table = block.orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), table["documents"].to_numpy(), table["best"].to_numpy(zero_copy_only=False)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, documents, best = shared.value
        for batch in slices(batches, "pairs"):
            pairs, links = batch["pairs"].flatten().to_numpy(), batch["links"].flatten().to_numpy()
            at = np.searchsorted(codes, pairs).clip(max=len(codes) - 1)
            links = np.where(codes[at] == pairs, links, 0)
            ends = batch["pairs"].value_lengths().to_numpy().cumsum()
            sums = [np.diff(np.concatenate([[0], x.cumsum()])[ends], prepend=0) for x in (links * best[at], links * documents[at])]
            yield pa.RecordBatch.from_arrays([batch["text_sha"], *map(pa.array, sums)], ["text_sha", "n_best", "count_sum"])

    return aligned.select("text_sha", "pairs", "links").mapInArrow(look_up, "text_sha binary, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, ranks: Ranks, piece_model: bytes, groups: Column | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentence-piece model (B) in every document.

    A reads the text behind one space, as B does by itself. Returns ``doc_id,
    n_a, n_b, n_groups, n_links, n_best, count_sum, groups``: numbers of tokens,
    of groups and of linked token pairs; how many links are, by number of
    documents in the whole corpus, the most common for their A token (ties
    included); and the sum of those numbers. ``groups`` can replace the list of
    ids by something smaller made of it, such as a digest.

    Every row gives one row, repeated ids and texts included. Null and empty
    texts, and those that a tokenizer doesn't give back byte by byte, have zeros and no groups.
    """
    kept = F.when(F.length("groups") > 0, F.col("groups") if groups is None else groups)
    # Tokenised once: counting pairs and looking them up both read it.
    aligned = stored(align_distinct(docs, ranks, piece_model, text_col).withColumn("groups", kept), "aligned_texts")
    counts = stored(pair_counts(aligned), "token_pairs")
    blocks = max(1, -(-counts.count() // BLOCK_PAIRS))
    block = F.pmod(F.xxhash64("pair"), F.lit(blocks))
    parts = [_measured(aligned, counts.where(block == i)) for i in range(blocks)] if counts.take(1) else []
    names = ["n_a", "n_b", "n_groups", "n_links"]
    measures = aligned.select("text_sha", *names, "groups", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    if parts:
        summed = parts[0]
        for part in parts[1:]:
            summed = summed.unionByName(part)
        if blocks > 1:
            summed = summed.groupBy("text_sha").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        measures = measures.drop("n_best", "count_sum").join(summed, "text_sha")
    rows = docs.select(F.col(id_col).alias("doc_id"), _digest(F.col(text_col).cast("string")).alias("text_sha"))
    zeros = [F.coalesce(c, F.lit(0)).alias(c) for c in [*names, "n_best", "count_sum"]]
    return rows.join(measures, "text_sha", "left").select("doc_id", *zeros, F.coalesce("groups", F.lit("")).alias("groups"))
