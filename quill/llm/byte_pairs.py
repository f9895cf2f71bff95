"""Byte-level BPE encoding and decoding.

Spark hands each task a part of the documents. The task splits them into
pieces and joins the bytes of each piece that it has not met before: of all
neighbouring parts that form a token together, those of the lowest rank go
first, the leftmost of equal ones, until no two parts form a token.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quill.llm.columns import id_and_text, slices
from quill.llm.memory import Recent, kept_by_worker

# Bytes of a piece that are searched for the lowest rank after every step; longer pieces keep their pairs in order.
SHORT_PIECE = 128
# Text or ids taken apart at a time; as Python objects they take some ten times as much.
SLICE_BYTES = 1 << 20
NO_TOKEN = 1 << 32


class Ranks:
    """A rank file: the bytes of every token with its rank, which is its id."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.pattern = pattern
        self.digest = hashlib.sha256(rank_file).hexdigest()
        self.tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}

    @classmethod
    def read(cls, path: str, pattern: str) -> Ranks:
        with open(path, "rb") as file:
            return cls(file.read(), pattern)


def merge_short(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece's tokens; the time grows with the square of its length."""
    rank = ranks.get
    parts = [data[i:i + 1] for i in range(len(data))]
    pairs = [rank(data[i:i + 2], NO_TOKEN) for i in range(len(data) - 1)]
    while pairs and (lowest := min(pairs)) != NO_TOKEN:
        at = pairs.index(lowest)
        del pairs[at]
        part = parts[at] = parts[at] + parts.pop(at + 1)
        if at < len(pairs):
            pairs[at] = rank(part + parts[at + 1], NO_TOKEN)
        if at:
            pairs[at - 1] = rank(parts[at - 1] + part, NO_TOKEN)
    return [ranks[part] for part in parts]


def merge_long(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for pieces of any length."""
    stops, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))  # of the part that starts here; 0 if none does
    pairs = [(ranks[data[i:i + 2]], i, i + 2) for i in range(len(data) - 1) if data[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = stops[start]
        if not middle or middle == len(data) or stops[middle] != stop:
            continue  # one of both parts has grown
        stops[start], stops[middle] = stop, 0
        grown = [(before[start], stop)] if start else []
        if stop < len(data):
            before[stop] = start
            grown.append((start, stops[stop]))
        for i, j in grown:
            if data[i:j] in ranks:
                heappush(pairs, (ranks[data[i:j]], i, j))
    return [ranks[data[i:stop]] for i, stop in enumerate(stops) if stop]


class Coder:
    """Encodes and decodes within one task."""

    def __init__(self, ranks: Ranks):
        import regex

        self.ranks = ranks.tokens
        self.pieces = regex.compile(ranks.pattern).findall
        self.double_space = regex.compile(r"\s\s").search
        self.tokens = {i: token for token, i in ranks.tokens.items()}
        self.coded = Recent()

    def _merge(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.ranks:
            return self.ranks[data].to_bytes(4, "little")
        return array("I", (merge_short if len(data) <= SHORT_PIECE else merge_long)(data, self.ranks)).tobytes()

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text that the pattern splits as it splits the whole: it never joins two words, but may join white space."""
        if self.double_space(text):
            return self.pieces(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [self._chunks(text) for text in texts]
        self.coded.turn()
        new = {chunk: self.pieces(chunk) for chunk in self.coded.missing(set().union(*split))}
        pieces = self.coded.missing({piece for pieces in new.values() for piece in pieces})
        self.coded.learn(pieces, map(self._merge, pieces))
        coded = self.coded.known
        cut = [chunk for chunk, pieces in new.items() if len(pieces) != 1]  # any other is a piece itself
        self.coded.learn(cut, [b"".join([coded[p] for p in new[chunk]]) for chunk in cut])
        return [b"".join([coded[c] for c in chunks]) for chunks in split]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each array of ids."""
        token = self.tokens.get
        return [b"".join([token(i, b"") for i in one.tolist()]) for one in ids]


def _coder(ranks: Ranks) -> Coder:
    return kept_by_worker((ranks.digest, ranks.pattern), lambda: Coder(ranks))


def encode_texts(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every document; a null or empty text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids = coder.encode(batch["text"].to_pylist())
            offsets = np.cumsum([0, *[len(i) // 4 for i in ids]], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(coded: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``decoded``, the bytes of the row's ``ids``, to ``doc_id, ids``; no ids give no bytes."""
    shared = coded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in slices(batches, "ids", SLICE_BYTES):
            lists = [np.empty(0, np.int32) if ids.values is None else ids.values.to_numpy() for ids in batch["ids"]]
            decoded = pa.array(coder.decode(lists), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], decoded], ["doc_id", "ids", "decoded"])

    return coded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
