"""Cost-balanced packing of tokenised documents into fixed-length sequences.

Attention makes a document's cost grow with its length and with its length
squared. Documents are taken from the longest to the shortest, and each goes to
the cheapest sequence that still has room for it, so sequences of equal length
also take about equal time to train on. Where no sequence has room for the
whole document, it is cut.

Packing works on a buffer of documents within each task and needs no shuffle.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quill.llm.columns import id_and_text, slices
from quill.llm.memory import Recent, kept_by_worker

# Latin letters with marks behind them. If the tokenizer ignores case and cuts there, both parts are known from other words.
MARKED = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]*)")
# Stands between words that are tokenised in one call, and the number of these words.
MARK, CALL_WORDS = "\0", 256
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def balance(lengths: list[int], capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these lengths: ``(document, start, length, sequence, offset)`` for every piece.

    Uses as few sequences as the sum of lengths allows. A piece of n tokens
    costs ``n + quadratic * n * n``.
    """
    sequences = -(-sum(lengths) // capacity)
    room = np.full(sequences, capacity)
    cost = np.zeros(sequences)
    pieces = []

    def put(doc: int, start: int, length: int, seq: int) -> None:
        pieces.append((doc, start, length, seq, capacity - int(room[seq])))
        room[seq] -= length
        cost[seq] += length + quadratic * length * length

    full = 0
    rest = []
    for doc, length in enumerate(lengths):
        for k in range(length // capacity):
            put(doc, k * capacity, capacity, full)
            full += 1
        if length % capacity:
            rest.append((-(length % capacity), doc))
    for negative, doc in sorted(rest):
        left, start = -negative, lengths[doc] + negative
        while left:
            fits = np.where(room >= left, cost, np.inf)
            seq = int(fits.argmin())
            if fits[seq] == np.inf:
                seq = int(np.where(room > 0, cost, np.inf).argmin())
            length = min(left, int(room[seq]))
            put(doc, start, length, seq)
            start, left = start + length, left - length
    return pieces


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers, each distinct word tokenised once.

    The tokenizer must drop white space, so that words are independent.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.words = Recent()
        probe = [c.ids for c in self.tokenizer.encode_batch_fast(["Xylo,;", "xylo", ",;"], add_special_tokens=False)]
        self.cuts_marks = probe[0] == probe[1] + probe[2]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Many words go into one call, with a character between them that no other has."""
        plain = ["" if MARK in word else word for word in words]
        lines = [f" {MARK} ".join(plain[at:at + CALL_WORDS]) for at in range(0, len(words), CALL_WORDS)]
        mark, *coded = [np.array(c.ids, "<u4") for c in self.tokenizer.encode_batch_fast([MARK, *lines], add_special_tokens=False)]
        if len(mark) != 1:
            return [array("I", c.ids).tobytes() for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        out = []
        for ids in coded:
            data, cuts = ids.tobytes(), (np.flatnonzero(ids == mark[0]) * 4).tolist()
            out += [data[start:stop] for start, stop in zip([0, *[cut + 4 for cut in cuts]], [*cuts, len(data)])]
        for i in [i for i, word in enumerate(words) if MARK in word]:
            out[i] = array("I", self.tokenizer.encode(words[i], add_special_tokens=False).ids).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.words.turn()
        new = self.words.missing(set().union(*split))
        marked = {word: (found[1].lower(), found[2]) for word in new
                  if (found := MARKED.fullmatch(word)) and (found[2] or not word.islower())} if self.cuts_marks else {}
        if plain := self.words.missing({part for parts in marked.values() for part in parts}.union(w for w in new if w not in marked)):
            self.words.learn(plain, self._encode_words(plain))
        known = self.words.known
        self.words.learn(list(marked), [known[word] + known[marks] for word, marks in marked.values()])
        return [b"".join([known[w] for w in words]) for words in split]


def _words_of(tokenizer_json: str) -> WordIds:
    return kept_by_worker(hashlib.sha256(tokenizer_json.encode()).hexdigest(), lambda: WordIds(tokenizer_json))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096, quadratic: float = 1 / 4096,
                   buffer_sequences: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and pack it into sequences.

    Returns one row for each piece of a document: where it starts among the
    document's ids, its ids (little-endian 32-bit numbers), and its place in a
    sequence. A null or empty text is one ``end_id``. Documents are never
    dropped, and only the last sequence of a buffer can be short. Input whose
    rows keep their order when a task runs again, such as files, gives the
    same sequences again.
    """

    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _words_of(shared.value), np.array([end_id], "<u4").tobytes()
        task, sequences = TaskContext.get().partitionId() << 36, 0
        held: list[tuple[int, bytes]] = []
        tokens = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequences, tokens
            lengths = [len(ids) // 4 for _, ids in held]
            rows = [(held[d][0], start, n, held[d][1][4 * start:4 * (start + n)], lengths[d], task + sequences + seq, offset)
                    for d, start, n, seq, offset in balance(lengths, capacity, quadratic)]
            sequences += -(-tokens // capacity)
            held.clear()
            tokens = 0
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in slices(batches, "text"):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"].to_pylist())):
                held.append((doc_id, ids + end))
                tokens += len(held[-1][1]) // 4
                if tokens >= capacity * buffer_sequences:
                    yield flush()
        if held:
            yield flush()

    return id_and_text(docs, id_col, text_col).mapInArrow(pack, PIECES)
