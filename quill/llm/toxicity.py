"""Toxicity scores from the nearest labelled examples.

Documents and examples are TF-IDF vectors over terms that mark toxic text:
whole words and beginnings of words that are far more frequent in toxic
examples than in others. The examples with the largest cosine vote with their
similarity as weight, and their ids come with the score as evidence.

The examples' postings lie in blocks, each with the largest weight of every
term that it holds. These bound the cosine that a block can reach, so a search reads the
blocks from the best bound down and stops, with the exact result, once no block
can hold a nearer example.

The number of examples is bounded; the document frequencies behind the weights
come from all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.columns import id_and_text, slices
from quill.session import work_root

WORDS = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that count as terms.
BEGINNINGS = range(3, 9)
BLOCK_ROWS = 64
# Distinct words whose terms a task remembers at a time.
REMEMBERED_WORDS = 250_000
ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}


def terms_of(word: str) -> list[str]:
    """A word's terms: its beginnings, and the word itself behind an equals sign."""
    return ["=" + word, *(word[:n] for n in BEGINNINGS if n <= len(word))]


class TermCounter:
    """Counts the known terms of texts, by number."""

    def __init__(self, terms: list[str]):
        self.numbers = {term: n for n, term in enumerate(terms)}
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str) -> dict[int, int]:
        found: dict[int, int] = {}
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word, times in Counter(WORDS.findall(text.lower())).items():
            numbers = known.get(word)
            if numbers is None:
                numbers = known[word] = tuple(self.numbers[t] for t in terms_of(word) if t in self.numbers)
            for n in numbers:
                found[n] = found.get(n, 0) + times
        return found


@dataclass
class Examples:
    """Labelled examples as unit vectors over ``terms``, in blocks. Those without any of the terms only count towards ``without_terms``.

    A block has a row of weights for each term in ``held``, sorted numbers; without ``held``, for every term.
    """

    terms: list[str]
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    blocks: Sequence[np.ndarray]  # of each block: term, row
    share: float
    without_terms: float
    held: list[np.ndarray] | None = None

    def __post_init__(self) -> None:
        if self.held is None:
            self.held = [np.arange(len(self.terms))] * len(self.blocks)
        terms = np.concatenate([np.empty(0, np.int64), *self.held])
        order = np.argsort(terms, kind="stable")
        self.starts = np.searchsorted(terms[order], np.arange(len(self.terms) + 1))
        self.block_of = np.repeat(np.arange(len(self.blocks)), [len(h) for h in self.held])[order]
        self.most = np.concatenate([np.empty(0), *(b.max(axis=1) for b in self.blocks)])[order]

    def nearest(self, counts: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k nearest examples, the nearest first; only those with a common term."""
        numbers = np.fromiter(counts, np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[numbers]
        weights /= np.linalg.norm(weights)
        order = np.argsort(numbers)
        numbers, weights = numbers[order], weights[order]
        bounds = np.zeros(len(self.blocks))
        for term, weight in zip(numbers, weights):
            at = slice(self.starts[term], self.starts[term + 1])
            bounds[self.block_of[at]] += weight * self.most[at]
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(rows) == k and bounds[block] < cosines[-1]:
                break
            rows = np.r_[rows, np.arange(BLOCK_ROWS) + block * BLOCK_ROWS]
            held = self.held[block]
            at = np.minimum(np.searchsorted(held, numbers), len(held) - 1)
            common = held[at] == numbers
            cosines = np.r_[cosines, weights[common] @ self.blocks[block][at[common]]]
            best = np.lexsort((rows, -cosines))[:k]
            rows, cosines = rows[best], cosines[best]
        return rows[cosines > 0], cosines[cosines > 0]

    def score(self, counts: dict[int, int], k: int) -> tuple[float, list[int]]:
        """The toxic share of the votes, and the ids of the nearest examples; the share among all examples has one vote."""
        if not counts:
            return self.without_terms, []
        rows, cosines = self.nearest(counts, k)
        return float((cosines @ self.toxic[rows] + self.share) / (cosines.sum() + 1)), self.ids[rows].tolist()


def _per_text(docs: DataFrame, schema: str, rows_of: Callable[[Iterator[tuple[dict, dict]]], Iterator[tuple]], terms: list[str] | None) -> DataFrame:
    """Rows that ``rows_of`` makes from a task's rows and the counts of their terms (all terms if None)."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = (lambda text: {t: 1 for w in set(WORDS.findall(text.lower())) for t in terms_of(w)}) if terms is None else TermCounter(shared.value)
        for batch in slices(batches, "text"):
            others = batch.drop_columns(["text"]).to_pylist()
            made = list(rows_of((row, count(text.as_py())) for row, text in zip(others, batch["text"])))
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)

    names, types = zip(*[(field.split()[0], ARROW_TYPES[field.split()[1]]) for field in schema.split(", ")])
    return docs.mapInArrow(run, schema)


def _document_frequencies(texts: Iterator[tuple[dict, dict]]) -> Iterator[tuple]:
    found: Counter = Counter()
    for _, counts in texts:
        found.update(counts.keys())
    yield from found.items()


def fit_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most_examples: int = 20_000, least_examples: int = 5, least_odds: float = 20.0) -> Examples:
    """Choose terms and index up to ``most_examples`` labelled documents, drawn by a hash of their id.

    A term must occur in ``least_examples`` toxic examples, however many there
    are, and ``least_odds`` times as often there as in the others. Rows of
    ``labels`` with a null label or without a document don't count.
    """
    work_root(docs.sparkSession)
    given = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    drawn = given.select(F.col(id_col).alias("doc_id"), (F.col(label_col) > 0).cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_examples)
    texts = id_and_text(docs, id_col, text_col)
    examples = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "text").checkpoint()
    total = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)

    def frequencies(rows: DataFrame, terms: list[str] | None, kind: str) -> DataFrame:
        return _per_text(rows, f"term {kind}, n long", _document_frequencies, terms).groupBy("term").agg(F.sum("n").alias("n"))

    often = {r.term: r.n for r in frequencies(examples.where("toxic = 1"), None, "string").where(F.col("n") >= least_examples).collect()}
    candidates = sorted(often)
    elsewhere = {candidates[r.term]: r.n for r in frequencies(examples.where("toxic = 0"), candidates, "long").collect()}
    terms = [t for t in candidates if often[t] * clean >= least_odds * elsewhere.get(t, 0) * toxic]

    found = {r.term: r.n for r in frequencies(texts, terms, "long").collect()}
    idf = np.log((1 + texts.count()) / (1 + np.array([found.get(n, 0) for n in range(len(terms))], float))) + 1
    vectors = _per_text(examples, "doc_id long, toxic long, terms array<long>, times array<long>",
                        lambda rows: ((r["doc_id"], r["toxic"], list(c), list(c.values())) for r, c in rows), terms).collect()
    having = sorted((r for r in vectors if r.terms), key=lambda r: (min(r.terms), r.doc_id))  # like examples in one block
    blocks, held = [], []
    for start in range(0, len(having), BLOCK_ROWS):
        rows = having[start:start + BLOCK_ROWS]
        held.append(np.unique(np.concatenate([r.terms for r in rows])))
        blocks.append(np.zeros((len(held[-1]), BLOCK_ROWS)))
        for row, r in enumerate(rows):
            weights = (1 + np.log(r.times)) * idf[r.terms]
            blocks[-1][np.searchsorted(held[-1], r.terms), row] = weights / np.linalg.norm(weights)
    rest = [r.toxic for r in vectors if not r.terms]
    return Examples(terms, idf, np.array([r.doc_id for r in having], np.int64), np.array([r.toxic for r in having], float), blocks,
                    toxic / max(1, len(vectors)), sum(rest) / max(1, len(rest)), held)


def score_toxicity(docs: DataFrame, examples: Examples, k: int = 15, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, evidence`` for every document: a score from 0 to 1, and the ids of the nearest examples.

    The score depends on the text alone. A text without any marking term, an
    empty or null one included, gets the toxic share of such examples; without
    examples every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)
    return _per_text(id_and_text(docs, id_col, text_col), "doc_id long, score double, evidence array<long>",
                     lambda rows: ((r["doc_id"], *shared.value.score(c, k)) for r, c in rows), examples.terms)
