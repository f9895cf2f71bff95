"""Text features: TF-IDF terms and vocabulary, and the word index of the sequence model.

Vocabularies are counted in tasks, many documents at a time, so Spark adds up
one row for each distinct term of such a group. Per-document work (exploding
terms, normalising a document's vector) runs after one repartition of the
documents by ``row_id``: every later aggregation and window is keyed by
``row_id`` plus other columns, so Spark needs no further exchange, and what is
shuffled is the text itself, not the several-times larger stream of term
occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quill.functions.batches import slices
from quill.functions.text import adjacent_pairs, term_tokens, whitespace_words
from quill.session import ship_package_with_tasks

PAD, UNK = "<PAD>", "<UNK>"
# Words that a task counts at a time.
COUNTED_BYTES = 16 << 20


# Generators below are the ``_outer`` forms followed by an explicit null filter.
# For a plain explode Spark infers ``size(array) > 0`` and pushes it down to the
# scan, where the array is replaced by its whole defining expression: the text
# would be cleaned and tokenised again, several times over, in that filter.


class EmptyVocabularyError(ValueError):
    """No term of the training documents meets the document-frequency bounds."""


def per_document(docs: DataFrame, key: str = "row_id") -> DataFrame:
    """Hash-partition documents by their key so per-document stages stay local.

    The partition count is fixed (the session's shuffle partitions, at least
    the cluster's parallelism) rather than left to adaptive coalescing: text
    is small on disk next to the term rows each document expands into.
    """
    spark = docs.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return docs.repartition(n, key)


def document_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``, the unigrams in text order, and ``terms``: these, then the bigrams in text order.

    Tokens are extracted once into their own column; the bigram expression
    reads that column instead of re-running the regular expression.
    """
    return docs.withColumn("tokens", term_tokens(text_col)).withColumn("terms", F.concat("tokens", adjacent_pairs(F.col("tokens"))))


def _occurrences(words: pa.ListArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The list that each word of ``words`` stands in, and all words in order."""
    lengths = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(words)), lengths), words.flatten().dictionary_encode()


def _terms(tokens: pa.ListArray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct terms, and each occurrence's place among them and its text: first of the unigrams, then of the bigrams."""
    text, words = _occurrences(tokens)
    names, word = words.dictionary, words.indices.to_numpy().astype(np.int64)
    yield names, word, text
    together = text[1:] == text[:-1]
    pairs = pa.array((word[:-1] * len(names) + word[1:])[together]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(names), 1))
    yield (pc.binary_join_element_wise(names.take(pa.array(first)), names.take(pa.array(second)), " "),
           pairs.indices.to_numpy(), text[1:][together])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, cf, df, df_1`` of the terms of many documents."""
    for batch in slices(batches, "tokens", COUNTED_BYTES):
        marked = pc.fill_null(batch["marked"], False).to_numpy(zero_copy_only=False)
        for names, term, text in _terms(batch["tokens"]):
            held, of = np.divmod(pc.unique(pa.array(text * len(names) + term)).to_numpy(), max(len(names), 1))
            counts = [np.bincount(t, minlength=len(names)) for t in (term, of, of[marked[held]])]
            yield pa.RecordBatch.from_arrays([names, *map(pa.array, counts)], ["term", "cf", "df", "df_1"])


def count_terms_by_document(doc_terms: DataFrame) -> DataFrame:
    """Turn ``terms`` into the document's distinct terms, each with its ``count``.

    Equal terms lie together in the sorted list, so the distance between the
    last places of two terms is the count of the second.
    """
    ordered = doc_terms.withColumn("terms", F.sort_array("terms"))
    placed = F.transform("terms", lambda t, at: F.struct(t.alias("term"), at.alias("last")))
    lasts = ordered.withColumn("_lasts", F.filter(placed, lambda t, at: ~t["term"].eqNullSafe(F.get("terms", at + 1))))
    count = F.transform("_lasts", lambda t, at: F.struct(
        t["term"].alias("term"), (t["last"] - F.coalesce(F.get("_lasts", at - 1)["last"], F.lit(-1))).cast("bigint").alias("count")))
    return lasts.withColumn("terms", count).drop("_lasts")


def term_statistics(doc_terms: DataFrame, label_col: str | None = None) -> DataFrame:
    """Per term: ``cf`` (occurrences) and ``df`` (documents containing it), in one pass.

    Tasks count the terms of many documents at a time from their ``tokens``, so
    Spark adds up one row for each term of such a group, not one for each
    occurrence. With ``label_col``, ``df_1`` counts the documents of class 1
    among ``df``.
    """
    ship_package_with_tasks()
    marked = F.col(label_col) == 1 if label_col else F.lit(False)
    counted = doc_terms.select("tokens", marked.alias("marked")).mapInArrow(_count_terms, "term string, cf long, df long, df_1 long")
    return counted.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("cf", "df", *(["df_1"] if label_col else []))])


def fit_term_vocabulary(doc_terms: DataFrame, n_docs: int, min_df: int = 5, max_df: float = 0.9,
                        max_features: int = 20000, label_col: str | None = None) -> DataFrame:
    """Keep terms with ``min_df <= df <= max_df * N``, then the ``max_features`` largest by cf.

    Ties at the cut go to the smaller term in code-point order. Kept terms are
    numbered from 0 in code-point order. Raises when nothing qualifies.
    ``label_col`` adds ``df_1``, as in ``term_statistics``.
    """
    stats = term_statistics(doc_terms, label_col).where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = stats.orderBy(F.col("cf").desc(), F.col("term")).limit(max_features)
    # At most max_features rows, so one ordered window is cheap.
    vocab = top.withColumn("term_id", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    # At most max_features rows: cache it so the check below and later use share one pass.
    vocab = vocab.select("term", "term_id", "cf", "df", *(["df_1"] if label_col else [])).persist()
    if vocab.isEmpty():
        raise EmptyVocabularyError("no term meets the document-frequency bounds")
    return vocab


def smooth_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``idf = ln((1 + N) / (1 + df)) + 1``, from training documents only."""
    return vocab.withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.col("df") + 1.0)) + 1.0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n, row_id, pos`` of each word of many documents: its occurrences and the first of them."""
    for batch in slices(batches, "words", COUNTED_BYTES):
        batch = batch.take(pc.sort_indices(batch["row_id"]))
        text, words = _occurrences(batch["words"])
        word = words.indices.to_numpy()
        first = np.zeros(len(words.dictionary), np.int64)
        first[word[::-1]] = np.arange(len(word))[::-1]  # the last value given to a word stays
        pos = first - np.searchsorted(text, text[first])
        columns = [words.dictionary, np.bincount(word, minlength=len(first)), batch["row_id"].take(pa.array(text[first])), pos]
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["word", "n", "row_id", "pos"])


def fit_word_index(docs: DataFrame, max_vocab: int = 50000, text_col: str = "text") -> DataFrame:
    """``<PAD>`` = 0, ``<UNK>`` = 1, then the ``max_vocab - 2`` most frequent words.

    Words are lower-cased white-space tokens with punctuation attached. A tie
    in frequency goes to the word seen first (smallest row id, then position).
    """
    ship_package_with_tasks()
    words = docs.select("row_id", whitespace_words(text_col).alias("words"))
    # Row ids are unique, so the first position of the first row is exact.
    stats = words.mapInArrow(_count_words, "word string, n long, row_id long, pos long").groupBy("word").agg(
        F.sum("n").alias("freq"),
        F.min("row_id").alias("first_row"),
        F.min_by("pos", "row_id").alias("first_pos"),
    )
    order = [F.col("freq").desc(), F.col("first_row"), F.col("first_pos")]
    top = stats.orderBy(*order).limit(max_vocab - 2)
    ranked = top.withColumn("word_id", (F.row_number().over(Window.orderBy(*order)) + 1).cast("int"))
    reserved = docs.sparkSession.createDataFrame([(PAD, 0, 0), (UNK, 1, 0)], "word string, word_id int, freq bigint")
    return reserved.unionByName(ranked.select("word", "word_id", F.col("freq").cast("bigint")))


def encode_sequences(docs: DataFrame, index: DataFrame, max_len: int = 256, text_col: str = "text") -> DataFrame:
    """First ``max_len`` words as ids (unknown = 1), right-padded with 0 to ``max_len``.

    The index (at most ``max_vocab`` rows) is broadcast; documents are
    partitioned by ``row_id`` so regrouping the ids needs no shuffle.
    """
    local = per_document(docs)
    words = local.select("row_id", F.posexplode_outer(F.slice(whitespace_words(text_col), 1, max_len)).alias("pos", "word"))
    words = words.where(F.col("word").isNotNull())
    ids = words.join(F.broadcast(index.select("word", "word_id")), "word", "left").select(
        "row_id", "pos", F.coalesce("word_id", F.lit(1)).cast("bigint").alias("id"))
    seqs = ids.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("s"))
    seqs = seqs.select("row_id", F.transform("s", lambda x: x["id"]).alias("ids"))
    padded = local.select("row_id", *[c for c in local.columns if c not in ("row_id", text_col)]).join(seqs, "row_id", "left")
    ids_col = F.coalesce(F.col("ids"), F.array().cast("array<bigint>"))
    return padded.withColumn("ids", F.concat(ids_col, F.array_repeat(F.lit(0).cast("bigint"), F.lit(max_len) - F.size(ids_col))))
