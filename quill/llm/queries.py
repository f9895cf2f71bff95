"""The operators applied to the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quill.llm import (alignment, boilerplate, byte_pairs, exact, main_text, mixing, packing, phrases, search, sharding, similar,
                       substrings, toxicity)
from quill.sources.tables import read_table

# How the vocabulary of the byte-level rank files was split into pieces.
BYTE_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SHARDS = 40
END_ID = 2


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The word-level tokenizer, whose words don't depend on the white space between them."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and its place there, with shard row counts at most one apart."""
    data = F.col("text").cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32"))
    placed = sharding.assign_shards(rows, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every tokenised document and its place in a training sequence of 4,096 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = byte_pairs.Ranks.read(_tokenizer_file("byte_bpe_50k.tiktoken"), BYTE_PATTERN)
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, in steps of 1/64."""
    components = F.col("embedding").cast("array<double>")
    usable = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(usable).select(
        "vec_id", F.transform(components, lambda x: F.floor(x * 64)).alias("vector"))
    return search.nearest_by_product(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays, and how many there are."""
    return exact.mark_copies(read_table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document 20-word windows repeat from earlier ones, and a digest of the rest."""
    kept = substrings.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def held_out() -> Column:
    """A fifth of the documents, whose labels are kept for tests."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels of documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    examples = toxicity.fit_examples(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scores = toxicity.score_toxicity(docs, examples)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def without_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's visible text without the lines that its host repeats on more than 30 % of its pages."""
    pages = read_table(spark, tables_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    kept = boilerplate.drop_site_lines(pages, "page_id", F.when(host != "", host), boilerplate.visible_lines(F.col("html")))
    return kept.withColumnRenamed("page_key", "page_id")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, and its length in characters."""
    pages = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group that links of 80 % shingle similarity connect it to."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mixture takes whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row for each source
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), (place - 1) % 3 + 1).alias("weight"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return mixing.mix_sources(docs, weights, words).select("doc_id", "size", "source_size", "target", "taken", "source")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how the tokens of a byte-level BPE and of a sentence-piece model overlap."""
    ranks = byte_pairs.Ranks.read(_tokenizer_file("byte_bpe_50k.tiktoken"), BYTE_PATTERN)
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    docs = read_table(spark, tables_dir, "documents")
    return alignment.align_tokenizers(docs, ranks, pieces, groups=F.sha2("groups", 256)).withColumnRenamed("groups", "groups_sha256")


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two to four words in each language."""
    found = phrases.best_collocations(read_table(spark, tables_dir, "documents"), F.coalesce("lang", F.lit("und")))
    return found.withColumnRenamed("language", "lang")
