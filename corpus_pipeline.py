"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import exact, packing, queries, similar, substrings, toxicity
from quill.session import new_output_dir
from quill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = read_table(spark, sf_dir, "labels").where(~queries.held_out())
    examples = toxicity.fit_examples(docs, labels)
    toxic = toxicity.score_toxicity(docs, examples).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text, the one with the largest id."""
    dropped = exact.mark_copies(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    dropped = similar.similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that earlier documents have; those left without words go.

    A document that loses nothing keeps its text as it is, line ends included.
    """
    cut = substrings.remove_repeats(docs, whole_rows=True).where("n_removed = 0 or text <> ''")
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row")["text"])
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns |= {"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[value.alias(name) for name, value in columns.items()])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of 4,096 tokens, with their ids."""
    return packing.pack_documents(docs, queries.word_tokenizer(), queries.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("similar documents", drop_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
