"""Corpus preparation jobs: each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import cleaning
from quill.session import new_output_dir, stored
from quill.sources.corpus import read_raw_corpus, read_delimited, select_raw_corpus, write_delimited
from quill.sources.tables import read_table

CLEAN_COLUMNS = ("row_id", "text", "label", "prompt_name")


def load_clean_corpus(spark: SparkSession, tables_dir: str, with_prompt: bool = False) -> DataFrame:
    """The clean corpus computed from the raw table, one row per distinct text."""
    return cleaning.clean_corpus(read_raw_corpus(spark, tables_dir), with_prompt)


def load_clean_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, label`` of the clean corpus, without its texts."""
    return cleaning.clean_keys(read_raw_corpus(spark, tables_dir))


def prepare_cleaned_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, validate and deduplicate the raw corpus; write it and its quarantine.

    Each of the two tables comes from its own scan: reading the corpus again
    costs less than keeping all raw and cleaned texts between the writes.
    """
    raw = read_raw_corpus(spark, tables_dir)
    out = new_output_dir(spark, "prepare_cleaned_corpus")
    cleaning.quarantine(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    cleaning.clean_corpus(raw).select(*CLEAN_COLUMNS).write.mode("errorifexists").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Start a clean table that increments can be merged into."""
    cleaning.with_digest(clean).write.mode("errorifexists").parquet(path)


def merge_clean_increment(spark: SparkSession, clean_path: str, increment_raw: DataFrame) -> int:
    """Upsert a slice of raw rows into the clean Parquet table at ``clean_path``.

    Only rows with texts the table lacks are appended; existing files are
    never rewritten. Returns the number of rows appended.
    """
    new = stored(cleaning.new_clean_rows(spark.read.parquet(clean_path), increment_raw), "merge_clean_increment")
    added = new.count()
    if added:
        new.write.mode("append").parquet(clean_path)
    return added


def clean_corpus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_rows(read_raw_corpus(spark, tables_dir))


def invalid_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quarantine(read_raw_corpus(spark, tables_dir))


def dedup_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_with_copies(read_raw_corpus(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.label_conflicts(read_raw_corpus(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(read_raw_corpus(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.class_distribution(load_clean_keys(spark, tables_dir))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs of clean texts differ only in case or white space, per pair of labels.

    Such pairs survive exact dedup and can leak from training into test rows.
    """
    return cleaning.near_duplicate_pairs(load_clean_corpus(spark, tables_dir).select("text", "label"))


def coerce_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.label_spellings(read_raw_corpus(spark, tables_dir))


def clean_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaned_texts(read_raw_corpus(spark, tables_dir))


def load_ood_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-distribution test texts: columns checked, incomplete rows dropped, extras kept."""
    from quill.sources.corpus import load_ood_split as load

    return load(read_table(spark, tables_dir, "ood_texts"))


def read_raw_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text and label columns, taken by name, as strings, unparsed."""
    return select_raw_corpus(read_table(spark, tables_dir, "corpus_rows"))


RAW_CSV_SCHEMA = {"row_id": "bigint", "text": "string", "generated": "string", "prompt_name": "string"}


def csv_round_trip_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw corpus as CSV with a header and read it back unchanged."""
    raw = read_table(spark, tables_dir, "corpus_rows").select(*RAW_CSV_SCHEMA)
    out = new_output_dir(spark, "csv_round_trip_corpus")
    # Column order on disk differs from the schema on purpose: reading is by name.
    write_delimited(raw.select("prompt_name", "generated", "text", "row_id"), f"{out}/corpus")
    return read_delimited(spark, f"{out}/corpus", RAW_CSV_SCHEMA)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named after the tables. The shared prefix validates and cleans raw rows.
RAW_ANNOTATED_SQL = r"""
WITH parsed AS (
  SELECT row_id, text, generated, prompt_name, written_at,
         replace(trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' '), chr(0), '') AS clean,
         CASE WHEN regexp_full_match(generated, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(generated AS DOUBLE) END AS num
  FROM corpus_rows
), annotated AS (
  SELECT *, CASE WHEN num > -1 AND num < 2 THEN CAST(trunc(num) AS INTEGER) END AS label FROM parsed
), judged AS (
  SELECT *, CASE WHEN text IS NULL THEN 'null_text'
                 WHEN generated IS NULL THEN 'null_label'
                 WHEN label IS NULL THEN 'bad_label'
                 WHEN length(clean) = 0 THEN 'empty_text' END AS reason
  FROM annotated
), valid AS (
  SELECT row_id, clean AS text, label, prompt_name, written_at FROM judged WHERE reason IS NULL
), clean_corpus AS (
  SELECT arg_min(row_id, row_id) AS row_id, text, arg_min(label, row_id) AS label,
         arg_min_null(prompt_name, row_id) AS prompt_name, arg_min_null(written_at, row_id) AS written_at
  FROM valid GROUP BY text
)
"""

PREPARE_CLEANED_CORPUS_SQL = RAW_ANNOTATED_SQL + "SELECT row_id, text, label, prompt_name FROM clean_corpus"

CLEAN_CORPUS_ROWS_SQL = RAW_ANNOTATED_SQL + "SELECT DISTINCT row_id, text, label FROM valid"

INVALID_ROW_QUARANTINE_SQL = RAW_ANNOTATED_SQL + (
    "SELECT DISTINCT row_id, reason, generated, text FROM judged WHERE reason IS NOT NULL"
)

DEDUP_TEXTS_SQL = RAW_ANNOTATED_SQL + """
SELECT text, arg_min(row_id, row_id) AS row_id, arg_min(label, row_id) AS label,
       count(DISTINCT row_id) AS copies
FROM valid GROUP BY text
"""

LABEL_CONFLICTS_SQL = RAW_ANNOTATED_SQL + """
SELECT text, count(DISTINCT row_id) FILTER (WHERE label = 0) AS rows_label_0,
       count(DISTINCT row_id) FILTER (WHERE label = 1) AS rows_label_1,
       min(row_id) AS first_row_id, arg_min(label, row_id) AS kept_label
FROM valid GROUP BY text
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
"""

CLEANING_FUNNEL_SQL = RAW_ANNOTATED_SQL + """
SELECT prompt_name, count(DISTINCT row_id) AS rows_in,
       count(DISTINCT row_id) FILTER (WHERE reason IS NULL) AS rows_clean,
       count(DISTINCT clean) FILTER (WHERE reason IS NULL) AS rows_unique
FROM judged GROUP BY prompt_name
"""

CLASS_DISTRIBUTION_SQL = RAW_ANNOTATED_SQL + """
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM clean_corpus GROUP BY label
"""

NEAR_DUPLICATE_TEXTS_SQL = RAW_ANNOTATED_SQL + r"""
, folds AS (
  SELECT regexp_replace(lower(text), '[\t-\r\x1c-\x1f\x{85}\x{200b}\p{Z}]+', '', 'g') AS fold,
         count(*) FILTER (WHERE label = 0) AS a, count(*) FILTER (WHERE label = 1) AS b
  FROM clean_corpus GROUP BY fold
), kinds AS (
  SELECT 0 AS label_a, 0 AS label_b, a * (a - 1) // 2 AS pairs, CASE WHEN a > 1 THEN a ELSE 0 END AS texts FROM folds
  UNION ALL SELECT 0, 1, a * b, CASE WHEN a > 0 AND b > 0 THEN a + b ELSE 0 END FROM folds
  UNION ALL SELECT 1, 1, b * (b - 1) // 2, CASE WHEN b > 1 THEN b ELSE 0 END FROM folds
)
SELECT label_a, label_b, CAST(sum(pairs) AS BIGINT) AS pairs, CAST(sum(texts) AS BIGINT) AS texts
FROM kinds GROUP BY label_a, label_b
"""

COERCE_LABELS_SQL = RAW_ANNOTATED_SQL + """
SELECT generated, any_value(label) AS label, count(DISTINCT row_id) AS rows FROM annotated GROUP BY generated
"""

CLEAN_TEXTS_SQL = RAW_ANNOTATED_SQL + """
SELECT DISTINCT row_id, clean AS text, clean <> text AS changed, CAST(length(clean) AS INTEGER) AS n_chars
FROM parsed WHERE text IS NOT NULL
"""

READ_RAW_CORPUS_SQL = "SELECT row_id, text, generated FROM corpus_rows"

LOAD_OOD_SPLIT_SQL = """
SELECT row_id, text, CAST(generated AS INTEGER) AS label, domain, origin
FROM ood_texts WHERE text IS NOT NULL AND generated IS NOT NULL
"""

CSV_ROUND_TRIP_CORPUS_SQL = "SELECT row_id, text, generated, prompt_name FROM corpus_rows"


def prompt_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per writing prompt of the clean corpus: rows, machine-written rows and their share.

    A prompt answered almost only by one class lets a classifier learn the
    prompt instead of the authorship; this table shows where that can happen.
    """
    clean = cleaning.clean_corpus(read_raw_corpus(spark, tables_dir), with_prompt=True)
    agg = clean.groupBy("prompt_name").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("n_machine"))
    return agg.withColumn("machine_share", F.col("n_machine") / F.col("n"))


PROMPT_CLASS_BALANCE_SQL = RAW_ANNOTATED_SQL + """
SELECT prompt_name, count(*) AS n, CAST(sum(label) AS BIGINT) AS n_machine, sum(label) / count(*) AS machine_share
FROM clean_corpus GROUP BY prompt_name
"""
