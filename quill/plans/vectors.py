"""Word-vector and corpus-summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import approx, cleaning, embeddings
from quill.operators import features as fx
from quill.plans.corpus import RAW_ANNOTATED_SQL, load_clean_corpus
from quill.plans.features import WORD_INDEX_SQL, terms_cte
from quill.session import new_output_dir
from quill.sources.corpus import read_raw_corpus
from quill.sources.tables import read_table

MAX_VOCAB = 50000


def parse_word_vectors(spark: SparkSession, tables_dir: str, dim: int = embeddings.DIM) -> DataFrame:
    """Valid vector lines as ``line_no, word, vector``; invalid lines are written to a quarantine."""
    parsed = embeddings.parse_vector_lines(read_table(spark, tables_dir, "word_vectors"), dim).persist()
    out = new_output_dir(spark, "parse_word_vectors")
    parsed.where(F.col("reason").isNotNull()).select("line_no", "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
    parsed.where(F.col("reason").isNull()).select("line_no", "word", "vector").write.mode("errorifexists").parquet(f"{out}/vectors")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/vectors")


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.fit_word_index(load_clean_corpus(spark, tables_dir), MAX_VOCAB)


def embedding_table(spark: SparkSession, tables_dir: str, dim: int = embeddings.DIM) -> DataFrame:
    return embeddings.embedding_table(_index(spark, tables_dir), read_table(spark, tables_dir, "word_vectors"), dim)


def embedding_coverage(spark: SparkSession, tables_dir: str, dim: int = embeddings.DIM) -> DataFrame:
    return embeddings.embedding_coverage(_index(spark, tables_dir), read_table(spark, tables_dir, "word_vectors"), dim)


def approx_distinct_clean_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = cleaning.valid_rows(read_raw_corpus(spark, tables_dir), keep=())
    return approx.distinct_texts_per_label(valid)


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return approx.top_terms(load_clean_corpus(spark, tables_dir), k)


def approx_token_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.length_quantiles(load_clean_corpus(spark, tables_dir))


# Reference SQL (DuckDB dialect).

VECTOR_LINES_SQL = r"""
, vl AS (
  SELECT line_no, string_split(regexp_replace(line, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', ''), ' ') AS f FROM word_vectors
), vp AS (
  SELECT line_no, f[1] AS word, f,
         len(f) = 301 AND len(list_filter(f[2:301],
             lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS ok
  FROM vl
), valid_vectors AS (
  SELECT line_no, word, list_transform(f[2:301], lambda x: CAST(x AS FLOAT)) AS vector FROM vp WHERE ok
)
"""

PARSE_WORD_VECTORS_SQL = "WITH x AS (SELECT 1)" + VECTOR_LINES_SQL + "SELECT line_no, word, vector FROM valid_vectors"

EMBEDDING_TABLE_SQL = WORD_INDEX_SQL + VECTOR_LINES_SQL + """
, last AS (SELECT word, arg_max(vector, line_no) AS vector FROM valid_vectors GROUP BY word)
SELECT i.word_id, i.word, coalesce(l.vector, list_resize([]::FLOAT[], 300, 0)) AS vector, l.vector IS NOT NULL AS found
FROM idx i LEFT JOIN last l ON i.word = l.word
"""

EMBEDDING_COVERAGE_SQL = WORD_INDEX_SQL + VECTOR_LINES_SQL + """
SELECT (SELECT count(*) FROM valid_vectors v WHERE v.word IN (SELECT word FROM idx)) AS matched,
       (SELECT count(*) FROM idx) AS vocab_size,
       (SELECT count(DISTINCT v.word) FROM valid_vectors v WHERE v.word IN (SELECT word FROM idx)) AS distinct_found,
       (SELECT count(DISTINCT v.word) FROM valid_vectors v WHERE v.word IN (SELECT word FROM idx))
         / (SELECT count(*) FROM idx) AS share
"""

APPROX_DISTINCT_CLEAN_TEXTS_SQL = RAW_ANNOTATED_SQL + """
SELECT label, count(DISTINCT text) AS distinct_texts FROM valid GROUP BY ROLLUP (label)
"""

APPROX_TOP_TERMS_SQL = RAW_ANNOTATED_SQL + f"""
, {terms_cte("tt", "clean_corpus")},
occ AS (SELECT unnest(terms) AS term FROM tt)
SELECT term, count(*) AS est_count FROM occ GROUP BY term ORDER BY est_count DESC, term LIMIT 100
"""
