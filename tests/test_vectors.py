import pytest
from pyspark.sql import functions as F

from quill.operators import approx, neural
from quill.plans import vectors as vp
from tests.conftest import assert_same, duck_rows

CASES = [
    ("parse_word_vectors", vp.parse_word_vectors, vp.PARSE_WORD_VECTORS_SQL),
    ("embedding_table", vp.embedding_table, vp.EMBEDDING_TABLE_SQL),
    ("embedding_coverage", vp.embedding_coverage, vp.EMBEDDING_COVERAGE_SQL),
    ("approx_distinct_clean_texts", vp.approx_distinct_clean_texts, vp.APPROX_DISTINCT_CLEAN_TEXTS_SQL),
    ("approx_top_terms", vp.approx_top_terms, vp.APPROX_TOP_TERMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck, sql, places=5)


def test_quantiles_within_allowance(spark, sf001):
    from quill.plans.corpus import load_clean_corpus
    clean = load_clean_corpus(spark, sf001)
    lengths = {}
    for r in clean.select("label", F.size(F.split("text", " ")).alias("w")).collect():
        lengths.setdefault(r.label, []).append(r.w)
    for r in vp.approx_token_count_quantiles(spark, sf001).collect():
        xs = lengths[r.label]
        n = len(xs)
        assert sum(x <= r.words for x in xs) >= (r.q - 0.01) * n
        assert sum(x < r.words for x in xs) <= (r.q + 0.01) * n


def test_large_counts_use_the_sketch(spark):
    df = spark.range(50000).select(F.col("id").cast("string").alias("text"), (F.col("id") % 2).cast("int").alias("label"))
    got = {r.label: r.distinct_texts for r in approx.distinct_texts_per_label(df).collect()}
    assert abs(got[None] - 50000) < 0.05 * 50000 and abs(got[0] - 25000) < 0.05 * 25000


def test_texts_are_pooled_where_they_lie(spark):
    seqs = spark.createDataFrame([(1, [2, 3, 2, 0], 1), (2, [0, 0, 0, 0], 0), (3, [1, 3, 0, 0], 0)], "row_id long, ids array<long>, label int")
    table = spark.createDataFrame([(0, [9.0, 9.0]), (1, [0.0, 0.0]), (2, [1.0, 4.0]), (3, [4.0, 1.0])], "word_id int, vector array<float>")
    pooled = neural.pooled_vectors(seqs, table, 2)
    assert {r.row_id: (r.label, list(r.features)) for r in pooled.collect()} == {1: (1, [2.0, 3.0]), 2: (0, [0.0, 0.0]), 3: (0, [2.0, 0.5])}
    plan = pooled._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Exchange" not in plan  # no row for each word


def test_vectors_of_an_index_are_spread_over_tasks(spark):
    from quill.operators import embeddings

    index = spark.range(200).coalesce(1).selectExpr("cast(id as int) AS word_id", "concat('w', id) AS word")
    lines = spark.createDataFrame([(1, "w5 1 2"), (2, "w5 3 4")], "line_no long, line string")
    table = embeddings.embedding_table(index, lines, dim=2)
    assert {tuple(r.vector) for r in table.where("found").collect()} == {(3.0, 4.0)} and table.count() == 200
    assert table.select(F.spark_partition_id()).distinct().count() > 1
