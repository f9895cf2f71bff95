"""The logistic-regression fit: the objective's gradient vanishes at the returned weights."""

import numpy as np
from pyspark.sql import functions as F

from quill.operators import linear
from quill.operators.features import document_terms
from quill.plans import features
from quill.plans.corpus import load_clean_corpus
from tests.conftest import rows_of


def test_gradient_is_near_zero(spark, sf001):
    clean = load_clean_corpus(spark, sf001).select("row_id", "text", "label")
    table, info = linear.fit_tfidf_logistic_regression(clean)
    model = {r.term: (r.term_id, r.idf, r.coef) for r in table.collect()}
    b0 = info["intercept"]
    docs = document_terms(clean).select("label", "terms").collect()
    n = len(docs)
    n1 = sum(d.label for d in docs)
    w = {1: n / (2 * n1), 0: n / (2 * (n - n1))}
    v = len(model)
    coef = np.zeros(v)
    for t, (i, _, c) in model.items():
        coef[i] = c
    grad = coef.copy()
    grad0, curvature0 = 0.0, 0.0
    for d in docs:
        x = {}
        for t in d.terms:
            if t in model:
                x[model[t][0]] = x.get(model[t][0], 0.0) + model[t][1]
        norm = np.sqrt(sum(val * val for val in x.values())) or 1.0
        m = b0 + sum(coef[i] * val / norm for i, val in x.items())
        p = 1 / (1 + np.exp(-m))
        r = w[d.label] * (p - d.label)
        for i, val in x.items():
            grad[i] += r * val / norm
        grad0 += r
        curvature0 += w[d.label] * p * (1 - p)
    # The penalty makes the objective 1-strongly convex in the coefficients, so
    # a gradient entry bounds that coefficient's error; the unpenalised
    # intercept's error is about its gradient over its curvature.
    assert np.max(np.abs(grad)) < 1e-4
    assert abs(grad0) / curvature0 < 1e-5


def test_separable_data_is_learned(spark):
    # Made-up texts for the test: two disjoint word sets, one per class.
    rows = [(i, ("alpha beta gamma " if i % 2 else "delta epsilon zeta ") * 3 + f"w{i}", i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "row_id long, text string, label int")
    table, _ = linear.fit_tfidf_logistic_regression(df, min_df=2)
    scored = linear.score_texts(df, table, keep=("label",))
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0


def test_partitions_follow_bytes():
    mb = 1 << 20
    assert [linear.fit_partitions(size, 8) for size in (0, mb // 2, 3 * mb, 500 * mb, 1280 * mb)] == [1, 1, 3, 8, 10]


def test_models_in_groups_score_alike(spark, sf001):
    models = features.saved_models(spark, sf001)
    docs = load_clean_corpus(spark, sf001).select("row_id", "text").limit(50)
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert models.select("run_id").distinct().count() > 2
    for job in (linear.score_texts, linear.explain_texts):
        assert rows_of(job(docs, models, group_size=2)) == rows_of(job(docs, models))
