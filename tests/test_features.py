import numpy as np
import pytest

from quill.plans import features as fp
from tests.conftest import assert_same

CASES = [
    ("word_ngrams", fp.word_ngrams, fp.WORD_NGRAMS_SQL),
    ("fit_term_vocabulary", fp.fit_term_vocabulary, fp.FIT_TERM_VOCABULARY_SQL),
    ("class_distinctive_terms", fp.class_distinctive_terms, fp.CLASS_DISTINCTIVE_TERMS_SQL),
    ("run_attribution_report", fp.run_attribution_report, fp.RUN_ATTRIBUTION_REPORT_SQL),
    ("smooth_idf", fp.smooth_idf, fp.SMOOTH_IDF_SQL),
    ("balanced_class_weights", fp.balanced_class_weights, fp.BALANCED_CLASS_WEIGHTS_SQL),
    ("tfidf_vectors", fp.tfidf_vectors, fp.TFIDF_VECTORS_SQL),
    ("score_texts", fp.score_texts, fp.SCORE_TEXTS_SQL),
    ("reload_and_score_saved_model", fp.reload_and_score_saved_model, fp.RELOAD_AND_SCORE_SAVED_MODEL_SQL),
    ("score_ood_with_saved_model", fp.score_ood_with_saved_model, fp.SCORE_OOD_WITH_SAVED_MODEL_SQL),
    ("token_attributions", fp.token_attributions, fp.TOKEN_ATTRIBUTIONS_SQL),
    ("top_attributed_tokens", fp.top_attributed_tokens, fp.TOP_ATTRIBUTED_TOKENS_SQL),
    ("ood_vocabulary_coverage", fp.ood_vocabulary_coverage, fp.OOD_VOCABULARY_COVERAGE_SQL),
    ("fit_word_index", fp.fit_word_index, fp.FIT_WORD_INDEX_SQL),
    ("encode_sequences", fp.encode_sequences, fp.ENCODE_SEQUENCES_SQL),
    ("sequence_truncation_stats", fp.sequence_truncation_stats, fp.SEQUENCE_TRUNCATION_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_tfidf_weights_of_four_texts(spark):
    from quill.operators import features as fx
    from quill.operators import linear

    texts = ["the cat sat cat", "Cat sat, the", "dog a cat the", "the dog"]
    docs = spark.createDataFrame(list(enumerate(texts)), "row_id long, text string")
    vocab = fx.smooth_idf(fx.fit_term_vocabulary(fx.document_terms(docs), 4, min_df=2), 4)
    assert {r.term: round(r.idf, 6) for r in vocab.collect()} == {"cat": 1.223144, "cat sat": 1.510826, "dog": 1.510826, "sat": 1.510826}
    models = vocab.selectExpr("0L AS run_id", "term_id", "term", "idf", "0D AS coef", "0D AS intercept")
    got = {(r.row_id, r.term): round(r.weight, 6) for r in linear.tfidf_weights(linear.term_counts(docs, models)).collect()}
    assert got == {(0, "cat"): 0.753167, (0, "cat sat"): 0.465156, (0, "sat"): 0.465156, (1, "cat"): 0.496816,
                   (1, "cat sat"): 0.613667, (1, "sat"): 0.613667, (2, "cat"): 0.629228, (2, "dog"): 0.777221, (3, "dog"): 1.0}


def test_word_index_ties_go_to_the_first_word(spark):
    from quill.operators import features as fx

    docs = spark.createDataFrame([(1, "b a B"), (2, "c a d!"), (3, "")], "row_id long, text string")
    index = {r.word: r.word_id for r in fx.fit_word_index(docs, max_vocab=5).collect()}
    assert index == {"<PAD>": 0, "<UNK>": 1, "b": 2, "a": 3, "c": 4}
    enc = {r.row_id: r.ids for r in fx.encode_sequences(docs, fx.fit_word_index(docs, 5), max_len=4).collect()}
    assert enc == {1: [2, 3, 2, 0], 2: [4, 3, 1, 0], 3: [0, 0, 0, 0]}


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_terms_and_words_are_counted_before_they_become_rows(spark):
    from quill.operators import features as fx

    docs = spark.createDataFrame([(3, "b a b a", 1), (1, "aa bb aa bb", 0), (2, "bb aa!", 1), (4, "", 1), (5, None, 0)],
                                 "row_id long, text string, label int").coalesce(1)
    stats, index = fx.term_statistics(fx.document_terms(docs), "label"), fx.fit_word_index(docs)
    assert {tuple(r) for r in stats.collect()} == {("aa", 3, 2, 1), ("bb", 3, 2, 1), ("aa bb", 2, 1, 0), ("bb aa", 2, 2, 1)}
    assert [r.word for r in index.orderBy("word_id").collect()][2:] == ["bb", "aa", "b", "a", "aa!"]
    assert "Generate" not in plan_of(stats) + plan_of(index)


def test_scoring_never_groups_by_term(spark):
    from quill.operators import linear

    docs = spark.createDataFrame([(1, "aa bb aa", "x"), (2, "", "y"), (3, "cc", None)], "row_id long, text string, kind string")
    models = spark.createDataFrame([(7, 0, "aa", 1.0, 3.0, 0.5), (7, 1, "aa bb", 2.0, -1.0, 0.5), (8, 0, "cc", 1.0, -2.0, 0.0)],
                                   "run_id long, term_id int, term string, idf double, coef double, intercept double")
    scored = linear.score_texts(docs, models, keep=("kind",))
    assert {(r.run_id, r.row_id, r.kind): round(r.margin, 6) for r in scored.collect()} == {
        (7, 1, "x"): round(0.5 + 4 / 8 ** 0.5, 6), (7, 2, "y"): 0.5, (7, 3, None): 0.5, (8, 1, "x"): 0.0, (8, 2, "y"): 0.0, (8, 3, None): -2.0}
    groups = [line for line in plan_of(scored).splitlines() if "Aggregate [row_id" in line]
    assert groups and not any("term" in line.split("]")[0] for line in groups)
