"""Physical plans: built-in expressions only on the hot paths, local per-document stages."""

import re

from quill.plans import corpus, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_stays_in_the_jvm_and_shuffles_text_once(spark, sf001):
    plan = _plan(features.score_texts(spark, sf001))
    assert "Python" not in plan
    # Dedup of repeated deliveries, then one repartition by row_id; the term
    # counting and per-document sums add no exchange of their own.
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    corpus_side = [k for k in keys if "row_id" in k]
    # Every exchange of document rows is keyed by row_id alone: term
    # occurrences are never shuffled.
    assert corpus_side and all(re.fullmatch(r"row_id#\d+L, \d+", k) for k in corpus_side)
    assert len(corpus_side) <= 2


def test_cleaning_is_built_in(spark, sf001):
    assert "Python" not in _plan(corpus.prepare_cleaned_corpus(spark, sf001))
    assert "Python" not in _plan(corpus.cleaning_funnel(spark, sf001))
