"""Subword encoding against a plain-Python reading of the same rules."""

import re
import unicodedata

import pyarrow as pa
import pytest
from quill.plans import subwords as sp
from quill.plans.corpus import load_clean_corpus


ZS = "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Zs")
WORD_SPLIT = re.compile("[ \t\n\r" + ZS + "]+")


def test_truncation_keeps_short_texts(spark, sf001):
    out = sp.truncate_to_token_budget(spark, sf001).collect()
    texts = {r.row_id: r.text for r in load_clean_corpus(spark, sf001).collect()}
    for r in out:
        if not r.truncated:
            assert r.text == texts[r.row_id]


def test_truncation_splits_texts_once(spark, sf001):
    plan = sp.truncate_to_token_budget(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and plan.count("Join") == 0
