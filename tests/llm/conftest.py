"""Fixtures for the operators' tests: small tables that the tests build themselves."""

import os

import pytest



@pytest.fixture
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture
def odd_documents(spark):
    """Made-up documents: copies, nulls, empty and long texts, near copies, a shared passage, and clashing columns."""
    passage = " ".join(f"shared{i}" for i in range(30))
    base = [f"w{i}" for i in range(100)]
    near = base[:50] + ["changed"] + base[51:]
    texts = [None, "", " \t\n", "one", "one", "One", "two words", " ".join(base), " ".join(near), " ".join(base),
             f"start {passage} end", f"other {passage} tail", passage, "la " * 60, "x" * 5000, "日本語 のテキスト é ́",
             " ".join(f"long{i}" for i in range(6000)), "a  b\r\n c"]
    rows = [(i * 3 + 1, text, "bucket", i, "row") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, hash int, row string")


@pytest.fixture
def texts(odd_documents):
    return {r.doc_id: r.text or "" for r in odd_documents.collect()}
