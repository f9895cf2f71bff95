import pytest
from pyspark.sql import functions as F

from quill.functions.text import clean_text, parse_label
from quill.operators.cleaning import class_distribution, near_duplicate_pairs
from quill.plans import corpus
from quill.sources.corpus import read_labeled_csv
from tests.conftest import assert_same

CASES = [
    ("prepare_cleaned_corpus", corpus.prepare_cleaned_corpus, corpus.PREPARE_CLEANED_CORPUS_SQL),
    ("clean_corpus_rows", corpus.clean_corpus_rows, corpus.CLEAN_CORPUS_ROWS_SQL),
    ("invalid_row_quarantine", corpus.invalid_row_quarantine, corpus.INVALID_ROW_QUARANTINE_SQL),
    ("dedup_texts", corpus.dedup_texts, corpus.DEDUP_TEXTS_SQL),
    ("label_conflicts", corpus.label_conflicts, corpus.LABEL_CONFLICTS_SQL),
    ("cleaning_funnel", corpus.cleaning_funnel, corpus.CLEANING_FUNNEL_SQL),
    ("class_distribution", corpus.class_distribution, corpus.CLASS_DISTRIBUTION_SQL),
    ("coerce_labels", corpus.coerce_labels, corpus.COERCE_LABELS_SQL),
    ("clean_texts", corpus.clean_texts, corpus.CLEAN_TEXTS_SQL),
    ("read_raw_corpus", corpus.read_raw_corpus_job, corpus.READ_RAW_CORPUS_SQL),
    ("csv_round_trip_corpus", corpus.csv_round_trip_corpus, corpus.CSV_ROUND_TRIP_CORPUS_SQL),
    ("load_ood_split", corpus.load_ood_split, corpus.LOAD_OOD_SPLIT_SQL),
    ("prompt_class_balance", corpus.prompt_class_balance, corpus.PROMPT_CLASS_BALANCE_SQL),
    ("near_duplicate_texts", corpus.near_duplicate_texts, corpus.NEAR_DUPLICATE_TEXTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_labeled_csv_and_splits(spark, tmp_path):
    from quill.sources.corpus import handle_missing, load_splits, read_labeled_csv, write_delimited

    # Made-up rows for the test: awkward text, columns in a different order.
    rows = [("x1", "1", 'a, "quoted"\nline'), ("x2", "0", "trailing\\"), ("x3", None, "  edge  "), ("x4", "1", None)]
    df = spark.createDataFrame(rows, "extra string, generated string, text string")
    write_delimited(df.coalesce(1), str(tmp_path / "raw"))
    back = read_labeled_csv(spark, str(tmp_path / "raw"))
    assert sorted((r.text, r.generated) for r in back.collect() if r.text) == sorted((t, g) for _, g, t in rows if t)
    assert handle_missing(back).count() == 2
    assert handle_missing(back, "fill").where("text = ''").count() == 1
    write_delimited(df.where("generated is not null"), str(tmp_path / "test"))
    splits = load_splits(spark, {"test": str(tmp_path / "test")}, keep_extra=True)
    assert set(splits.columns) == {"text", "label", "extra", "split"} and splits.count() == 2
    with pytest.raises(ValueError, match="generated"):
        load_splits(spark, {"test": str(tmp_path / "test")}, label_col="generated_x")


def test_near_duplicates_are_counted_by_label_pair(spark):
    rows = spark.createDataFrame([("A b", 0), ("a b", 0), ("ab", 1), ("ab!", 1)], "text string, label int")
    assert [tuple(r) for r in near_duplicate_pairs(rows).collect()] == [(0, 0, 1, 2), (0, 1, 2, 3), (1, 1, 0, 0)]
    assert [tuple(r)[2:] for r in near_duplicate_pairs(rows.limit(0)).collect()] == [(0, 0)] * 3


def test_cleaning_keeps_what_only_looks_like_white_space(spark):
    """Made-up texts with odd white space and NUL characters."""
    texts = {" \ta\n b ": "a b", "a\u00a0b": "a b", "a\x1fb": "a b", "a\u200bb": "a\u200bb", "a \x00 b": "a  b", "\x00 \x00": " ", "\x00": ""}
    rows = spark.createDataFrame([(t,) for t in texts], "raw string")
    assert {r.raw: r.clean for r in rows.select("raw", clean_text("raw").alias("clean")).collect()} == texts


def test_labels_end_with_the_number(spark):
    """Made-up spellings; a line end after the number is no part of a plain decimal."""
    spellings = {"1": 1, "0": 0, "1.7": 1, "-0.5": 0, "1e0": 1, "1\n": None, "0\r\n": None, "2": None, "1d": None, "": None}
    rows = spark.createDataFrame([(s,) for s in spellings], "raw string")
    assert {r.raw: r.label for r in rows.select("raw", parse_label("raw").alias("label")).collect()} == spellings


def test_csv_rows_follow_the_order_of_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text,generated\n" + "".join(f"a{i},0\n" for i in range(3)))
    (tmp_path / "b.csv").write_text("text,generated\n" + "".join(f"b{i},1\n" for i in range(500)))
    texts = [r.text for r in read_labeled_csv(spark, str(tmp_path)).orderBy("row_id").collect()]
    assert texts == [f"a{i}" for i in range(3)] + [f"b{i}" for i in range(500)]


def test_class_distribution_by_split(spark):
    rows = spark.createDataFrame([("train", 0), ("train", 1), ("train", 1), ("test", 0)], "split string, label int")
    got = {(r.split, r.label): (r.n, round(r.share, 3)) for r in class_distribution(rows, by=("split",)).collect()}
    assert got == {("train", 0): (1, 0.333), ("train", 1): (2, 0.667), ("test", 0): (1, 1.0)}


def test_rows_are_cleaned_once(spark):
    from quill.functions.text import clean_text, is_empty_when_cleaned
    from quill.operators.cleaning import valid_rows

    # Made up for this test: white space and NUL in every order.
    texts = ["", " ", "\0", " \0\0\t", "\0 \0", "\u3000\0\u2028", "\x1c", "a", " a\0", "\0 a", None]
    rows = spark.createDataFrame([(i, t, "1") for i, t in enumerate(texts)], "row_id long, text string, generated string")
    assert rows.where(~((F.length(clean_text("text")) == 0).eqNullSafe(is_empty_when_cleaned("text")))).isEmpty()
    assert valid_rows(rows, keep=())._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
