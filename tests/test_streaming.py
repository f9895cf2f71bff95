"""Streaming jobs: results equal the batch definitions whatever the batch
boundaries, and a stopped job resumes without losing or repeating rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quill.plans import features
from quill.streaming import jobs
from tests.conftest import assert_same, rows_of


def _chunked_copy(src_dir, name, dest_dir, chunks, age=1):
    """Copy one table into ``chunks`` files; with ``age`` 1 the first is the oldest, with 0 all are, with -1 the last."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        p = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        os.utime(p, (1_000_000 + age * i, 1_000_000 + age * i))
        paths.append(p)
    return folder, paths


@pytest.fixture()
def staged(sf001):
    """A copy of the test tables where the streamed tables arrive in several files."""
    d = tempfile.mkdtemp(prefix="quill-stream-")
    for t in ("model_runs", "linear_terms"):
        os.symlink(os.path.join(sf001, f"{t}.parquet"), os.path.join(d, f"{t}.parquet"))
    return d


def _run_in_two_parts(spark, staged, sf001, table, job, age=1, **kw):
    """Run ``job`` on the first files, stop, add the rest, and resume from the checkpoint."""
    hold = tempfile.mkdtemp(prefix="quill-hold-")
    folder, paths = _chunked_copy(sf001, table, hold, 5, age)
    live = os.path.join(staged, f"{table}.parquet")
    os.makedirs(live)
    out = tempfile.mkdtemp(prefix="quill-out-")
    for p in paths[:2]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    job(spark, staged, out=out, **kw).count()
    for p in paths[2:]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    # The corpus also feeds the batch part of the hourly job.
    return job(spark, staged, out=out, **kw)


@pytest.mark.parametrize("age", [1, 0, -1])
def test_ingest_equals_batch_in_any_order_of_files(spark, duck, sf001, staged, age):
    got = _run_in_two_parts(spark, staged, sf001, "corpus_rows", jobs.stream_ingest_corpus, age, max_files_per_trigger=1)
    assert_same(got, duck, jobs.STREAM_INGEST_CORPUS_SQL)


def test_hourly_counts_resume_and_equal_batch(spark, duck, sf001, staged):
    got = _run_in_two_parts(spark, staged, sf001, "corpus_rows", jobs.stream_hourly_class_counts, max_files_per_trigger=1)
    assert_same(got, duck, jobs.STREAM_HOURLY_CLASS_COUNTS_SQL)


def test_run_metrics_resume_and_equal_batch(spark, duck, sf001, staged):
    got = _run_in_two_parts(spark, staged, sf001, "run_predictions", jobs.stream_run_metrics, max_files_per_trigger=1)
    assert_same(got, duck, jobs.STREAM_RUN_METRICS_SQL)


def test_scores_once_and_equal_batch(spark, sf001, staged):
    got = _run_in_two_parts(spark, staged, sf001, "corpus_rows", jobs.stream_score_texts, max_files_per_trigger=1)
    runs = features.default_run_models(spark, sf001, "100k").select("run_id").distinct()
    want = features.score_texts(spark, sf001).join(runs, "run_id", "left_semi")
    assert got.count() == got.select("row_id").distinct().count()
    assert rows_of(got.drop("written_at")) == rows_of(want.drop("run_id").select("row_id", "margin", "probability", "prediction"))


SMALL_FILE_JOBS = [
    (jobs.stream_score_texts, "corpus_rows"),
    (jobs.stream_ingest_corpus, "corpus_rows"),
    (jobs.stream_run_metrics, "run_predictions"),
    (jobs.stream_hourly_class_counts, "corpus_rows"),
]


@pytest.mark.parametrize("job,table", SMALL_FILE_JOBS)
def test_small_files_share_a_batch(spark, sf001, staged, tmp_path, job, table):
    _chunked_copy(sf001, table, staged, 5)
    job(spark, staged, out=str(tmp_path)).count()
    batches = [name for name in os.listdir(tmp_path / "checkpoint" / "commits") if name.isdigit()]
    assert len(batches) <= 2  # one with all the files, one that may close windows after the end
