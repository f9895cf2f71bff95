"""Structured Streaming jobs over the corpus and the prediction files.

Each job reads its table as a stream in file order, keeps its progress in a
checkpoint folder, and writes through an exactly-once sink, so a stopped job
resumes where it left off. Run with ``availableNow`` they process what has
arrived and stop; the returned DataFrame is the durable result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.text import clean_text
from quill.operators import cleaning, evaluation as ev, linear
from quill.plans.corpus import RAW_ANNOTATED_SQL
from quill.plans.evaluation import SCORED_METRICS_SQL
from quill.session import new_output_dir
from quill.sources.tables import read_table
from quill.streaming.ledger import BatchLedger
from quill.streaming.sources import stream_table

# Rows may be written up to 72 hours before rows that precede them, and a
# repeated delivery arrives within the next 24 hours' worth of rows. A row that
# lies on the watermark is dropped, so the watermark stays an hour behind both.
LATENESS = "73 hours"
REDELIVERY_HORIZON = "97 hours"

CLEAN_SCHEMA = "row_id bigint, text string, label int, prompt_name string, written_at timestamp"
QUARANTINE_SCHEMA = "row_id bigint, reason string, generated string, text string"


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _roots(spark: SparkSession, job: str, out: str | None) -> str:
    return out or new_output_dir(spark, job)


# --- ingest ---------------------------------------------------------------

def ingest_batch(batch: DataFrame, batch_id: int, ledger: BatchLedger) -> None:
    """Validate and clean one micro-batch and append its first row of each text, and its rejected rows.

    Nothing written before is read: ``ingested_corpus`` settles texts and row
    ids that came in several batches, so the order of arrival never matters.
    """
    valid = cleaning.valid_rows(batch, keep=("prompt_name", "written_at"))
    firsts = cleaning.first_row_per_text(valid, carry=("label", "prompt_name", "written_at"))
    ledger.write(batch_id, {"clean": firsts, "quarantine": cleaning.quarantine(batch)})


def ingested_corpus(ledger: BatchLedger) -> DataFrame:
    """The clean table so far: of each text the row with the smallest row id."""
    rows = ledger.read("clean", CLEAN_SCHEMA)
    return cleaning.first_row_per_text(rows, carry=("label", "prompt_name", "written_at"))


def ingest_quarantine(ledger: BatchLedger) -> DataFrame:
    """The rejected rows so far, each row id once."""
    return ledger.read("quarantine", QUARANTINE_SCHEMA).select("row_id", "reason", "generated", "text").dropDuplicates(["row_id"])


def stream_ingest_corpus(spark: SparkSession, tables_dir: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the raw corpus as a stream into a durable clean table and a quarantine."""
    root = _roots(spark, "stream_ingest_corpus", out)
    ledger = BatchLedger(spark, f"{root}/tables")
    stream = stream_table(spark, tables_dir, "corpus_rows", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, ledger)), f"{root}/checkpoint")
    return ingested_corpus(ledger)


# --- scoring --------------------------------------------------------------

def stream_score_texts(spark: SparkSession, tables_dir: str, dataset: str = "100k", out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving texts once each with a saved linear model."""
    from quill.plans.features import default_run_models

    root = _roots(spark, "stream_score_texts", out)
    ledger = BatchLedger(spark, f"{root}/tables")
    models = default_run_models(spark, tables_dir, dataset).persist()
    stream = stream_table(spark, tables_dir, "corpus_rows", max_files_per_trigger).where(F.col("text").isNotNull())
    once = stream.withWatermark("written_at", REDELIVERY_HORIZON).dropDuplicatesWithinWatermark(["row_id"])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        docs = batch.select("row_id", clean_text("text").alias("text"), "written_at")
        scores = linear.score_texts(docs, models, keep=("written_at",))
        ledger.write(batch_id, {"scores": scores.select("row_id", "written_at", "margin", "probability", "prediction")})

    _run(once.writeStream.foreachBatch(score_batch), f"{root}/checkpoint")
    models.unpersist()
    return ledger.read("scores", "row_id bigint, written_at timestamp, margin double, probability double, prediction int").select(
        "row_id", "written_at", "margin", "probability", "prediction")


# --- hourly counts ----------------------------------------------------------

def _valid_hours(rows: DataFrame) -> DataFrame:
    valid = cleaning.annotate_validity(rows).where(F.col("reason").isNull())
    return valid.select("row_id", "label", "written_at")


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.window("written_at", "1 hour").alias("w"), "label").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), "label", "n")


def stream_hourly_class_counts(spark: SparkSession, tables_dir: str, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid rows per UTC hour of writing time and class, each row id once.

    The stream emits a window only once the watermark (73 hours behind the
    latest writing time seen) has passed it, so no allowed late row can still
    change it. When the input has all arrived, the windows still open are
    final too; they are added from the same rows read as a batch.
    """
    root = _roots(spark, "stream_hourly_class_counts", out)
    stream = stream_table(spark, tables_dir, "corpus_rows", max_files_per_trigger)
    once = _valid_hours(stream).withWatermark("written_at", LATENESS).dropDuplicatesWithinWatermark(["row_id"])
    sink = f"{root}/closed_windows"
    q = _run(_hourly(once).writeStream.outputMode("append").format("parquet").option("path", sink), f"{root}/checkpoint")
    closed = spark.read.schema("window_start timestamp, label int, n bigint").parquet(sink)
    rows = read_table(spark, tables_dir, "corpus_rows")
    watermark = ((q.lastProgress or {}).get("eventTime") or {}).get("watermark")
    if watermark and not watermark.startswith("1970-01-01"):
        # Only windows ending after the watermark can still be open; the
        # filter reaches the Parquet scan, so older row groups are skipped.
        rows = rows.where(F.col("written_at") >= F.to_timestamp(F.lit(watermark)) - F.expr("INTERVAL 2 HOURS"))
    rows = _valid_hours(rows).dropDuplicates(["row_id"])
    still_open = _hourly(rows).join(closed.select("window_start", "label"), ["window_start", "label"], "left_anti")
    return closed.unionByName(still_open)


# --- run metrics ------------------------------------------------------------

COUNT_SCHEMA = ("run_id bigint, step int, split string, n bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
                "sum_probability double, sum_loss double")


def stream_run_metrics(spark: SparkSession, tables_dir: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-run, per-step, per-split metrics kept current as prediction files arrive.

    Distinct predictions are tracked in the stream's state, so a row written
    twice counts once even across batches; each batch writes the updated
    groups' running counts, and the latest committed counts are the result.
    """
    root = _roots(spark, "stream_run_metrics", out)
    ledger = BatchLedger(spark, f"{root}/tables")
    stream = stream_table(spark, tables_dir, "run_predictions", max_files_per_trigger)
    distinct = stream.where(F.col("logit_0").isNotNull() & F.col("logit_1").isNotNull()).dropDuplicates(list(ev.PREDICTION_KEY))
    scored = distinct.select("*", *[c.alias(n) for n, c in {
        "prediction": F.when(F.col("logit_1") > F.col("logit_0"), 1).otherwise(0),
        "probability": 1.0 / (1.0 + F.exp(F.col("logit_0") - F.col("logit_1"))),
        "margin": F.col("logit_1") - F.col("logit_0"),
    }.items()])
    counts = ev.confusion_counts(scored)
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: ledger.write(bid, {"counts": df}))
    _run(writer, f"{root}/checkpoint")
    history = ledger.read("counts", COUNT_SCHEMA + ", batch_id bigint, attempt string")
    latest = history.groupBy(*ev.GROUP).agg(F.max_by(F.struct(*[c for c in ("n", "tn", "fp", "fn", "tp", "sum_probability", "sum_loss")]), "batch_id").alias("c"))
    flat = latest.select(*ev.GROUP, "c.*")
    return ev.with_macro(flat).select(*ev.GROUP, "n", "accuracy", "macro_f1", "loss")


# Reference SQL (DuckDB dialect): what each job holds once the whole table has arrived.

STREAM_INGEST_CORPUS_SQL = RAW_ANNOTATED_SQL + "SELECT row_id, text, label, prompt_name, written_at FROM clean_corpus"

STREAM_HOURLY_CLASS_COUNTS_SQL = RAW_ANNOTATED_SQL + """
, once AS (SELECT DISTINCT row_id, label, written_at FROM valid)
SELECT time_bucket(INTERVAL 1 HOUR, written_at) AS window_start, label, count(*) AS n FROM once GROUP BY ALL
"""

STREAM_RUN_METRICS_SQL = SCORED_METRICS_SQL + "SELECT run_id, step, split, n, accuracy, macro_f1, loss FROM m"
