"""Evaluation jobs over saved per-checkpoint predictions and the run table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.functions.metrics import round_half_even_exact
from quill.functions.text import clean_text, path_slug, text_digest
from quill.operators import evaluation as ev
from quill.session import new_output_dir, stored
from quill.sources.predictions import RUN_KEYS, find_prediction_files, write_prediction_files
from quill.sources.tables import read_table

RUN_SETTINGS = ("dataset", "model_key", "model_name", "test_set", "seed", "epochs", "batch_size",
                "max_length", "learning_rate")


def _preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_predictions")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.split_metrics(_preds(spark, tables_dir))


def annotate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = ev.annotate_predictions(ev.scored_predictions(_preds(spark, tables_dir)))
    return a.select(*ev.PREDICTION_KEY, "label", "prediction", "true_label", "predicted_label", "is_correct")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(ev.confusion_counts(ev.scored_predictions(_preds(spark, tables_dir))))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.binary_metrics(ev.confusion_counts(ev.scored_predictions(_preds(spark, tables_dir))))


def macro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.macro_metrics(ev.confusion_counts(ev.scored_predictions(_preds(spark, tables_dir))))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(ev.confusion_counts(ev.scored_predictions(_preds(spark, tables_dir))))


def mean_positive_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.mean_positive_probability(ev.confusion_counts(ev.scored_predictions(_preds(spark, tables_dir))))


def mean_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.mean_log_loss(ev.confusion_counts(ev.scored_predictions(_preds(spark, tables_dir))))


def best_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.selected_steps(_metrics(spark, tables_dir))


def selected_checkpoint_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _metrics(spark, tables_dir)
    t = ev.at_selected_step(m, ev.selected_steps(m), "test")
    return t.select("run_id", "best_step", "n", "accuracy", "macro_f1", "loss")


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.training_history(_metrics(spark, tables_dir))


def _texts_by_row(spark: SparkSession, tables_dir: str, row_ids: DataFrame) -> DataFrame:
    """Cleaned text of the given row ids, from the corpus or the out-of-distribution set.

    The row ids are few next to the corpus, so the corpus is semi-joined to
    them before its repeated deliveries are dropped.
    """
    corpus = read_table(spark, tables_dir, "corpus_rows").select("row_id", "text")
    ood = read_table(spark, tables_dir, "ood_texts").select("row_id", "text")
    both = corpus.unionByName(ood).join(row_ids, "row_id", "left_semi").dropDuplicates(["row_id"])
    return both.select("row_id", F.coalesce(clean_text("text"), F.lit("")).alias("text"))


def review_sample(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per run, ``n`` test predictions at the selected step: mistakes first, then by text."""
    preds = ev.scored_predictions(_preds(spark, tables_dir))
    best = ev.selected_steps(ev.with_macro(ev.confusion_counts(preds)))
    test = preds.where(F.col("split") == "test").join(
        best.select("run_id", F.col("best_step").alias("step")), ["run_id", "step"])
    texts = _texts_by_row(spark, tables_dir, test.select("row_id").distinct())
    cand = test.join(texts, "row_id", "left").withColumn("text", F.coalesce("text", F.lit("")))
    cand = cand.withColumn("is_correct", F.col("label") == F.col("prediction"))
    top = ev.top_n_per_group(cand, ["run_id"], [F.col("is_correct"), F.col("text"), F.col("row_id")], n)
    return top.select("run_id", F.col("rank").cast("int"), "row_id", "text", "label", "prediction", "is_correct")


def ood_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir).where(F.col("test_set") == "out_of_domain").select("run_id", "model_name")
    m = _metrics(spark, tables_dir).join(runs.select("run_id"), "run_id", "left_semi")
    best = ev.selected_steps(m)
    t = ev.at_selected_step(m, best, "test")
    return t.join(runs, "run_id").select(
        "run_id", "model_name", "best_step", "val_macro_f1",
        F.col("n").alias("ood_n"), F.col("accuracy").alias("ood_accuracy"),
        F.col("macro_f1").alias("ood_macro_f1"), F.col("loss").alias("ood_loss"),
        (F.col("val_macro_f1") - F.col("macro_f1")).alias("gap"),
    )


def ood_metrics_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir).where(F.col("test_set") == "out_of_domain").select("run_id")
    preds = ev.scored_predictions(_preds(spark, tables_dir)).join(runs, "run_id", "left_semi")
    best = ev.selected_steps(ev.with_macro(ev.confusion_counts(preds)))
    test = preds.where(F.col("split") == "test").join(
        best.select("run_id", F.col("best_step").alias("step")), ["run_id", "step"])
    domains = read_table(spark, tables_dir, "ood_texts").select("row_id", "domain")
    by_domain = ev.macro_metrics(ev.confusion_counts(test.join(domains, "row_id"), ["run_id", "domain"]),
                                 ["run_id", "domain"])
    return by_domain.select("run_id", "domain", "n", "accuracy", "macro_f1")


def _run_summary(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    best = ev.selected_steps(metrics)
    t = ev.at_selected_step(metrics, best, "test")
    return runs.join(t, "run_id").select(
        "run_id", *RUN_SETTINGS,
        round_half_even_exact("training_seconds", 4).alias("training_seconds"),
        "best_step",
        round_half_even_exact("loss", 6).alias("test_loss"),
        round_half_even_exact("accuracy", 6).alias("test_accuracy"),
        round_half_even_exact("macro_f1", 6).alias("test_macro_f1"),
    )


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's settings with its rounded test results, ordered by model name."""
    summary = _run_summary(_runs(spark, tables_dir), _metrics(spark, tables_dir))
    if summary.isEmpty():
        raise ValueError("no run has both validation and test predictions")
    return summary.orderBy("model_name", "dataset", "run_id")


def _selected_test_macro_f1(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    m = _metrics(spark, tables_dir).join(runs.select("run_id"), "run_id", "left_semi")
    return ev.at_selected_step(m, ev.selected_steps(m), "test").select("run_id", "macro_f1")


DATASETS = ("5k", "20k", "100k")


def learning_curve_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test macro-F1 by model and training-subset size (the learning-curve table)."""
    runs = ev.latest_runs(_runs(spark, tables_dir).where(F.col("test_set") == "in_domain"))
    scores = _selected_test_macro_f1(spark, tables_dir, runs)
    scored = runs.select("run_id", "model_key", "dataset").join(scores, "run_id", "left")
    wide = scored.groupBy("model_key").pivot("dataset", list(DATASETS)).agg(F.first("macro_f1"))
    return wide.select("model_key", *[F.col(d).cast("double").alias(f"f1_{d}") for d in DATASETS])


def size_tradeoff(spark: SparkSession, tables_dir: str, subset_size: int = 20000) -> DataFrame:
    """Model size in parameters against test macro-F1 at one subset size."""
    runs = ev.latest_runs(_runs(spark, tables_dir).where(
        (F.col("test_set") == "in_domain") & (F.col("subset_size") == subset_size)))
    scores = _selected_test_macro_f1(spark, tables_dir, runs)
    return runs.join(scores, "run_id").select(
        "model_key", "model_name", "params_millions", F.col("macro_f1").alias("test_macro_f1"))


def run_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _runs(spark, tables_dir).select(
        "run_id", path_slug("model_name").alias("model_slug"),
        F.concat("dataset", F.lit("/"), path_slug("model_name")).alias("run_dir"))


def metrics_by_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and macro-F1 per run, step, split and writing prompt of the scored texts."""
    scored = _preds(spark, tables_dir).select("row_id").distinct()
    prompts = read_table(spark, tables_dir, "corpus_rows").select("row_id", "prompt_name")
    prompts = prompts.join(scored, "row_id", "left_semi").dropDuplicates(["row_id"])
    preds = ev.scored_predictions(_preds(spark, tables_dir)).join(prompts, "row_id")
    by = [*ev.GROUP, "prompt_name"]
    return ev.macro_metrics(ev.confusion_counts(preds, by), by).select(*by, "n", "accuracy", "macro_f1")


def read_run_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct saved prediction with its run's dataset, model and test set."""
    preds = _preds(spark, tables_dir).dropDuplicates(list(ev.PREDICTION_KEY))
    runs = F.broadcast(_runs(spark, tables_dir).select("run_id", "dataset", "model_key", "test_set"))
    return preds.join(runs, "run_id", "left").select(
        "run_id", "dataset", "model_key", "test_set", "step", "split", "row_id", "label", "logit_0", "logit_1")


METRICS_JSON_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("average_ai_probability", T.DoubleType()),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("classification_report", T.StringType()),
])


def report_text(report: DataFrame, by: list[str]) -> DataFrame:
    """A fixed-width text rendering of the classification report, one string per group."""
    order = F.when(F.col("row") == "Human", 0).when(F.col("row") == "AI", 1).when(
        F.col("row") == "accuracy", 2).when(F.col("row") == "macro avg", 3).otherwise(4)
    line = F.format_string("%12s %9.4f %9.4f %9.4f %9d", "row", "precision", "recall", "f1_score", "support")
    header = F.format_string("%12s %9s %9s %9s %9s", F.lit(""), F.lit("precision"), F.lit("recall"),
                             F.lit("f1-score"), F.lit("support"))
    lines = report.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(order.alias("o"), line.alias("l")))).alias("ls"))
    return lines.select(*by, F.concat_ws("\n", header, F.array_join(F.transform("ls", lambda s: s["l"]), "\n")).alias("classification_report"))


def linear_run_metrics(preds: DataFrame, runs: DataFrame) -> DataFrame:
    """Metrics records of linear runs on their validation and test splits."""
    linear = runs.where(F.col("model_key") == "tfidf_logreg").select("run_id")
    scored = ev.scored_predictions(preds).join(linear, "run_id", "left_semi").where(
        F.col("split").isin("validation", "test"))
    by = ["run_id", "split"]
    counts = ev.confusion_counts(scored, by)
    text = report_text(ev.classification_report(counts, by), by)
    b = ev.binary_metrics(counts, by)
    return b.join(counts.select(*by, "n", "sum_probability"), by).join(text, by).select(
        "run_id", "split", "accuracy", "precision", "recall", "f1_score",
        (F.col("sum_probability") / F.col("n")).alias("average_ai_probability"),
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
        "classification_report",
    )


def write_metrics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON metrics record per linear run and split, and read it back."""
    records = linear_run_metrics(_preds(spark, tables_dir), _runs(spark, tables_dir))
    out = new_output_dir(spark, "write_metrics_json")
    records.write.mode("errorifexists").json(out)
    return spark.read.schema(METRICS_JSON_SCHEMA).json(out)


REPORT_TABLES = ("history", "report", "predictions", "confusion", "summary")


def write_run_tables(tables: dict[str, DataFrame], runs: DataFrame, out: str) -> DataFrame:
    """Write each run's rows of every table to ``<out>/<dataset>/<model_slug>/<table>`` as CSV with a header.

    Runs that share a folder, such as a rerun, share its tables. Returns
    ``run_id, table_name, rows``, counted from the written files. The loop
    goes over run folders only; each write reads just its runs' partitions.
    """
    spark = runs.sparkSession
    folders = {}
    for r in runs.select("run_id", "dataset", path_slug("model_name").alias("slug")).collect():
        folders.setdefault(f"{out}/{r.dataset}/{r.slug}", []).append(r.run_id)
    by_run = {name: stored(df, f"run_tables/{name}", partition_by=("run_id",)) for name, df in tables.items()}

    def write(job):
        (folder, ids), (name, df) = job
        df.where(F.col("run_id").isin(ids)).write.mode("errorifexists").option("header", "true").csv(f"{folder}/{name}")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, product(folders.items(), by_run.items())))
    counts = [spark.read.option("header", "true").csv(f"{out}/*/*/{name}").groupBy(F.col("run_id").cast("bigint").alias("run_id"))
              .agg(F.count(F.lit(1)).alias("rows")).select("run_id", F.lit(name).alias("table_name"), "rows") for name in tables]
    return reduce(DataFrame.unionByName, counts)


def run_report_bundle(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each run's five report tables to the run's folder and return a manifest."""
    runs = _runs(spark, tables_dir)
    preds = stored(ev.scored_predictions(_preds(spark, tables_dir)), "scored_predictions")
    metrics = stored(ev.with_macro(ev.confusion_counts(preds)), "run_metrics")
    summary = _run_summary(runs, metrics)
    chosen = summary.select("run_id", F.col("best_step").alias("step"))
    at_best = metrics.where(F.col("split") == "test").join(chosen, ["run_id", "step"])
    test_preds = preds.where(F.col("split") == "test").join(chosen, ["run_id", "step"])
    tables = {
        "history": ev.training_history(metrics).join(chosen.select("run_id"), "run_id", "left_semi"),
        "report": ev.classification_report(at_best),
        "predictions": ev.annotate_predictions(test_preds).select(
            *ev.PREDICTION_KEY, "label", "prediction", "true_label", "predicted_label", "is_correct"),
        "confusion": ev.confusion_matrix(at_best),
        "summary": summary,
    }
    reported = runs.join(chosen.select("run_id"), "run_id", "left_semi")
    return write_run_tables({name: tables[name] for name in REPORT_TABLES}, reported,
                            out or new_output_dir(spark, "run_report_bundle"))


def collect_saved_predictions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write each run's test predictions as one file, then find all such files by name and count their outcomes."""
    root = root or new_output_dir(spark, "saved_predictions")
    preds = stored(ev.scored_predictions(_preds(spark, tables_dir)), "scored_predictions")
    best = ev.selected_steps(ev.with_macro(ev.confusion_counts(preds)))
    test = ev.annotate_predictions(preds.where(F.col("split") == "test").join(
        best.select("run_id", F.col("best_step").alias("step")), ["run_id", "step"]))
    runs = _runs(spark, tables_dir).select("run_id", "dataset", path_slug("model_name").alias("model_slug"))
    texts = _raw_texts_by_row(spark, tables_dir, test.select("row_id").distinct())
    rows = test.join(F.broadcast(runs), "run_id").join(texts, "row_id", "left")  # one row for each run
    write_prediction_files(rows.select(*RUN_KEYS, "row_id", "text", F.col("label").alias("generated"), "prediction", "true_label",
                                       "predicted_label", "is_correct"), root)
    return count_saved_predictions(spark, root)


def count_saved_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One row for each prediction file below ``root``: its rows, distinct texts and outcomes."""
    found = find_prediction_files(spark, root)
    truth, guess = F.col("generated").cast("int"), F.col("prediction").cast("int")
    outcomes = [F.count_if((truth == t) & (guess == g)).alias(name) for name, t, g in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))]
    per_text = found.groupBy(*RUN_KEYS, text_digest("text").alias("text")).agg(F.count(F.lit(1)).alias("rows"), *outcomes)
    sums = [F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")]
    return per_text.groupBy(*RUN_KEYS).agg(F.sum("rows").alias("rows"), F.count("text").alias("distinct_texts"), *sums)


def _raw_texts_by_row(spark: SparkSession, tables_dir: str, row_ids: DataFrame) -> DataFrame:
    """``row_id, text`` of the corpus, or else of the out-of-distribution texts, as they stand."""
    texts = [read_table(spark, tables_dir, name).select("row_id", "text", F.lit(place).alias("place")).join(row_ids, "row_id", "left_semi")
             for place, name in enumerate(("corpus_rows", "ood_texts"))]
    return texts[0].unionByName(texts[1]).groupBy("row_id").agg(F.min_by("text", "place").alias("text"))


def tune_decision_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the margin threshold with the best validation macro-F1, and what it changes on test rows."""
    preds = ev.scored_predictions(_preds(spark, tables_dir))
    best = ev.selected_steps(ev.with_macro(ev.confusion_counts(preds))).select("run_id", F.col("best_step").alias("step"))
    rows = stored(preds.join(best, ["run_id", "step"]).select(
        "run_id", F.col("step").alias("best_step"), "split", "label", "margin", "prediction", "probability"), "selected_predictions")
    tuned = stored(ev.best_thresholds(rows.where(F.col("split") == "validation")), "thresholds")
    test = rows.where(F.col("split") == "test").join(tuned, "run_id")
    by = ["run_id", "best_step", "margin_threshold", "val_macro_f1"]
    default = ev.macro_metrics(ev.confusion_counts(test, by), by).select(*by, F.col("macro_f1").alias("default_test_macro_f1"))
    moved = test.withColumn("prediction", (F.col("margin") > F.col("margin_threshold")).cast("int"))
    at_threshold = ev.macro_metrics(ev.confusion_counts(moved, ["run_id"]), ["run_id"])
    return default.join(at_threshold.select("run_id", "n", "macro_f1"), "run_id").select(
        *by, F.col("n").alias("test_n"), F.col("macro_f1").alias("test_macro_f1"), "default_test_macro_f1")


# Reference SQL (DuckDB dialect) for the jobs above. The shared prefix scores
# distinct predictions and computes per-(run, step, split) metrics and the
# selected step of each run.
SCORED_METRICS_SQL = r"""
WITH p AS (
  SELECT DISTINCT run_id, step, split, row_id, label, logit_0, logit_1
  FROM run_predictions WHERE logit_0 IS NOT NULL AND logit_1 IS NOT NULL
), s AS (
  SELECT *, CASE WHEN logit_1 > logit_0 THEN 1 ELSE 0 END AS prediction,
         1 / (1 + exp(logit_0 - logit_1)) AS probability, logit_1 - logit_0 AS z
  FROM p
), c AS (
  SELECT run_id, step, split, count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         avg(probability) AS average_ai_probability,
         avg(CASE WHEN label = 1 THEN greatest(-z, 0) + ln(1 + exp(-abs(z)))
                  ELSE greatest(z, 0) + ln(1 + exp(-abs(z))) END) AS loss
  FROM s GROUP BY run_id, step, split
), k AS (
  SELECT *, (tp + tn) / n AS accuracy,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END AS f0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
         CASE WHEN tn + fp + fn > 0 THEN 1 ELSE 0 END AS h0,
         CASE WHEN tp + fp + fn > 0 THEN 1 ELSE 0 END AS h1
  FROM c
), m AS (
  SELECT *, (h0 * p0 + h1 * p1) / (h0 + h1) AS macro_precision,
         (h0 * r0 + h1 * r1) / (h0 + h1) AS macro_recall,
         (h0 * f0 + h1 * f1) / (h0 + h1) AS macro_f1
  FROM k
), best AS (
  SELECT run_id, step AS best_step, macro_f1 AS val_macro_f1,
         CAST(count(*) OVER (PARTITION BY run_id) AS INTEGER) AS steps,
         row_number() OVER (PARTITION BY run_id ORDER BY round(macro_f1, 12) DESC, step) AS pick
  FROM m WHERE split = 'validation'
), chosen AS (SELECT * FROM best WHERE pick = 1),
at_test AS (
  SELECT m.*, chosen.best_step, chosen.val_macro_f1 FROM m JOIN chosen
    ON m.run_id = chosen.run_id AND m.step = chosen.best_step AND m.split = 'test'
)
"""

ANNOTATE_PREDICTIONS_SQL = SCORED_METRICS_SQL + """
SELECT run_id, step, split, row_id, label, prediction,
       CASE label WHEN 0 THEN 'Human' WHEN 1 THEN 'AI' END AS true_label,
       CASE prediction WHEN 0 THEN 'Human' WHEN 1 THEN 'AI' END AS predicted_label,
       label = prediction AS is_correct
FROM s
"""

CONFUSION_MATRIX_SQL = SCORED_METRICS_SQL + """
SELECT run_id, step, split, 0 AS label, tn AS pred_0, fp AS pred_1 FROM c
UNION ALL SELECT run_id, step, split, 1, fn, tp FROM c
"""

BINARY_METRICS_SQL = SCORED_METRICS_SQL + """
SELECT run_id, step, split, tn, fp, fn, tp, accuracy, p1 AS precision, r1 AS recall, f1 AS f1_score FROM m
"""

MACRO_METRICS_SQL = SCORED_METRICS_SQL + """
SELECT run_id, step, split, n, accuracy, macro_precision, macro_recall, macro_f1 FROM m
"""

CLASSIFICATION_REPORT_SQL = SCORED_METRICS_SQL + """
SELECT run_id, step, split, 'Human' AS row, p0 AS precision, r0 AS recall, f0 AS f1_score, tn + fp AS support FROM m
UNION ALL SELECT run_id, step, split, 'AI', p1, r1, f1, fn + tp FROM m
UNION ALL SELECT run_id, step, split, 'accuracy', accuracy, accuracy, accuracy, n FROM m
UNION ALL SELECT run_id, step, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m
UNION ALL SELECT run_id, step, split, 'weighted avg', (p0 * (tn + fp) + p1 * (fn + tp)) / n,
       (r0 * (tn + fp) + r1 * (fn + tp)) / n, (f0 * (tn + fp) + f1 * (fn + tp)) / n, n FROM m
"""

MEAN_POSITIVE_PROBABILITY_SQL = SCORED_METRICS_SQL + """
SELECT run_id, step, split, n, average_ai_probability FROM m
"""

MEAN_LOG_LOSS_SQL = SCORED_METRICS_SQL + "SELECT run_id, step, split, n, loss FROM m"

BEST_CHECKPOINT_SQL = SCORED_METRICS_SQL + "SELECT run_id, best_step, val_macro_f1, steps FROM chosen"

SELECTED_CHECKPOINT_TEST_METRICS_SQL = SCORED_METRICS_SQL + """
SELECT run_id, best_step, n, accuracy, macro_f1, loss FROM at_test
"""

TRAINING_HISTORY_SQL = SCORED_METRICS_SQL + """
SELECT run_id, step,
       max(loss) FILTER (WHERE split = 'train') AS train_loss,
       max(accuracy) FILTER (WHERE split = 'train') AS train_accuracy,
       max(macro_f1) FILTER (WHERE split = 'train') AS train_macro_f1,
       max(loss) FILTER (WHERE split = 'validation') AS val_loss,
       max(accuracy) FILTER (WHERE split = 'validation') AS val_accuracy,
       max(macro_f1) FILTER (WHERE split = 'validation') AS val_macro_f1
FROM m WHERE split IN ('train', 'validation') GROUP BY run_id, step
"""

REVIEW_SAMPLE_SQL = SCORED_METRICS_SQL + r"""
, texts AS (
  SELECT DISTINCT row_id,
         coalesce(replace(trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' '), chr(0), ''), '') AS text
  FROM (SELECT row_id, text FROM corpus_rows UNION ALL SELECT row_id, text FROM ood_texts)
), cand AS (
  SELECT s.run_id, s.row_id, coalesce(texts.text, '') AS text, s.label, s.prediction, s.label = s.prediction AS is_correct
  FROM s JOIN chosen ON s.run_id = chosen.run_id AND s.step = chosen.best_step AND s.split = 'test'
  LEFT JOIN texts ON s.row_id = texts.row_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY is_correct, text, row_id) AS INTEGER) AS rank FROM cand
)
SELECT run_id, rank, row_id, text, label, prediction, is_correct FROM ranked WHERE rank <= 3
"""

OOD_EVALUATION_SQL = SCORED_METRICS_SQL + """
SELECT t.run_id, r.model_name, t.best_step, t.val_macro_f1, t.n AS ood_n, t.accuracy AS ood_accuracy,
       t.macro_f1 AS ood_macro_f1, t.loss AS ood_loss, t.val_macro_f1 - t.macro_f1 AS gap
FROM at_test t JOIN model_runs r ON t.run_id = r.run_id WHERE r.test_set = 'out_of_domain'
"""

OOD_METRICS_BY_DOMAIN_SQL = SCORED_METRICS_SQL + """
, d AS (
  SELECT s.run_id, o.domain, count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM s JOIN chosen ON s.run_id = chosen.run_id AND s.step = chosen.best_step AND s.split = 'test'
  JOIN model_runs r ON s.run_id = r.run_id AND r.test_set = 'out_of_domain'
  JOIN ood_texts o ON s.row_id = o.row_id
  GROUP BY s.run_id, o.domain
), e AS (
  SELECT *, CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END AS f0,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
         CASE WHEN tn + fp + fn > 0 THEN 1 ELSE 0 END AS h0, CASE WHEN tp + fp + fn > 0 THEN 1 ELSE 0 END AS h1
  FROM d
)
SELECT run_id, domain, n, (tp + tn) / n AS accuracy, (h0 * f0 + h1 * f1) / (h0 + h1) AS macro_f1 FROM e
"""

COMPARE_MODELS_SQL = SCORED_METRICS_SQL + """
SELECT r.run_id, r.dataset, r.model_key, r.model_name, r.test_set, r.seed, r.epochs, r.batch_size, r.max_length,
       r.learning_rate, round(r.training_seconds, 4) AS training_seconds, t.best_step,
       round(t.loss, 6) AS test_loss, round(t.accuracy, 6) AS test_accuracy, round(t.macro_f1, 6) AS test_macro_f1
FROM model_runs r JOIN at_test t ON r.run_id = t.run_id
"""

LATEST_RUNS_SQL = """
, latest AS (
  SELECT * FROM model_runs
  QUALIFY row_number() OVER (PARTITION BY dataset, model_key, test_set ORDER BY started_at DESC, run_id DESC) = 1
)
"""

LEARNING_CURVE_MATRIX_SQL = SCORED_METRICS_SQL + LATEST_RUNS_SQL + """
SELECT l.model_key,
       max(t.macro_f1) FILTER (WHERE l.dataset = '5k') AS f1_5k,
       max(t.macro_f1) FILTER (WHERE l.dataset = '20k') AS f1_20k,
       max(t.macro_f1) FILTER (WHERE l.dataset = '100k') AS f1_100k
FROM latest l LEFT JOIN at_test t ON l.run_id = t.run_id
WHERE l.test_set = 'in_domain' GROUP BY l.model_key
"""

SIZE_TRADEOFF_SQL = SCORED_METRICS_SQL + LATEST_RUNS_SQL + """
SELECT l.model_key, l.model_name, l.params_millions, t.macro_f1 AS test_macro_f1
FROM latest l JOIN at_test t ON l.run_id = t.run_id
WHERE l.test_set = 'in_domain' AND l.subset_size = 20000
"""

RUN_SLUGS_SQL = """
SELECT run_id, replace(replace(model_name, '/', '_'), '-', '_') AS model_slug,
       dataset || '/' || replace(replace(model_name, '/', '_'), '-', '_') AS run_dir
FROM model_runs
"""

METRICS_BY_PROMPT_SQL = SCORED_METRICS_SQL + """
, pr AS (SELECT DISTINCT row_id, prompt_name FROM corpus_rows),
d AS (
  SELECT s.run_id, s.step, s.split, pr.prompt_name, count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM s JOIN pr ON s.row_id = pr.row_id GROUP BY s.run_id, s.step, s.split, pr.prompt_name
), e AS (
  SELECT *, CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END AS f0,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
         CASE WHEN tn + fp + fn > 0 THEN 1 ELSE 0 END AS h0, CASE WHEN tp + fp + fn > 0 THEN 1 ELSE 0 END AS h1
  FROM d
)
SELECT run_id, step, split, prompt_name, n, (tp + tn) / n AS accuracy, (h0 * f0 + h1 * f1) / (h0 + h1) AS macro_f1 FROM e
"""

READ_RUN_PREDICTIONS_SQL = """
SELECT DISTINCT p.run_id, r.dataset, r.model_key, r.test_set, p.step, p.split, p.row_id, p.label, p.logit_0, p.logit_1
FROM run_predictions p LEFT JOIN model_runs r ON p.run_id = r.run_id
"""

WRITE_METRICS_JSON_SQL = SCORED_METRICS_SQL + """
, lin AS (
  SELECT run_id, split, sum(n) AS n, sum(tn) AS tn, sum(fp) AS fp, sum(fn) AS fn, sum(tp) AS tp,
         sum(average_ai_probability * n) / sum(n) AS average_ai_probability
  FROM c WHERE split IN ('validation', 'test')
    AND run_id IN (SELECT run_id FROM model_runs WHERE model_key = 'tfidf_logreg')
  GROUP BY run_id, split
)
SELECT run_id, split, (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1_score,
       average_ai_probability, [[tn, fp], [fn, tp]] AS confusion_matrix
FROM lin
"""


def test_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Reliability table of each run's test predictions at its selected step.

    Class-1 probabilities fall into ``bins`` equal-width bins; per bin, the
    mean predicted probability against the observed share of class 1. A
    well-calibrated run has the two close in every bin.
    """
    preds = ev.scored_predictions(_preds(spark, tables_dir))
    best = ev.selected_steps(ev.with_macro(ev.confusion_counts(preds)))
    test = preds.where(F.col("split") == "test").join(best.select("run_id", F.col("best_step").alias("step")), ["run_id", "step"])
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return test.groupBy("run_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("positive_rate"))


TEST_CALIBRATION_SQL = SCORED_METRICS_SQL + """
SELECT s.run_id, CAST(least(floor(s.probability * 10), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(s.probability) AS mean_probability, avg(s.label) AS positive_rate
FROM s JOIN chosen ON s.run_id = chosen.run_id AND s.step = chosen.best_step AND s.split = 'test'
GROUP BY ALL
"""

TUNE_DECISION_THRESHOLD_SQL = SCORED_METRICS_SQL + """
, rows AS (SELECT s.* FROM s JOIN chosen ON s.run_id = chosen.run_id AND s.step = chosen.best_step),
candidates AS (
  SELECT DISTINCT run_id, z AS t FROM rows WHERE split = 'validation'
  UNION SELECT DISTINCT run_id, 0.0 FROM rows WHERE split = 'validation'
), cells AS (
  SELECT r.run_id, split, t, count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND z <= t) AS tn, count(*) FILTER (WHERE label = 0 AND z > t) AS fp,
         count(*) FILTER (WHERE label = 1 AND z <= t) AS fn, count(*) FILTER (WHERE label = 1 AND z > t) AS tp
  FROM rows r JOIN candidates c ON r.run_id = c.run_id GROUP BY r.run_id, split, t
), judged AS (
  SELECT *, ((CASE WHEN 2 * tn + fp + fn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 0 END)
             + (CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END))
            / (CAST(tn + fp + fn > 0 AS INTEGER) + CAST(tp + fp + fn > 0 AS INTEGER)) AS f
  FROM cells
), tuned AS (
  SELECT run_id, t, f FROM judged WHERE split = 'validation'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(f, 12) DESC, abs(t), t) = 1
)
SELECT tuned.run_id, best_step, tuned.t AS margin_threshold, tuned.f AS val_macro_f1,
       a.n AS test_n, a.f AS test_macro_f1, b.f AS default_test_macro_f1
FROM tuned JOIN chosen USING (run_id)
JOIN judged a ON a.run_id = tuned.run_id AND a.split = 'test' AND a.t = tuned.t
JOIN judged b ON b.run_id = tuned.run_id AND b.split = 'test' AND b.t = 0
"""
