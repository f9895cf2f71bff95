"""Evaluation of saved classifier predictions.

Every metric here is computed from one hash aggregation that counts
``tn, fp, fn, tp`` and sums probability and loss per group. The aggregation
has a map-side partial phase, so a group holding a third of all rows costs
one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quill.functions.metrics import (
    f1,
    macro_from_counts,
    prediction_from_logits,
    probability_from_logits,
    ratio,
    true_class_loss,
)
from quill.session import ship_package_with_tasks

GROUP = ("run_id", "step", "split")
PREDICTION_KEY = ("run_id", "step", "split", "row_id")
CLASS_NAMES = {0: "Human", 1: "AI"}


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """Prediction rows written twice kept once; rows with failed (null) logits dropped."""
    scored = preds.where(F.col("logit_0").isNotNull() & F.col("logit_1").isNotNull())
    return scored.dropDuplicates(list(PREDICTION_KEY))


def scored_predictions(preds: DataFrame) -> DataFrame:
    """Distinct predictions with ``prediction``, ``probability`` and ``margin`` added."""
    d = distinct_predictions(preds)
    return d.select(
        "*",
        prediction_from_logits(F.col("logit_0"), F.col("logit_1")).alias("prediction"),
        probability_from_logits(F.col("logit_0"), F.col("logit_1")).alias("probability"),
        (F.col("logit_1") - F.col("logit_0")).alias("margin"),
    )


def confusion_counts(scored: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Per group: n, tn, fp, fn, tp, and sums of probability and true-class loss."""
    y, p = F.col("label"), F.col("prediction")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.sum("probability").alias("sum_probability"),
        F.sum(true_class_loss(y, F.col("margin"))).alias("sum_loss"),
    )


def _c(name: str):
    return F.col(name)


def binary_metrics(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    tn, fp, fn, tp = _c("tn"), _c("fp"), _c("fn"), _c("tp")
    return counts.select(
        *by, "tn", "fp", "fn", "tp",
        ratio(tp + tn, _c("n")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        f1(tp, fp, fn).alias("f1_score"),
    )


def macro_metrics(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    m = macro_from_counts(_c("tn"), _c("fp"), _c("fn"), _c("tp"))
    return counts.select(*by, "n", *[v.alias(k) for k, v in m.items()])


def with_macro(counts: DataFrame) -> DataFrame:
    """Counts plus accuracy, macro scores, mean loss and mean probability."""
    m = macro_from_counts(_c("tn"), _c("fp"), _c("fn"), _c("tp"))
    return counts.select(
        "*", *[v.alias(k) for k, v in m.items()],
        ratio(_c("sum_loss"), _c("n")).alias("loss"),
        ratio(_c("sum_probability"), _c("n")).alias("average_ai_probability"),
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Two rows per group, one per true label, with predicted-0 and predicted-1 counts."""
    cells = F.array(
        F.struct(F.lit(0).alias("label"), _c("tn").alias("pred_0"), _c("fp").alias("pred_1")),
        F.struct(F.lit(1).alias("label"), _c("fn").alias("pred_0"), _c("tp").alias("pred_1")),
    )
    return counts.select(*by, F.inline(cells))


def classification_report(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Per-class rows, then accuracy, macro and support-weighted averages (5 rows per group)."""
    tn, fp, fn, tp, n = _c("tn"), _c("fp"), _c("fn"), _c("tp"), _c("n")
    p0, r0, f0 = ratio(tn, tn + fn), ratio(tn, tn + fp), f1(tn, fn, fp)
    p1, r1, f_1 = ratio(tp, tp + fp), ratio(tp, tp + fn), f1(tp, fp, fn)
    s0, s1 = tn + fp, fn + tp
    acc = ratio(tp + tn, n)

    def weighted(a, b):
        return ratio(a * s0 + b * s1, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1_score"), s.cast("bigint").alias("support"))

    rows = F.array(
        row(CLASS_NAMES[0], p0, r0, f0, s0),
        row(CLASS_NAMES[1], p1, r1, f_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f_1), n),
    )
    return counts.select(*by, F.inline(rows))


def mean_positive_probability(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    return counts.select(*by, "n", ratio(_c("sum_probability"), _c("n")).alias("average_ai_probability"))


def mean_log_loss(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    return counts.select(*by, "n", ratio(_c("sum_loss"), _c("n")).alias("loss"))


def annotate_predictions(scored: DataFrame, names: dict[int, str] = CLASS_NAMES) -> DataFrame:
    """Add readable true and predicted class names and a correctness flag."""
    lookup = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return scored.select(
        "*",
        lookup[F.col("label")].alias("true_label"),
        lookup[F.col("prediction")].alias("predicted_label"),
        (F.col("label") == F.col("prediction")).alias("is_correct"),
    )


def best_steps(step_metrics: DataFrame) -> DataFrame:
    """Per run, the step with the highest validation macro-F1; the earliest wins a tie.

    Scores are compared after rounding to 12 decimals, so float noise cannot
    break a tie. Input: one row per (run_id, step) with ``macro_f1``.
    """
    order = F.struct(F.round("macro_f1", 12), -F.col("step"))
    return step_metrics.groupBy("run_id").agg(
        F.max_by(F.struct("step", "macro_f1"), order).alias("best"),
        F.count(F.lit(1)).cast("int").alias("steps"),
    ).select("run_id", F.col("best.step").alias("best_step"), F.col("best.macro_f1").alias("val_macro_f1"), "steps")


THRESHOLD_RANGES = 256


def best_thresholds(scored: DataFrame) -> DataFrame:
    """Per run, the margin above which predicting class 1 gives the highest macro-F1.

    Candidates are 0 and every distinct margin; scores are compared after
    rounding to 12 decimals, and a tie goes to the smallest absolute value,
    then to the smaller one. The counts at each candidate are running sums,
    taken over ranges of a run's margins and then within each range, so a
    large run is spread over ``THRESHOLD_RANGES`` tasks.
    """
    rows = scored.select("run_id", "margin", (F.col("label") == 0).cast("int").alias("n0"), (F.col("label") == 1).cast("int").alias("n1"))
    zero = rows.groupBy("run_id").agg(F.lit(0.0).alias("margin"), F.lit(0).alias("n0"), F.lit(0).alias("n1"))
    margins = rows.unionByName(zero).groupBy("run_id", "margin").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    cuts = [i / THRESHOLD_RANGES for i in range(1, THRESHOLD_RANGES)]
    bounds = rows.groupBy("run_id").agg(F.percentile_approx("margin", cuts).alias("bounds"))
    placed = margins.join(bounds, "run_id").withColumn(
        "part", F.size(F.filter("bounds", lambda bound: bound < F.col("margin")))).drop("bounds")
    earlier = Window.partitionBy("run_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    run = Window.partitionBy("run_id")
    parts = placed.groupBy("run_id", "part").agg(F.sum("n0").alias("s0"), F.sum("n1").alias("s1")).select(
        "run_id", "part", *[c for i in "01" for c in (
            F.coalesce(F.sum(f"s{i}").over(earlier), F.lit(0)).alias(f"before{i}"), F.sum(f"s{i}").over(run).alias(f"all{i}"))])
    upto = Window.partitionBy("run_id", "part").orderBy("margin")
    at = placed.join(parts, ["run_id", "part"]).select(
        "run_id", "margin", "all0", "all1", *[(F.col(f"before{i}") + F.sum(f"n{i}").over(upto)).alias(f"below{i}") for i in "01"])
    macro = macro_from_counts(_c("below0"), _c("all0") - _c("below0"), _c("below1"), _c("all1") - _c("below1"))["macro_f1"]
    judged = at.select("run_id", "margin", macro.alias("f1"))
    order = F.struct(F.round("f1", 12), -F.abs("margin"), -F.col("margin"))
    return judged.groupBy("run_id").agg(F.max_by(F.struct("margin", "f1"), order).alias("best")).select(
        "run_id", F.col("best.margin").alias("margin_threshold"), F.col("best.f1").alias("val_macro_f1"))


def split_metrics(preds: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Counts and all summary metrics per group, from raw saved predictions."""
    return with_macro(confusion_counts(scored_predictions(preds), by))


def selected_steps(metrics: DataFrame) -> DataFrame:
    """Best step per run, from ``split_metrics`` rows."""
    return best_steps(metrics.where(F.col("split") == "validation"))


def at_selected_step(metrics: DataFrame, best: DataFrame, split: str) -> DataFrame:
    """Metrics of ``split`` at each run's selected step."""
    m = metrics.where(F.col("split") == split).withColumnRenamed("step", "best_step")
    return best.join(m, ["run_id", "best_step"])


def training_history(metrics: DataFrame) -> DataFrame:
    """One row per run and step: train and validation loss, accuracy and macro-F1."""
    tv = metrics.where(F.col("split").isin("train", "validation"))

    def pick(split, col):
        return F.max(F.when(F.col("split") == split, F.col(col)))

    return tv.groupBy("run_id", "step").agg(
        pick("train", "loss").alias("train_loss"),
        pick("train", "accuracy").alias("train_accuracy"),
        pick("train", "macro_f1").alias("train_macro_f1"),
        pick("validation", "loss").alias("val_loss"),
        pick("validation", "accuracy").alias("val_accuracy"),
        pick("validation", "macro_f1").alias("val_macro_f1"),
    )


def top_n_per_group(df: DataFrame, group: Sequence[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (which must end with a unique key).

    A rank filter over a window lets Spark cut each partition to ``n`` rows per
    group before the window's shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_runs(runs: DataFrame) -> DataFrame:
    """Of runs sharing (dataset, model_key, test_set), only the latest started one."""
    key = ("dataset", "model_key", "test_set")
    latest = runs.groupBy(*key).agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    return runs.join(latest.select("run_id"), "run_id", "left_semi")


def paired_differences(preds: DataFrame, draws: int = 20_000, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Macro-F1 of every two runs on the same rows, and an interval of the difference.

    ``preds`` has ``run_id, row_id, label, prediction``, every run on every row. The
    interval comes from ``draws`` draws of as many rows with replacement. All
    that counts of a row is its label and what the two runs predict, so a draw
    takes eight numbers, however many rows there are.
    """
    per_row = preds.groupBy("row_id", "label").agg(F.sort_array(F.collect_list(F.struct("run_id", "prediction"))).alias("runs"))  # one entry a run
    patterns = per_row.groupBy("label", "runs").agg(F.count(F.lit(1)).alias("rows"))
    first = patterns.select("label", "rows", "runs", F.explode_outer("runs").alias("a"))
    pairs = first.select("label", "rows", "a", F.explode_outer(F.filter("runs", lambda b: b["run_id"] > F.col("a.run_id"))).alias("b"))
    outcome = F.col("label") * 4 + F.col("a.prediction") * 2 + F.col("b.prediction")
    cells = pairs.where("b IS NOT NULL").groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        *[F.sum(F.when(outcome == i, F.col("rows")).otherwise(0)).alias(f"cell_{i}") for i in range(8)])
    names = [f"cell_{i}" for i in range(8)]
    schema = ("run_a long, run_b long, n long, macro_f1_a double, macro_f1_b double, difference double, lower double, upper double")
    ship_package_with_tasks()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for run_a, run_b, *counts in batch[["run_a", "run_b", *names]].itertuples(index=False):
                n = sum(counts)
                drawn = np.random.default_rng([seed, run_a, run_b]).multinomial(n, np.array(counts) / n, draws)
                a, b = (macro_f1_of(np.vstack([counts, drawn]), run) for run in (2, 1))
                spread = np.quantile((a - b)[1:], [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf")
                out.append((run_a, run_b, n, a[0], b[0], a[0] - b[0], *spread))
            yield pd.DataFrame(out, columns=[field.split()[0] for field in schema.split(", ")])

    return cells.mapInPandas(measure, schema)


def macro_f1_of(cells: np.ndarray, run: int) -> np.ndarray:
    """Macro-F1 of the run with this bit in each row of eight counts, by ``4 * label + 2 * first + second`` prediction."""
    place = np.arange(8)
    truth, guess = place // 4, (place & run) > 0
    tp, fp, fn, tn = (cells[:, (truth == t) & (guess == g)].sum(1) for t, g in ((1, 1), (0, 1), (1, 0), (0, 0)))
    wrong = fp + fn
    return (2 * tp / np.maximum(2 * tp + wrong, 1) + 2 * tn / np.maximum(2 * tn + wrong, 1)) / 2
