import math

import pytest

from quill.operators import evaluation as ops
from quill.plans import evaluation as ev
from tests.conftest import assert_same

CASES = [
    ("annotate_predictions", ev.annotate_predictions, ev.ANNOTATE_PREDICTIONS_SQL),
    ("confusion_matrix", ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    ("binary_metrics", ev.binary_metrics, ev.BINARY_METRICS_SQL),
    ("macro_metrics", ev.macro_metrics, ev.MACRO_METRICS_SQL),
    ("classification_report", ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    ("mean_positive_probability", ev.mean_positive_probability, ev.MEAN_POSITIVE_PROBABILITY_SQL),
    ("mean_log_loss", ev.mean_log_loss, ev.MEAN_LOG_LOSS_SQL),
    ("best_checkpoint", ev.best_checkpoint, ev.BEST_CHECKPOINT_SQL),
    ("selected_checkpoint_test_metrics", ev.selected_checkpoint_test_metrics, ev.SELECTED_CHECKPOINT_TEST_METRICS_SQL),
    ("training_history", ev.training_history, ev.TRAINING_HISTORY_SQL),
    ("review_sample", ev.review_sample, ev.REVIEW_SAMPLE_SQL),
    ("ood_evaluation", ev.ood_evaluation, ev.OOD_EVALUATION_SQL),
    ("ood_metrics_by_domain", ev.ood_metrics_by_domain, ev.OOD_METRICS_BY_DOMAIN_SQL),
    ("compare_models", ev.compare_models, ev.COMPARE_MODELS_SQL),
    ("learning_curve_matrix", ev.learning_curve_matrix, ev.LEARNING_CURVE_MATRIX_SQL),
    ("size_tradeoff", ev.size_tradeoff, ev.SIZE_TRADEOFF_SQL),
    ("run_slugs", ev.run_slugs, ev.RUN_SLUGS_SQL),
    ("metrics_by_prompt", ev.metrics_by_prompt, ev.METRICS_BY_PROMPT_SQL),
    ("read_run_predictions", ev.read_run_predictions, ev.READ_RUN_PREDICTIONS_SQL),
    ("tune_decision_threshold", ev.tune_decision_threshold, ev.TUNE_DECISION_THRESHOLD_SQL),
    ("test_calibration", ev.test_calibration, ev.TEST_CALIBRATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_metrics_json_round_trip(spark, duck, sf001):
    df = ev.write_metrics_json(spark, sf001)
    assert_same(df.drop("classification_report"), duck, ev.WRITE_METRICS_JSON_SQL)
    assert all("precision" in r.classification_report for r in df.collect())


def test_reports_lie_in_one_folder_for_each_run(spark, sf001, tmp_path):
    rows = ev.run_report_bundle(spark, sf001, out=str(tmp_path)).collect()
    by = {}
    for r in rows:
        by.setdefault(r.run_id, {})[r.table_name] = r.rows
    assert by and all(set(t) == set(ev.REPORT_TABLES) for t in by.values())
    assert all(t["report"] == 5 and t["confusion"] == 2 and t["summary"] == 1 for t in by.values())
    folders = {r.run_dir for r in ev.run_slugs(spark, sf001).collect() if r.run_id in by}
    assert len(folders) < len(by)  # a rerun shares its folder
    assert all({p.name for p in (tmp_path / f).iterdir()} == set(ev.REPORT_TABLES) for f in folders)


def test_metrics_of_unbalanced_predictions(spark):
    scores = [(0, .1), (0, .2), (0, .5), (0, .7), (1, .4), (1, .9)]
    rows = [(1, 1, "test", i, label, 0.0, math.log(p / (1 - p))) for i, (label, p) in enumerate(scores)]
    preds = spark.createDataFrame(rows, "run_id long, step int, split string, row_id long, label int, logit_0 double, logit_1 double")
    m = ops.split_metrics(preds).first()
    assert (m.tn, m.fp, m.fn, m.tp) == (3, 1, 1, 1)
    assert [round(v, 6) for v in (m.accuracy, m.macro_f1, m.average_ai_probability, m.loss)] == [0.666667, 0.625, 0.466667, 0.541213]


def test_of_equal_checkpoints_the_earliest_is_best(spark):
    steps = spark.createDataFrame([(1, 1, .8), (1, 2, .9), (1, 3, .9)], "run_id long, step int, macro_f1 double")
    assert ops.best_steps(steps).first().best_step == 2
