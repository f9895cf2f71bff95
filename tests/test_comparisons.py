"""Leak-free splits, saved prediction files and paired differences between models."""

import numpy as np
import pytest
from quill.operators.evaluation import paired_differences
from quill.plans import evaluation, features


def test_prediction_files_are_found_by_name(spark, sf001, tmp_path):
    root = str(tmp_path / "saved")
    found = {(r.dataset, r.model_slug, r.run_id): r for r in evaluation.collect_saved_predictions(spark, sf001, root).collect()}
    want = {r.run_id: r for r in evaluation.selected_checkpoint_test_metrics(spark, sf001).collect()}
    assert {run for _, _, run in found} == set(want)
    for (_, _, run), r in found.items():
        assert r["rows"] == want[run].n == r.tn + r.fp + r.fn + r.tp
        assert r.tn + r.tp == pytest.approx(want[run].accuracy * r["rows"])
    # Made up for the test: a run that no table knows, with line breaks, quotes and commas, and a file of another name.
    folder = tmp_path / "saved" / "new" / "some_model" / "999"
    folder.mkdir(parents=True)
    header = "row_id,text,generated,prediction,true_label,predicted_label,is_correct\n"
    lines = ['1,"a, ""b""\nc",1,1,AI,AI,true\n', '2,"a, ""b""\nc",0,1,Human,AI,false\n', "3,,0,0,Human,Human,true\n"]
    (folder / "test_predictions.csv").write_text(header + "".join(lines))
    (folder / "notes.csv").write_text("x\n1\n")
    more = {(r.dataset, r.model_slug, r.run_id): tuple(r)[3:] for r in evaluation.count_saved_predictions(spark, root).collect()}
    assert len(more) == len(found) + 1 and more["new", "some_model", 999] == (3, 1, 1, 1, 0, 1)


def test_intervals_agree_with_a_plain_bootstrap(spark):
    rng = np.random.default_rng(1)
    n = 120
    label = rng.integers(0, 2, n)
    guesses = {7: np.where(rng.random(n) < 0.8, label, 1 - label), 3: np.where(rng.random(n) < 0.65, label, 1 - label), 5: np.ones(n, int)}
    rows = [(run, i, int(label[i]), int(g[i])) for run, g in guesses.items() for i in range(n)]
    got = {(r.run_a, r.run_b): r for r in paired_differences(spark.createDataFrame(rows, "run_id long, row_id long, label int, prediction int")).collect()}

    def macro_f1(truth, guess):
        scores = []
        for c in (0, 1):
            tp, wrong = ((truth == c) & (guess == c)).sum(), ((truth == c) != (guess == c)).sum()
            scores.append(2 * tp / (2 * tp + wrong) if tp + wrong else 0)
        return sum(scores) / 2

    assert set(got) == {(3, 5), (3, 7), (5, 7)}
    for (a, b), r in got.items():
        assert r.macro_f1_a == pytest.approx(macro_f1(label, guesses[a])) and r.n == n
        assert r.difference == pytest.approx(macro_f1(label, guesses[a]) - macro_f1(label, guesses[b]))
        drawn = []
        for _ in range(4000):
            at = rng.integers(0, n, n)
            drawn.append(macro_f1(label[at], guesses[a][at]) - macro_f1(label[at], guesses[b][at]))
        low, lower, upper, high = np.quantile(drawn, [0.013, 0.04, 0.96, 0.987])
        assert low <= r.lower <= lower and upper <= r.upper <= high
