"""Column expressions for binary classification metrics over confusion counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(2 * tp, 2 * tp + fp + fn)


def prediction_from_logits(logit_0: Column, logit_1: Column) -> Column:
    """Class 1 only when its logit is strictly larger; a tie gives 0."""
    return F.when(logit_1 > logit_0, 1).otherwise(0)


def probability_from_logits(logit_0: Column, logit_1: Column) -> Column:
    """Softmax probability of class 1."""
    return 1.0 / (1.0 + F.exp(logit_0 - logit_1))


def softplus(z: Column) -> Column:
    """ln(1 + exp(z)) without overflow for large |z|."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def true_class_loss(label: Column, margin: Column) -> Column:
    """Cross-entropy of the true class for class-1 margin ``margin``."""
    return F.when(label == 1, softplus(-margin)).otherwise(softplus(margin))


def sigmoid(z: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-z))


def macro_from_counts(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Accuracy and class-mean precision, recall and F1.

    Classes averaged are those present among labels or predictions.
    """
    n = tn + fp + fn + tp
    has0 = (tn + fp + fn) > 0
    has1 = (tp + fp + fn) > 0
    k = has0.cast("int") + has1.cast("int")
    p0, r0, f0 = ratio(tn, tn + fn), ratio(tn, tn + fp), f1(tn, fn, fp)
    p1, r1, f_1 = ratio(tp, tp + fp), ratio(tp, tp + fn), f1(tp, fp, fn)

    def mean(a: Column, b: Column) -> Column:
        total = F.when(has0, a).otherwise(0.0) + F.when(has1, b).otherwise(0.0)
        return F.when(k > 0, total / k).otherwise(F.lit(0.0))

    return {
        "accuracy": ratio(tp + tn, n),
        "macro_precision": mean(p0, p1),
        "macro_recall": mean(r0, r1),
        "macro_f1": mean(f0, f_1),
    }


def _split_hi(a: Column) -> Column:
    c = a * 134217729.0  # 2**27 + 1, Veltkamp's splitting constant
    return c - (c - a)


def round_half_even_exact(x, places: int) -> Column:
    """Round the exact binary value of a double to ``places`` decimals.

    Spark's ``round`` rounds the shortest decimal rendering of the double,
    which differs from the exact value when that rendering ends in a 5 at
    the cut. This computes the product with the power of ten without error
    (Dekker's two-product), decides the direction from the exact remainder,
    and breaks true ties to even, as Python's ``round`` does.
    """
    x = F.col(x) if isinstance(x, str) else x
    s = float(10 ** places)
    y = x * s
    xh, sh = _split_hi(x), _split_hi(F.lit(s))
    xl, sl = x - xh, F.lit(s) - sh
    err = ((xh * sh - y) + xh * sl + xl * sh) + xl * sl
    f = F.floor(y).cast("double")
    d = ((y - f) - 0.5) + err
    even = F.pmod(f, F.lit(2.0)) == 0
    k = F.when(d > 0, f + 1).when(d < 0, f).when(even, f).otherwise(f + 1)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(k / s)
