"""Neural-model jobs: a classifier over frozen word vectors and its per-epoch experiment."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import embeddings as emb
from quill.operators import evaluation as ev
from quill.operators import features as fx
from quill.operators import neural, sampling
from quill.plans.corpus import load_clean_corpus
from quill.plans.experiments import distinct_sizes
from quill.plans.sampling import SEED, SUBSET_SIZES, subset_splits
from quill.session import stored
from quill.sources.tables import read_table

DIM = emb.DIM
MAX_VOCAB, MAX_LEN = 50000, 256


def _features(spark: SparkSession, tables_dir: str, rows: DataFrame, train: DataFrame) -> DataFrame:
    """Pooled pretrained vectors of ``rows`` over a word index fitted on ``train``."""
    index = fx.fit_word_index(train, MAX_VOCAB).persist()
    table = emb.embedding_table(index, read_table(spark, tables_dir, "word_vectors"), DIM)
    seqs = fx.encode_sequences(rows, index, MAX_LEN)
    return neural.pooled_vectors(seqs, table, DIM)


def _predictions(model, feats: DataFrame, run_id: int, step: int) -> DataFrame:
    scored = neural.logits_of(model, feats)
    return scored.select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit(step).alias("step"), "split", "row_id",
                         "label", "logit_0", "logit_1")


def fit_embedding_classifier(spark: SparkSession, tables_dir: str, hidden=(64,), max_iter: int = 100,
                             seed: int = SEED) -> DataFrame:
    """Train an MLP over mean-pooled frozen word vectors on the 80% split; report all splits.

    Mean pooling ignores word order: this is a cluster-trained stand-in for a
    sequence model, not the sequence model itself.
    """
    clean = load_clean_corpus(spark, tables_dir).select("row_id", "text", "label")
    split = sampling.stratified_split(clean, seed).persist()
    feats = _features(spark, tables_dir, split, split.where(F.col("split") == "train")).persist()
    started = time.perf_counter()
    model = neural.fit_mlp(feats.where(F.col("split") == "train"), DIM, hidden, max_iter, seed)
    seconds = time.perf_counter() - started
    metrics = ev.split_metrics(_predictions(model, feats, 0, 1))
    return metrics.select("split", "n", "accuracy", "macro_f1", "loss", F.lit(seconds).alias("training_seconds"))


def word_sequence_classifier_experiment(spark: SparkSession, tables_dir: str, sizes=SUBSET_SIZES, epochs: int = 3,
                                        iters_per_epoch: int = 25, hidden=(64,), seed: int = SEED) -> DataFrame:
    """Per subset size: train epoch by epoch, keep the best epoch on validation, report test.

    Each epoch continues from the previous weights; every epoch's train,
    validation and test predictions feed the same evaluation as saved runs.
    """
    splits = stored(subset_splits(spark, tables_dir, sizes, seed), "subset_splits")
    rows = []
    for size in distinct_sizes(splits, sizes):
        part = splits.where(F.col("subset_size") == size).select("row_id", "text", "label", "split")
        train_rows = part.where(F.col("split") == "train")
        if train_rows.isEmpty():
            continue
        feats = _features(spark, tables_dir, part, train_rows).persist()
        train = feats.where(F.col("split") == "train")
        weights, preds, seconds = None, None, 0.0
        for epoch in range(1, epochs + 1):
            started = time.perf_counter()
            model = neural.fit_mlp(train, DIM, hidden, iters_per_epoch, seed, initial_weights=weights)
            seconds += time.perf_counter() - started
            weights = model.weights
            p = _predictions(model, feats, size, epoch).persist()
            p.count()
            preds = p if preds is None else preds.unionByName(p)
        metrics = ev.split_metrics(preds)
        best = ev.selected_steps(metrics)
        test = ev.at_selected_step(metrics, best, "test")
        rows.append(test.select(F.lit(size).alias("subset_size"), "best_step", F.lit(epochs).alias("epochs"),
                                "val_macro_f1", "n", "accuracy", "macro_f1", "loss",
                                F.lit(seconds).alias("training_seconds")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
