"""Neural classifiers on the cluster: pooled word vectors with MLlib, and batch
inference with an already trained model through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.functions.batches import slices
from quill.session import ship_package_with_tasks

# Word ids that a task pools at a time.
POOLED_BYTES = 4 << 20


def pooled_vectors(seqs: DataFrame, embeddings: DataFrame, dim: int) -> DataFrame:
    """Mean of the frozen vectors of each document's non-padding ids (zeros if none).

    The embedding table has one row per indexed word, so it is bounded by the
    index size. It is broadcast as one matrix, and every document is pooled
    where it lies: its words' vectors are never rows of their own.
    """
    ship_package_with_tasks()
    table = embeddings.select("word_id", "vector").toArrow()
    word_ids = table["word_id"].to_numpy()
    matrix = np.zeros((int(word_ids.max(initial=0)) + 1, dim), np.float32)
    matrix[word_ids] = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    known = np.zeros(len(matrix), bool)
    known[word_ids] = True
    matrix[0], known[0] = 0, False  # padding
    shared = seqs.sparkSession.sparkContext.broadcast((matrix, known))
    rows = seqs.select(*[c for c in seqs.columns if c != "ids"], "ids")
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("features", T.ArrayType(T.DoubleType()))])

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, has_vector = shared.value
        for batch in slices(batches, "ids", POOLED_BYTES):
            ids = batch["ids"].flatten().to_numpy().reshape(batch.num_rows, -1)
            sums = np.stack([vectors[one].sum(0, dtype=float) for one in ids])
            means = sums / np.maximum(has_vector[ids].sum(1), 1)[:, None]
            lists = pa.ListArray.from_arrays(np.arange(0, means.size + 1, dim, dtype=np.int32), means.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], schema.names)

    return rows.mapInArrow(pool, schema).withColumn("features", array_to_vector("features"))


def fit_mlp(train: DataFrame, dim: int, hidden: Sequence[int] = (64,), max_iter: int = 100, seed: int = 42,
            initial_weights=None):
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="y", layers=[dim, *hidden, 2],
                                         maxIter=max_iter, seed=seed, blockSize=128)
    if initial_weights is not None:
        mlp = mlp.setInitialWeights(initial_weights)
    return mlp.fit(train.withColumn("y", F.col("label").cast("double")))


def logits_of(model, df: DataFrame) -> DataFrame:
    """Class scores (the output layer before softmax) as ``logit_0, logit_1``."""
    out = model.transform(df)
    arr = vector_to_array(F.col("rawPrediction"))
    return out.withColumn("logit_0", arr[0]).withColumn("logit_1", arr[1]).drop("rawPrediction", "probability", "prediction", "features")


def score_with_model(df: DataFrame, make_predict_fn: Callable, input_cols: Sequence[str], batch_size: int = 256,
                     input_shapes: Sequence[Sequence[int]] | None = None) -> DataFrame:
    """Batch inference with an already trained model: ``logits`` and the argmax ``prediction``.

    ``make_predict_fn`` is called once per Python worker and returns a
    function from NumPy input batches to a ``[batch, 2]`` logit array, such
    as one wrapping an ONNX Runtime session. A tie gives class 0.
    """
    ship_package_with_tasks()
    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[list(s) for s in input_shapes] if input_shapes else None)
    scored = df.withColumn("logits", udf(*[F.col(c) for c in input_cols]))
    return scored.withColumn("prediction", F.when(F.col("logits")[1] > F.col("logits")[0], 1).otherwise(0))
