"""Linear TF-IDF models: scoring, explanation, vocabulary coverage, fitting and storage.

A model is a term table ``run_id, term_id, term, idf, coef`` plus one
``intercept`` per run. Several models score in one pass: documents are
exploded into term occurrences, joined to the broadcast term table of up to
``MODELS_AT_ONCE`` models, and counted per ``(row_id, run_id, term_id)``; where only
sums over a document are needed, its terms are counted before they are joined. More
models take further passes, so no broadcast grows with their number. Each document also carries one empty-string
term, which matches a zero-weight entry of every model, so every document
gets a row for every model even when it shares no term with it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quill.functions.metrics import sigmoid
from quill.operators.features import count_terms_by_document, document_terms, fit_term_vocabulary, per_document, smooth_idf

TERM_COLUMNS = ("run_id", "term_id", "term", "idf", "coef")
MODELS_AT_ONCE = 32  # in one broadcast; at 20,000 terms each some 60 MB
FEATURE_BYTES = 12  # of one non-zero entry of a sparse vector: index and value
LEAST_PARTITION_BYTES, PARTITION_BYTES = 1 << 20, 128 << 20  # of a fit's cached features
ALL_MODELS_TERM = ""  # never a real term: real terms have two or more characters


def model_tables(linear_terms: DataFrame, runs: DataFrame) -> DataFrame:
    """One term table for every saved model, with the run's intercept on each row."""
    terms = linear_terms.select(*TERM_COLUMNS).dropDuplicates(["run_id", "term_id"])
    intercepts = runs.select("run_id", F.coalesce("intercept", F.lit(0.0)).alias("intercept"))
    return terms.join(F.broadcast(intercepts), "run_id", "left").fillna(0.0, ["intercept"])


def for_model_groups(models: DataFrame, result: Callable[[DataFrame], DataFrame],
                     group_size: int = MODELS_AT_ONCE) -> DataFrame:
    """``result`` of at most ``group_size`` models at a time, all rows together.

    Only the run ids, one for each saved model, come to the driver.
    """
    runs = sorted(r.run_id for r in models.select("run_id").where("run_id is not null").distinct().collect())
    if len(runs) <= group_size:
        return result(models)
    groups = [runs[at:at + group_size] for at in range(0, len(runs), group_size)]
    return reduce(DataFrame.unionByName, [result(models.where(F.col("run_id").isin(g))) for g in groups])


def fit_partitions(feature_bytes: int, cores: int) -> int:
    """One partition for each core, or fewer for small data and more for large: between 1 and 128 MB each."""
    return max(1, min(cores, -(-feature_bytes // LEAST_PARTITION_BYTES)), -(-feature_bytes // PARTITION_BYTES))


def _with_all_models_entry(models: DataFrame) -> DataFrame:
    per_run = models.groupBy("run_id").agg(F.first("intercept").alias("intercept"))
    entry = per_run.select("run_id", F.lit(-1).alias("term_id"), F.lit(ALL_MODELS_TERM).alias("term"),
                           F.lit(0.0).alias("idf"), F.lit(0.0).alias("coef"), "intercept")
    return models.select(*TERM_COLUMNS, "intercept").unionByName(entry)


def term_counts(docs: DataFrame, models: DataFrame, text_col: str = "text", every_model: bool = True,
                keep: tuple[str, ...] = (), runs_col: str | None = None) -> DataFrame:
    """Per document, model and known term: count, first position, idf, coef, intercept.

    ``runs_col`` names an array column with the runs whose models apply to the
    document; without it all do.

    With ``every_model`` each document also has one zero-weight row (term_id -1)
    per model. Documents are hash-partitioned by row_id first, so both the
    counting and later per-document steps run without another exchange.
    """
    runs = [runs_col] if runs_col else []
    local = per_document(docs.select("row_id", text_col, *keep, *runs))
    terms = document_terms(local, text_col).select("row_id", *keep, *runs, "terms")
    if every_model:
        terms = terms.withColumn("terms", F.concat("terms", F.array(F.lit(ALL_MODELS_TERM))))
        table = _with_all_models_entry(models)
    else:
        table = models.select(*TERM_COLUMNS, "intercept")
    occ = terms.select("row_id", *keep, *runs, F.posexplode_outer("terms").alias("pos", "term"))
    joined = occ.join(F.broadcast(table), "term")  # callers pass at most MODELS_AT_ONCE models
    if runs_col:
        joined = joined.where(F.array_contains(runs_col, F.col("run_id")))
    # The term is a grouping key, not an aggregate, so every aggregation
    # buffer is fixed-width and Spark can use a hash aggregation.
    return joined.groupBy("row_id", *keep, "run_id", "term_id", "term").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("pos").alias("pos"),
        F.first("idf").alias("idf"),
        F.first("coef").alias("coef"),
        F.first("intercept").alias("intercept"),
    )


def known_terms(docs: DataFrame, models: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (),
                runs_col: str | None = None) -> DataFrame:
    """``term_counts`` with ``every_model`` but without positions, for sums over each document.

    Every document's terms are counted where it lies, before they become rows,
    so no aggregation ever holds the terms of many documents.
    """
    runs = [runs_col] if runs_col else []
    local = per_document(docs.select("row_id", text_col, *keep, *runs))
    counted = count_terms_by_document(document_terms(local, text_col).select("row_id", *keep, *runs, "terms"))
    in_all = F.array(F.struct(F.lit(ALL_MODELS_TERM).alias("term"), F.lit(1).cast("bigint").alias("count")))
    terms = counted.select("row_id", *keep, *runs, F.inline_outer(F.concat("terms", in_all)))
    joined = terms.join(F.broadcast(_with_all_models_entry(models)), "term")  # callers pass at most MODELS_AT_ONCE models
    return joined.where(F.array_contains(runs_col, F.col("run_id"))) if runs_col else joined


def margins(counts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document and model: margin, class-1 probability and class (a tie gives 0)."""
    x = F.col("count") * F.col("idf")
    per_doc = counts.groupBy("row_id", *keep, "run_id").agg(
        F.sum(x * F.col("coef")).alias("dot"),
        F.sum(x * x).alias("sumsq"),
        F.first("intercept").alias("intercept"),
    )
    margin = F.col("intercept") + F.when(F.col("sumsq") > 0, F.col("dot") / F.sqrt("sumsq")).otherwise(F.lit(0.0))
    return per_doc.select(
        "run_id", "row_id", *keep, margin.alias("margin"),
    ).withColumn("probability", sigmoid(F.col("margin"))).withColumn(
        "prediction", F.when(F.col("margin") > 0, 1).otherwise(0))


def score_texts(docs: DataFrame, models: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (),
                runs_col: str | None = None, group_size: int = MODELS_AT_ONCE) -> DataFrame:
    """Score every document with every model: ``run_id, row_id, margin, probability, prediction``.

    ``runs_col`` names an array column with the runs to score a document with.
    """
    return for_model_groups(
        models, lambda group: margins(known_terms(docs, group, text_col, keep, runs_col), keep), group_size)


def tfidf_weights(counts: DataFrame) -> DataFrame:
    """L2-normalised tf-idf weight of each known term of each document."""
    known = counts.where(F.col("term_id") >= 0)
    x = F.col("count") * F.col("idf")
    norm = F.sqrt(F.sum(x * x).over(Window.partitionBy("row_id", "run_id")))
    return known.withColumn("weight", x / norm)


def explain_texts(docs: DataFrame, models: DataFrame, text_col: str = "text", runs_col: str | None = None,
                  group_size: int = MODELS_AT_ONCE) -> DataFrame:
    """Signed contribution of each known term to each model's predicted class, with the ``prediction``.

    For a linear margin and a zero baseline, integrated gradients reduce to
    ``coef * weight``; it is negated when class 0 is predicted. Each document
    also has one row with ``term_id`` -1 per model, so one without known terms
    is predicted too. Sums run in term order: equal texts get equal results.
    """
    return for_model_groups(
        models, lambda group: _explain(term_counts(docs, group, text_col, runs_col=runs_col)), group_size)


def _explain(counts: DataFrame) -> DataFrame:
    whole = Window.partitionBy("row_id", "run_id").orderBy("term_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    x = F.col("count") * F.col("idf")
    weighted = counts.withColumn("norm", F.sqrt(F.sum(x * x).over(whole)))
    contrib = F.when(F.col("norm") > 0, F.col("coef") * (x / F.col("norm"))).otherwise(0.0)
    judged = weighted.withColumn("contrib", contrib).withColumn(
        "prediction", F.when(F.col("intercept") + F.sum("contrib").over(whole) > 0, 1).otherwise(0))
    signed = F.when(F.col("prediction") == 1, F.col("contrib")).otherwise(-F.col("contrib"))
    return judged.select("run_id", "row_id", F.col("pos").cast("int"), "term_id", "term", "prediction",
                         signed.alias("attribution"), F.abs(signed).alias("abs_attribution"))


def token_attributions(docs: DataFrame, models: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``explain_texts`` that name a term."""
    return explain_texts(docs, models, text_col).where(F.col("term_id") >= 0).drop("term_id", "prediction")


def top_attributed_terms(attr: DataFrame, k: int = 12) -> DataFrame:
    """Per model and document, the ``k`` strongest terms, weakest first, joined with ', '."""
    w = Window.partitionBy("run_id", "row_id").orderBy(F.col("abs_attribution").desc(), F.col("pos"))
    top = attr.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    agg = top.groupBy("run_id", "row_id").agg(F.sort_array(F.collect_list(F.struct("r", "term")), asc=False).alias("t"))
    return agg.select("run_id", "row_id", F.array_join(F.transform("t", lambda s: s["term"]), ", ").alias("top_terms"),
                      F.size("t").cast("int").alias("n_terms"))


def vocabulary_coverage(docs: DataFrame, models: DataFrame, text_col: str = "text") -> DataFrame:
    """Per model: documents, term occurrences, occurrences of vocabulary terms, and
    documents with no vocabulary term."""
    known = F.sum(F.when(F.col("term_id") >= 0, F.col("count")).otherwise(0)).alias("known")
    per_model = for_model_groups(
        models, lambda group: known_terms(docs, group, text_col).groupBy("row_id", "run_id").agg(known))
    sizes = per_document(docs.select("row_id", text_col))
    sizes = document_terms(sizes, text_col).select("row_id", F.size("terms").alias("occurrences"))
    per_doc = per_model.join(sizes, "row_id")
    return per_doc.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("occurrences").cast("bigint").alias("term_occurrences"),
        F.sum("known").cast("bigint").alias("known_occurrences"),
        F.count_if(F.col("known") == 0).alias("docs_without_known"),
    ).withColumn("known_share", F.when(F.col("term_occurrences") > 0, F.col("known_occurrences") / F.col("term_occurrences")).otherwise(0.0))


def balanced_class_weights(train: DataFrame, label_col: str = "label") -> DataFrame:
    """``weight_c = N / (k * n_c)`` for the k classes present."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    # One row per label: the unpartitioned window sees at most two rows.
    whole = Window.partitionBy()
    return counts.select(label_col, "n", (F.sum("n").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n"))).alias("weight"))


def fit_tfidf_logistic_regression(train: DataFrame, C: float = 1.0, min_df: int = 5, max_df: float = 0.9,
                                  max_features: int = 20000, max_iter: int = 2000, tol: float = 1e-12,
                                  text_col: str = "text", label_col: str = "label") -> tuple[DataFrame, dict]:
    """Fit TF-IDF features and a class-weighted L2 logistic regression on ``train``.

    Minimises ``0.5 |b|^2 + C * sum_i w_i * log-loss_i`` with an unpenalised
    intercept. MLlib averages the weighted loss over ``sum w = N``, so the
    same minimiser comes from ``regParam = 1 / (C * N)`` without
    standardisation. Returns the model's term table (one run, ``run_id`` 0)
    with the intercept on every row, and fit information.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    spark = train.sparkSession
    classes = balanced_class_weights(train, label_col).collect()  # one row for each class
    n_docs = sum(c.n for c in classes)
    docs = document_terms(train.select("row_id", text_col, label_col), text_col)
    vocab = smooth_idf(fit_term_vocabulary(docs, n_docs, min_df, max_df, max_features), n_docs)
    # The vocabulary is capped at max_features, so it may come to the driver.
    v = vocab.orderBy("term_id").select("term", "idf", "df").collect()
    terms = [r.term for r in v]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense([r.idf for r in v]), inputCol="tf", outputCol="tfidf")
    norm = Normalizer(p=2.0, inputCol="tfidf", outputCol="features")
    weight = F.create_map(*[F.lit(v) for c in classes for v in (c[label_col], c.weight)])[F.col(label_col)]
    feats = norm.transform(scale.transform(cv.transform(docs)))
    # Every solver iteration is one job over the cached features. A term's df
    # is its number of non-zero entries, so their size is known beforehand.
    parts = fit_partitions(FEATURE_BYTES * sum(r.df for r in v), spark.sparkContext.defaultParallelism)
    feats = feats.select("features", F.col(label_col).cast("double").alias("label"), weight.alias("weight"))
    feats = feats.repartition(parts).persist()
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / (C * n_docs),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
                            family="binomial")
    started = time.perf_counter()
    model = lr.fit(feats)
    seconds = time.perf_counter() - started
    coef = model.coefficients.toArray().tolist()
    rows = [(0, i, t, float(r.idf), float(c), float(model.intercept)) for i, (t, r, c) in enumerate(zip(terms, v, coef))]
    table = spark.createDataFrame(rows, "run_id long, term_id int, term string, idf double, coef double, intercept double")
    info = {"n_docs": n_docs, "iterations": model.summary.totalIterations, "training_seconds": seconds,
            "intercept": float(model.intercept)}
    feats.unpersist()
    return table, info


def save_models(models: DataFrame, path: str) -> None:
    """Store term tables and intercepts together: one artefact, partitioned by run.

    Loading one model reads only its ``run_id=`` folder.
    """
    models.select(*TERM_COLUMNS, "intercept").write.mode("errorifexists").partitionBy("run_id").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(F.col("run_id").cast("bigint"), "term_id", "term", "idf", "coef", "intercept")
