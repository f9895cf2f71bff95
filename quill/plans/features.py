"""TF-IDF and linear-model jobs: terms, vocabulary, idf, vectors, scoring and explanation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.metrics import f1, ratio
from quill.functions.text import clean_text, unigram_bigram_terms
from quill.operators import evaluation as ev
from quill.operators import features as fx
from quill.operators import linear
from quill.plans.corpus import RAW_ANNOTATED_SQL, load_clean_corpus, load_clean_keys
from quill.plans.evaluation import write_run_tables
from quill.session import new_output_dir, stored
from quill.sources.corpus import load_ood_split
from quill.sources.tables import read_table, require_columns

MIN_DF, MAX_DF, MAX_FEATURES = 5, 0.9, 20000


def saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved linear model: its term table with the run's intercept."""
    return linear.model_tables(read_table(spark, tables_dir, "linear_terms"), read_table(spark, tables_dir, "model_runs"))


def default_run_models(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """The saved linear model of one dataset (the latest run if it was rerun)."""
    runs = ev.latest_runs(read_table(spark, tables_dir, "model_runs").where(
        (F.col("model_key") == "tfidf_logreg") & (F.col("dataset") == dataset)))
    return saved_models(spark, tables_dir).join(runs.select("run_id"), "run_id", "left_semi")


def word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = load_clean_corpus(spark, tables_dir)
    return clean.select("row_id", unigram_bigram_terms("text").alias("terms"))


def _training_terms(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int, int]:
    """Tokens and label of every clean document, the number of documents, and how many of them have label 1."""
    docs = fx.document_terms(load_clean_corpus(spark, tables_dir).select("row_id", "text", "label"))
    n = load_clean_keys(spark, tables_dir).agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    return docs.select("row_id", "label", "tokens"), *n


def fit_term_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, n, _ = _training_terms(spark, tables_dir)
    return fx.fit_term_vocabulary(docs, n, MIN_DF, MAX_DF, MAX_FEATURES)


def smooth_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, n, _ = _training_terms(spark, tables_dir)
    return fx.smooth_idf(fx.fit_term_vocabulary(docs, n, MIN_DF, MAX_DF, MAX_FEATURES), n).select("term", "df", "idf")


def class_distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each vocabulary term marks machine-written (positive) against human-written texts.

    The log-odds ratio of containing the term, with half a document added to
    each count, so terms that one class never uses stay finite.
    """
    docs, n, n_ai = _training_terms(spark, tables_dir)
    vocab = fx.fit_term_vocabulary(docs, n, MIN_DF, MAX_DF, MAX_FEATURES, label_col="label")
    human, ai = F.col("df") - F.col("df_1"), F.col("df_1")

    def log_odds(having, of):
        return F.log((having + 0.5) / (F.lit(of) - having + 0.5))

    return vocab.select("term", human.alias("docs_human"), ai.alias("docs_ai"),
                        (log_odds(ai, n_ai) - log_odds(human, n - n_ai)).alias("log_odds"))


def tfidf_vectors(spark: SparkSession, tables_dir: str, dataset: str = "20k") -> DataFrame:
    """L2-normalised TF-IDF weights of every clean document over one saved vocabulary."""
    models = default_run_models(spark, tables_dir, dataset)
    counts = linear.term_counts(load_clean_corpus(spark, tables_dir), models, every_model=False)
    return linear.tfidf_weights(counts).select("row_id", "term_id", "term", "weight")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear.balanced_class_weights(load_clean_keys(spark, tables_dir))


def fit_tfidf_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the class-weighted L2 logistic regression; term_id -1 holds the intercept."""
    train = stored(load_clean_corpus(spark, tables_dir), "training_texts")
    table, info = linear.fit_tfidf_logistic_regression(train)
    intercept = spark.createDataFrame([(-1, None, info["intercept"])], "term_id int, term string, coef double")
    return table.select("term_id", "term", "coef").unionByName(intercept)


def _raw_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "corpus_rows").where(F.col("text").isNotNull())
    return raw.select("row_id", "text", "written_at").dropDuplicates(["row_id"]).select(
        "row_id", clean_text("text").alias("text"), "written_at")


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every raw corpus text (cleaned) with every saved linear model."""
    scored = linear.score_texts(_raw_texts(spark, tables_dir).select("row_id", "text"), saved_models(spark, tables_dir))
    return scored.select("run_id", "row_id", "margin", "probability", "prediction")


def _ood_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    ood = read_table(spark, tables_dir, "ood_texts").where(F.col("text").isNotNull())
    return ood.select("row_id", clean_text("text").alias("text"))


def token_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear.token_attributions(_ood_clean(spark, tables_dir), saved_models(spark, tables_dir))


def top_attributed_tokens(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    return linear.top_attributed_terms(token_attributions(spark, tables_dir), k)


def run_attribution_report(spark: SparkSession, tables_dir: str, k: int = 12, out: str | None = None) -> DataFrame:
    """Explain each saved linear model's classes on its own test texts.

    Writes ``attributions`` (``row_id, token, attribution, abs_attribution``)
    to each run's report folder and returns one row per run and text with its
    true and predicted class and ``k`` strongest terms. Texts that are null or
    unknown are left out.
    """
    models = saved_models(spark, tables_dir)
    linear_runs = models.select("run_id").distinct()
    preds = read_table(spark, tables_dir, "run_predictions").where((F.col("split") == "test") & (F.col("step") == 1))
    tested = preds.join(linear_runs, "run_id", "left_semi").select("run_id", "row_id", "label").dropDuplicates(["run_id", "row_id"])
    of_row = tested.groupBy("row_id").agg(F.collect_set("run_id").alias("runs"))  # at most one entry for each run
    texts = [read_table(spark, tables_dir, t).select("row_id", "text") for t in ("corpus_rows", "ood_texts")]
    docs = texts[0].unionByName(texts[1]).where(F.col("text").isNotNull()).join(of_row, "row_id").dropDuplicates(["row_id"])
    docs = docs.select("row_id", clean_text("text").alias("text"), "runs")
    explained = stored(linear.explain_texts(docs, models, runs_col="runs"), "explained_texts")
    named = explained.where(F.col("term_id") >= 0)
    runs = read_table(spark, tables_dir, "model_runs").join(linear_runs, "run_id", "left_semi")
    write_run_tables({"attributions": named.select("run_id", "row_id", F.col("term").alias("token"), "attribution", "abs_attribution")},
                     runs, out or new_output_dir(spark, "run_attribution_report"))
    classes = explained.where(F.col("term_id") < 0).select("run_id", "row_id", "prediction").join(tested, ["run_id", "row_id"])
    top = linear.top_attributed_terms(named, k).select("run_id", "row_id", "top_terms")
    return ev.annotate_predictions(classes).join(top, ["run_id", "row_id"], "left").select(
        "run_id", "row_id", "true_label", "predicted_label", "is_correct", F.coalesce("top_terms", F.lit("")).alias("top_terms"))


def ood_vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the clean corpus and of the out-of-distribution texts each vocabulary covers."""
    models = saved_models(spark, tables_dir)
    corpus = load_clean_corpus(spark, tables_dir).select("row_id", "text")
    ood = read_table(spark, tables_dir, "ood_texts").where(F.col("text").isNotNull()).select("row_id", "text")
    parts = []
    for source, docs in (("corpus", corpus), ("ood", ood)):
        cov = linear.vocabulary_coverage(docs, models)
        parts.append(cov.select("run_id", F.lit(source).alias("source"), "docs", "term_occurrences",
                                "known_occurrences", "known_share", "docs_without_known"))
    return parts[0].unionByName(parts[1])


def _run_metrics(scored: DataFrame) -> DataFrame:
    y, p = F.col("label"), F.col("prediction")
    counts = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.avg("probability").alias("mean_probability"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select("run_id", "n", "tn", "fp", "fn", "tp", ratio(tp + tn, F.col("n")).alias("accuracy"),
                         ((f1(tn, fn, fp) + f1(tp, fp, fn)) / 2).alias("macro_f1"), "mean_probability")


def score_ood_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the out-of-distribution texts with every saved linear model.

    Writes annotated predictions and per-run metrics, and returns the metrics.
    """
    ood = load_ood_split(require_columns(read_table(spark, tables_dir, "ood_texts"), ["text", "generated"]))
    scored = linear.score_texts(ood, saved_models(spark, tables_dir), keep=("label", "domain", "origin")).persist()
    out = new_output_dir(spark, "score_ood_with_saved_model")
    annotated = ev.annotate_predictions(scored).join(ood.select("row_id", "text"), "row_id")
    annotated.write.mode("errorifexists").partitionBy("run_id").parquet(f"{out}/predictions")
    metrics = _run_metrics(scored)
    metrics.write.mode("errorifexists").parquet(f"{out}/metrics")
    scored.unpersist()
    return spark.read.parquet(f"{out}/metrics")


def reload_and_score_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every saved model as one artefact, load it back, and score the clean corpus."""
    out = new_output_dir(spark, "reload_and_score_saved_model")
    linear.save_models(saved_models(spark, tables_dir), f"{out}/models")
    reloaded = linear.load_models(spark, f"{out}/models")
    scored = linear.score_texts(load_clean_corpus(spark, tables_dir).select("row_id", "text"), reloaded)
    return scored.select("run_id", "row_id", "probability", "prediction")


def fit_word_index(spark: SparkSession, tables_dir: str, max_vocab: int = 50000) -> DataFrame:
    return fx.fit_word_index(load_clean_corpus(spark, tables_dir), max_vocab)


def encode_sequences(spark: SparkSession, tables_dir: str, max_vocab: int = 50000, max_len: int = 256) -> DataFrame:
    clean = stored(load_clean_corpus(spark, tables_dir).select("row_id", "text", "label"), "clean_texts")  # read twice
    index = fx.fit_word_index(clean, max_vocab)
    return fx.encode_sequences(clean, index, max_len).select("row_id", "ids", "label")


def sequence_truncation_stats(spark: SparkSession, tables_dir: str, max_len: int = 256) -> DataFrame:
    """Per class: documents, mean word count, and how many exceed ``max_len`` words."""
    clean = load_clean_corpus(spark, tables_dir)
    n_words = F.size(fx.whitespace_words("text"))
    per = clean.select("label", n_words.alias("w"))
    agg = per.groupBy("label").agg(F.count(F.lit(1)).alias("docs"), F.avg("w").alias("mean_words"),
                                   F.count_if(F.col("w") > max_len).alias("truncated"))
    return agg.withColumn("share_truncated", F.col("truncated") / F.col("docs"))


# Reference SQL (DuckDB dialect). Terms: lower-cased runs of two or more
# letters, numbers or underscores, then space-joined consecutive pairs.

_TOKENS_OF = r"regexp_extract_all(lower({t}), '[\p{{L}}\p{{N}}_]{{2,}}')"
_CLEAN_OF = r"replace(trim(regexp_replace({t}, '[\t-\r\x1c-\x1f\x{{85}}\p{{Z}}]+', ' ', 'g'), ' '), chr(0), '')"


def terms_cte(name: str, source: str, columns: str = "row_id, text") -> str:
    """CTEs ``<name>_tok`` and ``<name>`` adding ``terms`` to ``columns`` of ``source``."""
    return f"""{name}_tok AS (SELECT {columns}, {_TOKENS_OF.format(t='text')} AS tok FROM {source}),
{name} AS (SELECT *, list_concat(tok, list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) AS terms
           FROM {name}_tok)"""


def clean_sql(text_expr: str) -> str:
    return _CLEAN_OF.format(t=text_expr)


TRAINING_TERMS_SQL = RAW_ANNOTATED_SQL + f"""
, {terms_cte("docs", "clean_corpus", "row_id, text, label")},
occ AS (SELECT row_id, unnest(terms) AS term FROM docs),
stats AS (SELECT term, count(*) AS cf, count(DISTINCT row_id) AS df FROM occ GROUP BY term),
ndocs AS (SELECT count(*) AS n FROM docs),
top AS (SELECT stats.* FROM stats, ndocs WHERE df >= 5 AND df <= 0.9 * ndocs.n ORDER BY cf DESC, term LIMIT 20000),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, cf, df FROM top)
"""

WORD_NGRAMS_SQL = TRAINING_TERMS_SQL + "SELECT row_id, terms FROM docs"

FIT_TERM_VOCABULARY_SQL = TRAINING_TERMS_SQL + "SELECT term, term_id, cf, df FROM vocab"

SMOOTH_IDF_SQL = TRAINING_TERMS_SQL + "SELECT term, df, ln((1 + ndocs.n) / (1 + df)) + 1 AS idf FROM vocab, ndocs"

CLASS_DISTINCTIVE_TERMS_SQL = TRAINING_TERMS_SQL + """
, n AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM docs),
d AS (
  SELECT term, count(DISTINCT row_id) FILTER (WHERE label = 0) AS docs_human,
         count(DISTINCT row_id) FILTER (WHERE label = 1) AS docs_ai
  FROM (SELECT row_id, label, unnest(terms) AS term FROM docs) JOIN vocab USING (term) GROUP BY term
)
SELECT term, docs_human, docs_ai,
       ln((docs_ai + 0.5) / (n1 - docs_ai + 0.5)) - ln((docs_human + 0.5) / (n0 - docs_human + 0.5)) AS log_odds
FROM d, n
"""

BALANCED_CLASS_WEIGHTS_SQL = RAW_ANNOTATED_SQL + """
, c AS (SELECT label, count(*) AS n FROM clean_corpus GROUP BY label)
SELECT label, n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c
"""

_MODELS_SQL = """
, models AS (
  SELECT DISTINCT t.run_id, t.term_id, t.term, t.idf, t.coef FROM linear_terms t
), intercepts AS (
  SELECT DISTINCT m.run_id, coalesce(r.intercept, 0) AS intercept
  FROM (SELECT DISTINCT run_id FROM linear_terms) m LEFT JOIN model_runs r ON m.run_id = r.run_id
)
"""


def _scoring_sql(texts_cte: str, extra_cols: str = "") -> str:
    """Scores of every text by every model; ``texts_cte`` defines ``texts(row_id, text{extra})``."""
    return RAW_ANNOTATED_SQL + _MODELS_SQL + texts_cte + f"""
, {terms_cte("tt", "texts")},
occ AS (SELECT row_id, unnest(terms) AS term, unnest(range(len(terms))) AS pos FROM tt),
cnt AS (
  SELECT o.row_id, m.run_id, m.term_id, any_value(m.term) AS term, count(*) AS count, min(o.pos) AS pos,
         any_value(m.idf) AS idf, any_value(m.coef) AS coef
  FROM occ o JOIN models m ON o.term = m.term GROUP BY o.row_id, m.run_id, m.term_id
), doc AS (
  SELECT row_id, run_id, sum(count * idf * coef) AS dot, sum(count * idf * count * idf) AS sumsq FROM cnt GROUP BY row_id, run_id
), scored AS (
  SELECT i.run_id, t.row_id{extra_cols},
         i.intercept + CASE WHEN d.sumsq > 0 THEN d.dot / sqrt(d.sumsq) ELSE 0 END AS margin
  FROM texts t CROSS JOIN intercepts i LEFT JOIN doc d ON d.row_id = t.row_id AND d.run_id = i.run_id
), scores AS (
  SELECT *, 1 / (1 + exp(-margin)) AS probability, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS prediction FROM scored
)
"""


SCORE_TEXTS_SQL = _scoring_sql(f"""
, texts AS (SELECT DISTINCT row_id, {clean_sql('text')} AS text FROM corpus_rows WHERE text IS NOT NULL)
""") + "SELECT run_id, row_id, margin, probability, prediction FROM scores"

RELOAD_AND_SCORE_SAVED_MODEL_SQL = _scoring_sql("""
, texts AS (SELECT row_id, text FROM clean_corpus)
""") + "SELECT run_id, row_id, probability, prediction FROM scores"

SCORE_OOD_WITH_SAVED_MODEL_SQL = _scoring_sql("""
, texts AS (SELECT row_id, text, generated AS label FROM ood_texts WHERE text IS NOT NULL AND generated IS NOT NULL)
""", ", t.label") + """
, c AS (
  SELECT run_id, count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         avg(probability) AS mean_probability
  FROM scores GROUP BY run_id
)
SELECT run_id, n, tn, fp, fn, tp, (tp + tn) / n AS accuracy,
       ((CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END)
        + (CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END)) / 2 AS macro_f1,
       mean_probability
FROM c
"""

TOKEN_ATTRIBUTIONS_SQL = _scoring_sql(f"""
, texts AS (SELECT row_id, {clean_sql('text')} AS text FROM ood_texts WHERE text IS NOT NULL)
""") + """
, attr AS (
  SELECT c.run_id, c.row_id, CAST(c.pos AS INTEGER) AS pos, c.term,
         CASE WHEN s.prediction = 1 THEN 1 ELSE -1 END * c.coef * c.count * c.idf / sqrt(d.sumsq) AS attribution
  FROM cnt c JOIN doc d ON c.row_id = d.row_id AND c.run_id = d.run_id
  JOIN scores s ON s.row_id = c.row_id AND s.run_id = c.run_id
)
"""

TOP_ATTRIBUTED_TOKENS_SQL = TOKEN_ATTRIBUTIONS_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY abs(attribution) DESC, pos) AS r FROM attr
)
SELECT run_id, row_id, string_agg(term, ', ' ORDER BY r DESC) AS top_terms, CAST(count(*) AS INTEGER) AS n_terms
FROM ranked WHERE r <= 12 GROUP BY run_id, row_id
"""

TOKEN_ATTRIBUTIONS_SQL = TOKEN_ATTRIBUTIONS_SQL + """
SELECT run_id, row_id, pos, term, attribution, abs(attribution) AS abs_attribution FROM attr
"""

RUN_ATTRIBUTION_REPORT_SQL = _scoring_sql(f"""
, tested AS (
  SELECT DISTINCT run_id, row_id, label FROM run_predictions
  WHERE split = 'test' AND step = 1 AND run_id IN (SELECT run_id FROM linear_terms)
), texts AS (
  SELECT DISTINCT row_id, {clean_sql('text')} AS text
  FROM (SELECT row_id, text FROM corpus_rows UNION ALL SELECT row_id, text FROM ood_texts)
  WHERE text IS NOT NULL AND row_id IN (SELECT row_id FROM tested)
)
""") + """
, ranked AS (
  SELECT c.run_id, c.row_id, c.term,
         row_number() OVER (PARTITION BY c.run_id, c.row_id
                            ORDER BY abs(c.coef * (c.count * c.idf / sqrt(d.sumsq))) DESC, c.pos) AS r
  FROM cnt c JOIN doc d ON c.row_id = d.row_id AND c.run_id = d.run_id
), top AS (
  SELECT run_id, row_id, string_agg(term, ', ' ORDER BY r DESC) AS top_terms FROM ranked WHERE r <= 12 GROUP BY run_id, row_id
)
SELECT t.run_id, t.row_id, CASE t.label WHEN 1 THEN 'AI' ELSE 'Human' END AS true_label,
       CASE s.prediction WHEN 1 THEN 'AI' ELSE 'Human' END AS predicted_label, t.label = s.prediction AS is_correct,
       coalesce(top_terms, '') AS top_terms
FROM tested t JOIN scores s ON t.run_id = s.run_id AND t.row_id = s.row_id
LEFT JOIN top ON top.run_id = t.run_id AND top.row_id = t.row_id
"""

TFIDF_VECTORS_SQL = RAW_ANNOTATED_SQL + f"""
, run AS (
  SELECT run_id FROM model_runs WHERE model_key = 'tfidf_logreg' AND dataset = '20k'
  ORDER BY started_at DESC, run_id DESC LIMIT 1
), vocab AS (SELECT DISTINCT term_id, term, idf FROM linear_terms WHERE run_id IN (SELECT run_id FROM run)),
{terms_cte("tt", "clean_corpus")},
occ AS (SELECT row_id, unnest(terms) AS term FROM tt),
cnt AS (SELECT o.row_id, v.term_id, v.term, count(*) * any_value(v.idf) AS x FROM occ o JOIN vocab v ON o.term = v.term
        GROUP BY o.row_id, v.term_id, v.term)
SELECT row_id, term_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY row_id)) AS weight FROM cnt
"""

_COVERAGE_PART = """
, {tt},
{name}_occ AS (SELECT row_id, unnest(terms) AS term FROM {name}_tt),
{name}_known AS (
  SELECT m.run_id, o.row_id, count(*) AS known FROM {name}_occ o JOIN models m ON o.term = m.term GROUP BY m.run_id, o.row_id
), {name}_cov AS (
  SELECT i.run_id, '{name}' AS source, count(*) AS docs, sum(len(t.terms)) AS term_occurrences,
         coalesce(sum(k.known), 0) AS known_occurrences, count(*) FILTER (WHERE k.known IS NULL) AS docs_without_known
  FROM {name}_tt t CROSS JOIN intercepts i LEFT JOIN {name}_known k ON k.row_id = t.row_id AND k.run_id = i.run_id
  GROUP BY i.run_id
)
"""

OOD_VOCABULARY_COVERAGE_SQL = RAW_ANNOTATED_SQL + _MODELS_SQL + """
, ood_src AS (SELECT row_id, text FROM ood_texts WHERE text IS NOT NULL)
""" + _COVERAGE_PART.format(name="corpus", tt=terms_cte("corpus_tt", "clean_corpus")) + _COVERAGE_PART.format(
    name="ood", tt=terms_cte("ood_tt", "ood_src")) + """
SELECT run_id, source, docs, CAST(term_occurrences AS BIGINT) AS term_occurrences,
       CAST(known_occurrences AS BIGINT) AS known_occurrences,
       CASE WHEN term_occurrences > 0 THEN known_occurrences / term_occurrences ELSE 0 END AS known_share,
       docs_without_known
FROM (SELECT * FROM corpus_cov UNION ALL SELECT * FROM ood_cov)
"""

WORD_INDEX_SQL = RAW_ANNOTATED_SQL + r"""
, w AS (SELECT row_id, regexp_extract_all(lower(text), '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+') AS words, text, label FROM clean_corpus),
wo AS (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS pos FROM w),
ws AS (SELECT word, count(*) AS freq, min(row_id * 1000000000 + pos) AS first FROM wo GROUP BY word),
top AS (SELECT * FROM ws ORDER BY freq DESC, first LIMIT 49998),
idx AS (
  SELECT '<PAD>' AS word, 0 AS word_id, CAST(0 AS BIGINT) AS freq
  UNION ALL SELECT '<UNK>', 1, 0
  UNION ALL SELECT word, CAST(row_number() OVER (ORDER BY freq DESC, first) + 1 AS INTEGER), freq FROM top
)
"""

FIT_WORD_INDEX_SQL = WORD_INDEX_SQL + "SELECT word, word_id, freq FROM idx"

ENCODE_SEQUENCES_SQL = WORD_INDEX_SQL + """
, firsts AS (SELECT row_id, unnest(words[1:256]) AS word, unnest(range(len(words[1:256]))) AS pos FROM w),
ids AS (
  SELECT f.row_id, list(CAST(coalesce(i.word_id, 1) AS BIGINT) ORDER BY f.pos) AS ids
  FROM firsts f LEFT JOIN idx i ON f.word = i.word GROUP BY f.row_id
)
SELECT w.row_id, list_resize(coalesce(ids.ids, []::BIGINT[]), 256, 0) AS ids, w.label
FROM w LEFT JOIN ids ON w.row_id = ids.row_id
"""

SEQUENCE_TRUNCATION_STATS_SQL = WORD_INDEX_SQL + """
SELECT label, count(*) AS docs, avg(len(words)) AS mean_words, count(*) FILTER (WHERE len(words) > 256) AS truncated,
       count(*) FILTER (WHERE len(words) > 256) / count(*) AS share_truncated
FROM w GROUP BY label
"""
