"""Corpus validation, cleaning and first-row deduplication.

The raw corpus carries ``row_id, text, generated, prompt_name, written_at``.
A row id delivered twice carries identical values, so operators either count
distinct row ids or use aggregates for which a copy changes nothing (``min``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quill.functions.text import clean_text, fold_text, is_empty_when_cleaned, parse_label, text_digest

# Rejection reasons, in the order they are tested.
REASONS = ("null_text", "null_label", "bad_label", "empty_text")


def annotate_validity(raw: DataFrame) -> DataFrame:
    """Add ``clean``, ``label`` and ``reason`` (null for valid rows) to raw rows."""
    label = parse_label("generated")
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("generated").isNull(), F.lit("null_label"))
        .when(label.isNull(), F.lit("bad_label"))
        .when(is_empty_when_cleaned("text"), F.lit("empty_text"))
    )
    return raw.withColumn("clean", clean_text("text")).withColumn("label", label).withColumn("reason", reason)


def valid_rows(raw: DataFrame, keep: tuple[str, ...] = ("prompt_name",)) -> DataFrame:
    """Valid rows as ``row_id, text (cleaned), label`` plus ``keep`` columns; copies kept."""
    v = annotate_validity(raw).where(F.col("reason").isNull())
    return v.select("row_id", F.col("clean").alias("text"), "label", *keep)


def first_row_per_text(valid: DataFrame, carry: tuple[str, ...] = ("label", "prompt_name")) -> DataFrame:
    """One row per distinct cleaned text: the one with the smallest row id.

    An aggregation with a map-side partial phase, so a text repeated many
    times costs one partial row per task, not one shuffle row per copy. Each
    carried column is its own ``min_by``: with only fixed-width columns (the
    label) every buffer is fixed-width and Spark hash-aggregates; a string
    column (the prompt) makes it sort-based.
    """
    aggs = [F.min("row_id").alias("row_id")] + [F.min_by(c, "row_id").alias(c) for c in carry]
    return valid.groupBy("text").agg(*aggs).select("row_id", "text", *carry)


def clean_corpus(raw: DataFrame, with_prompt: bool = True) -> DataFrame:
    """The clean corpus: ``row_id, text, label`` (and ``prompt_name``), one row per distinct text."""
    carry = ("label", "prompt_name") if with_prompt else ("label",)
    keep = ("prompt_name",) if with_prompt else ()
    return first_row_per_text(valid_rows(raw, keep=keep), carry).select("row_id", "text", *carry)


def clean_keys(raw: DataFrame) -> DataFrame:
    """``row_id, label`` of the clean corpus, for work that needs no text.

    Texts are compared by digest, so 32 bytes a row are shuffled, not the text.
    """
    keyed = valid_rows(raw, keep=()).select(text_digest("text").alias("digest"), "row_id", "label")
    firsts = keyed.groupBy("digest").agg(F.min("row_id").alias("row_id"), F.min_by("label", "row_id").alias("label"))
    return firsts.select("row_id", "label")


def with_clean_text(keys: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the cleaned text to distinct rows of valid ``row_id``s, such as a drawn sample."""
    rows = raw.select("row_id", "text").join(keys, "row_id").dropDuplicates(keys.columns)
    return rows.select(*keys.columns, clean_text("text").alias("text"))


def near_duplicate_pairs(clean: DataFrame) -> DataFrame:
    """Pairs of clean texts that differ only in case or white space, by the labels of the two.

    Always three rows, for the label pairs (0, 0), (0, 1) and (1, 1): ``pairs``
    and ``texts``, the texts in at least one of them. Pairs are counted from
    the size of each group of like texts, never listed.
    """
    groups = clean.groupBy(text_digest(fold_text("text")).alias("fold")).agg(
        F.count_if(F.col("label") == 0).alias("a"), F.count_if(F.col("label") == 1).alias("b"))
    a, b = F.col("a"), F.col("b")

    def within(n):
        return F.shiftright(n * (n - 1), 1), F.when(n > 1, n).otherwise(0)

    kinds = {(0, 0): within(a), (0, 1): (a * b, F.when((a > 0) & (b > 0), a + b).otherwise(0)), (1, 1): within(b)}
    totals = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{name}_{x}{y}")
                          for (x, y), kind in kinds.items() for name, c in zip(("pairs", "texts"), kind)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("label_a"), F.lit(y).alias("label_b"),
                 F.col(f"pairs_{x}{y}").alias("pairs"), F.col(f"texts_{x}{y}").alias("texts"))
        for x, y in kinds])))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Every valid row id once, cleaned, without text dedup."""
    return valid_rows(raw, keep=()).dropDuplicates(["row_id"])


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected row ids with the first reason that applies; raw values kept."""
    rejected = annotate_validity(raw).where(F.col("reason").isNotNull())
    return rejected.select("row_id", "reason", "generated", "text").dropDuplicates(["row_id"])


def dedup_with_copies(raw: DataFrame) -> DataFrame:
    """Per distinct cleaned text: first row id, its label and the count of valid row ids."""
    v = valid_rows(raw, keep=())
    return v.groupBy("text").agg(
        F.min("row_id").alias("row_id"),
        F.min_by("label", "row_id").alias("label"),
        F.count_distinct("row_id").alias("copies"),
    ).select("text", "row_id", "label", "copies")


def label_conflicts(raw: DataFrame) -> DataFrame:
    """Texts that occur with both labels, with per-label row counts and the kept label."""
    v = valid_rows(raw, keep=())
    per_text = v.groupBy("text").agg(
        F.count_distinct(F.when(F.col("label") == 0, F.col("row_id"))).alias("rows_label_0"),
        F.count_distinct(F.when(F.col("label") == 1, F.col("row_id"))).alias("rows_label_1"),
        F.min("row_id").alias("first_row_id"),
        F.min_by("label", "row_id").alias("kept_label"),
    )
    return per_text.where((F.col("rows_label_0") > 0) & (F.col("rows_label_1") > 0))


def cleaning_funnel(raw: DataFrame, by: str = "prompt_name") -> DataFrame:
    """Raw, valid and distinct-text row counts per group (null group kept)."""
    a = annotate_validity(raw)
    valid = F.col("reason").isNull()
    return a.groupBy(by).agg(
        F.count_distinct("row_id").alias("rows_in"),
        F.count_distinct(F.when(valid, F.col("row_id"))).alias("rows_clean"),
        F.count_distinct(F.when(valid, F.col("clean"))).alias("rows_unique"),
    )


def class_distribution(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per label and their share of all rows, or of each group of ``by`` (such as the split)."""
    counts = clean.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))
    # One row per group and label: without groups the window sees at most two rows.
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.select(*by, "label", "n", (F.col("n") / total).alias("share"))


def label_spellings(raw: DataFrame) -> DataFrame:
    """How each distinct raw label spelling is read (null label = rejected)."""
    per_value = raw.groupBy("generated").agg(F.count_distinct("row_id").alias("rows"))
    return per_value.select("generated", parse_label("generated").alias("label"), "rows")


def cleaned_texts(raw: DataFrame) -> DataFrame:
    """Every row id with a non-null text: cleaned text, whether it changed, its length."""
    rows = raw.where(F.col("text").isNotNull()).select("row_id", "text").dropDuplicates(["row_id"])
    c = clean_text("text")
    return rows.select(
        "row_id",
        c.alias("text"),
        (c != F.col("text")).alias("changed"),
        F.length(c).cast("int").alias("n_chars"),
    )


def new_clean_rows(existing: DataFrame, increment_raw: DataFrame) -> DataFrame:
    """Rows of a raw increment that a clean table lacks: first row per new text.

    An increment row never displaces an existing row with the same text, so
    merging the same increment twice adds nothing the second time. Of the
    existing table only ``text_digest`` is read.
    """
    firsts = with_digest(first_row_per_text(valid_rows(increment_raw)))
    return firsts.join(existing.select("text_digest"), "text_digest", "left_anti").select(firsts.columns)


def with_digest(clean: DataFrame) -> DataFrame:
    """Add ``text_digest``, by which later increments are compared with the table."""
    return clean.withColumn("text_digest", text_digest("text"))
