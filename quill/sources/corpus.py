"""Raw corpus and out-of-distribution text sources, and delimited-text round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.sources.tables import read_table, require_columns

RAW_TEXT_COLUMNS = ("text", "generated")

# Marker the reader substitutes for an unquoted empty field, which is how the
# writer stores null; the empty string is written as a quoted "" and stays
# empty. Only a text equal to this marker would not survive a round trip.
NULL_MARKER = "\u0000\u0001quill:null\u0001\u0000"

# CSV options that keep every string exactly: quotes escaped by doubling, no
# trimming, multi-line fields, and the empty string distinct from null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    # The parser's default here is NUL, which silently drops NUL characters
    # inside quoted fields; U+FFFF is a noncharacter that text does not hold.
    "charToEscapeQuoteEscaping": "\uffff",
    "mode": "FAILFAST",
}


def select_raw_corpus(df: DataFrame, text_col: str = "text", label_col: str = "generated",
                      keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Pick the text and label columns by name as strings; fail naming any missing."""
    require_columns(df, [text_col, label_col], "raw corpus")
    return df.select(
        *keep,
        F.col(text_col).cast("string").alias("text"),
        F.col(label_col).cast("string").alias("generated"),
    )


def read_raw_corpus(spark: SparkSession, tables_dir: str, name: str = "corpus_rows") -> DataFrame:
    """The raw corpus table with its required columns checked."""
    df = read_table(spark, tables_dir, name)
    require_columns(df, ["row_id", *RAW_TEXT_COLUMNS], name)
    return df


def write_delimited(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as CSV files with a header, one folder per ``partition_by`` value."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in CSV_WRITE_OPTIONS.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """Read CSV files with a header, select ``schema``'s columns by name and cast them.

    Every field is read as a string first, so nothing is inferred; a required
    column missing from the header is an error naming it. Multi-line files are
    not splittable, so one file is one task: write many files to read in parallel.
    """
    reader = spark.read
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    require_columns(df, list(schema), path)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in schema.items()])


def load_ood_split(df: DataFrame, keep_extra: tuple[str, ...] = ("domain", "origin")) -> DataFrame:
    """Out-of-distribution texts: required columns checked, incomplete rows dropped.

    No cleaning and no label-range check; extra columns are kept as they are.
    """
    require_columns(df, list(RAW_TEXT_COLUMNS), "out-of-distribution texts")
    extra = [c for c in keep_extra if c in df.columns]
    return df.where(F.col("text").isNotNull() & F.col("generated").isNotNull()).select(
        "row_id", "text", F.col("generated").cast("int").alias("label"), *extra
    )


def read_labeled_csv(spark: SparkSession, path: str, text_col: str = "text", label_col: str = "generated") -> DataFrame:
    """Read a raw labelled CSV (header, multi-line fields) and pick text and label by name.

    Row ids follow the order of the files' paths, then the order of the records:
    a multi-line file is read by one task, whose record numbers take the lower 33 bits.
    """
    reader = spark.read
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    require_columns(df, [text_col, label_col], path)
    path_of = df.select("*", F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("_record"))
    paths = sorted(r[0] for r in df.select("_metadata.file_path").distinct().collect())
    files = spark.createDataFrame([(p, n << 33) for n, p in enumerate(paths)], "_path string, _first long")
    with_id = path_of.join(F.broadcast(files), "_path").withColumn("row_id", F.col("_first") + F.col("_record")).drop("_path", "_first", "_record")
    return select_raw_corpus(with_id, text_col, label_col)


SPLIT_NAMES = ("train", "validation", "test")


def load_splits(spark: SparkSession, paths: dict[str, str], text_col: str = "text", label_col: str = "generated",
                keep_extra: bool = False) -> DataFrame:
    """Load one CSV per split, check the required columns, drop incomplete rows, cast the label.

    No cleaning and no label-range check; adds ``split``. Extra columns are
    dropped unless ``keep_extra``.
    """
    parts = []
    for split, path in paths.items():
        reader = spark.read
        for k, v in CSV_READ_OPTIONS.items():
            reader = reader.option(k, v)
        df = require_columns(reader.csv(path), [text_col, label_col], f"{split} split")
        extra = [c for c in df.columns if c not in (text_col, label_col)] if keep_extra else []
        df = df.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
        parts.append(df.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), *extra,
                               F.lit(split).alias("split")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def handle_missing(df: DataFrame, policy: str = "drop", text_col: str = "text", label_col: str = "generated") -> DataFrame:
    """Drop rows with a null text or label, or (``fill``) turn a null text into ''."""
    if policy == "drop":
        return df.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    if policy == "fill":
        return df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    raise ValueError(f"unknown missing-value policy: {policy}")
