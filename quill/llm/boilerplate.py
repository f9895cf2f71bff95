"""Removal of lines that a site repeats on many of its pages.

For every host, the share of its pages that hold a line says whether the line
belongs to the page or to the site's frame. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markup whose content is no text, and tags that end a line of text.
HIDDEN = r"(?is)<(script|style|template|noscript)\b.*?</\1\s*>|<!--.*?-->"
LINE_TAGS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form"
             r"|h[1-6]|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
OTHER_TAGS = r"<[a-zA-Z/!?][^>]*>"
# Tasks over which the pages of one host are spread.
SALTS = 32


def visible_lines(html: Column) -> Column:
    """The text of a page as lines that end with its block tags; white space is one space, empty lines are left out."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, HIDDEN, "\n"), LINE_TAGS, "\n"), OTHER_TAGS, "")
    return text_lines(text)


def text_lines(text: Column) -> Column:
    """The lines of a text, trimmed and without empty ones; a null text has none."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "[\\n\\r]+"), lambda x: F.trim(F.regexp_replace(x, r"[\s ]+", " ")))
    return F.filter(lines, lambda x: x != "")


def drop_site_lines(pages: DataFrame, key: str, host: Column, lines: Column, most: float = 0.3, least_pages: int = 3) -> DataFrame:
    """``page_key, host, n_lines, n_dropped, text``: every page without the lines its site repeats.

    A line goes if it stands on more than ``most`` of the host's pages and on
    at least ``least_pages`` of them. A page counts once for a line, however
    often it repeats it. Pages without a host form one group of their own
    (host null) and keep all lines. Rows that repeat a key count as pages.

    A host has at most (mean distinct lines of a page) / ``most`` such lines,
    so its list is small. It is copied ``SALTS`` times, so that the pages of one
    host meet it in as many tasks.
    """
    rows = pages.select(F.col(key).alias("page_key"), host.alias("host"), lines.alias("lines"))
    totals = rows.where(F.col("host").isNotNull()).groupBy("host").agg(F.count("*").alias("pages"))
    found = (rows.where(F.col("host").isNotNull()).select("host", F.explode_outer(F.array_distinct("lines")).alias("line"))
             .where(F.col("line").isNotNull()).groupBy("host", "line").agg(F.count("*").alias("with_line"))
             .where(F.col("with_line") >= least_pages))
    repeated = (found.join(totals, "host").where(F.col("with_line") > most * F.col("pages"))
                .groupBy("host").agg(F.collect_list("line").alias("site_lines")))
    kept = F.when(F.col("site_lines").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("site_lines", x)))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_key"), F.lit(SALTS)))
    copies = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return (salted.join(copies, ["host", "salt"], "left").withColumn("kept", kept)
            .select("page_key", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))
