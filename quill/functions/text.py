"""Column expressions for text cleaning, label parsing and tokenisation.

All of them are built-in Spark SQL expressions, so they stay inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the corpus defines it: the Unicode White_Space property plus
# the four information separators U+001C to U+001F (Java regex syntax).
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_WHITE_SPACE_RUN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"

# A plain decimal number: optional sign, digits, optional fraction and exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# TF-IDF tokens: maximal runs of two or more Unicode letters, numbers or underscores.
TERM_TOKEN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Collapse white-space runs to one space, trim, then delete NUL.

    NUL goes last, so ``'a \\x00 b'`` keeps two spaces and ``'\\x00 \\x00'``
    becomes one space. A null text stays null.
    """
    collapsed = F.regexp_replace(_col(c), WHITE_SPACE_CLASS + "+", " ")
    return F.replace(F.trim(collapsed), F.lit("\0"), F.lit(""))


def is_empty_when_cleaned(c) -> Column:
    """Whether ``clean_text`` leaves nothing, told from the start of the text without cleaning it."""
    return _col(c).rlike(rf"\A{WHITE_SPACE_CLASS}*+\x00*+{WHITE_SPACE_CLASS}*+\z")


def fold_text(c) -> Column:
    """Lower-case and delete all white space and zero-width spaces: what is left when spelling alone counts."""
    return F.regexp_replace(F.lower(_col(c)), r"[\p{IsWhite_Space}\x1c-\x1f\u200b]+", "")


def text_digest(c) -> Column:
    """SHA-256 of a text: 32 bytes that stand for it where only equality counts."""
    return F.unhex(F.sha2(_col(c), 256))


def parse_label(c) -> Column:
    """Read a raw label: a plain decimal number truncated toward zero, if 0 or 1.

    Anything else (NaN, infinities, '1d', 'true', '', '0,5', out of range) is null.
    """
    raw = _col(c)
    number = F.when(raw.rlike(PLAIN_DECIMAL), raw.try_cast("double"))
    in_range = (number > -1.0) & (number < 2.0)
    return F.when(in_range, number.cast("int"))


def term_tokens(c) -> Column:
    """Lower-cased TF-IDF unigram tokens in text order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_TOKEN), 0)


def adjacent_pairs(tokens: Column) -> Column:
    """Consecutive token pairs joined by one space."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def unigram_bigram_terms(c) -> Column:
    """All unigrams in text order followed by all bigrams in text order."""
    tokens = term_tokens(c)
    return F.concat(tokens, adjacent_pairs(tokens))


def whitespace_words(c) -> Column:
    """Lower-cased words split on white space, punctuation attached."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(NON_WHITE_SPACE_RUN), 0)


def path_slug(c) -> Column:
    """Path-safe run key: every '/' and '-' becomes '_'."""
    return F.translate(_col(c), "/-", "__")
