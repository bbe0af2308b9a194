"""Text column expressions: tokens, sentences and clean-up, all evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of non-white-space characters.
WHITESPACE_TOKEN = r"\S+"
# Maximal runs of two or more Unicode letters or decimal digits.
WORD_TOKEN = r"[\p{L}\p{Nd}]{2,}"
# A sentence ends after a run of '.', '!' or '?' followed by white space or the
# end of the text; text after the last such run is a final sentence.
SENTENCE = r"(?s)(.*?[.!?]+(?=\s|$)|.+$)"
_EDGE_SPACE = r"^\s+|\s+$"
_EDGE_NON_ALNUM = r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$"


def whitespace_tokens(col: Column | str) -> Column:
    """Lower-cased text cut at white space; punctuation stays attached."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(WHITESPACE_TOKEN), 0)


def word_tokens(col: Column | str) -> Column:
    """Word tokens of two or more letters or digits, case kept.

    Every other non-space character would be a one-character token of its own,
    so keeping only runs of two or more letters or digits is the same as
    splitting into words and punctuation and filtering.
    """
    return F.regexp_extract_all(_c(col), F.lit(WORD_TOKEN), 0)


def sentences(col: Column | str) -> Column:
    """Sentences split after sentence-ending punctuation, trimmed, empty ones dropped."""
    raw = F.regexp_extract_all(_c(col), F.lit(SENTENCE), 1)
    trimmed = F.transform(raw, lambda s: F.regexp_replace(s, _EDGE_SPACE, ""))
    return F.filter(trimmed, lambda s: s != "")


def strip_non_alnum(col: Column) -> Column:
    """Remove leading and trailing characters that are not letters or digits."""
    return F.regexp_replace(col, _EDGE_NON_ALNUM, "")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
