"""Text normalisation expressions (JVM-side, no Python UDFs)."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column | str) -> Column:
    """Remove white space of any kind, tabs and line ends included, from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\x0b\f\r\u00a0"))


def norm_label(col: Column | str) -> Column:
    """Strip and lower-case a categorical label."""
    return F.lower(strip(col))


def norm_code(col: Column | str) -> Column:
    """Strip and upper-case a code."""
    return F.upper(strip(col))


def clean_text(col: Column | str) -> Column:
    """Lower case, fold ё to е, turn every run of non-letters into one space, trim.

    Letters are Unicode letters (``\\p{L}``), so Cyrillic and accented Latin survive
    while digits, punctuation, emoji and link punctuation become separators.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.translate(F.lower(col), "ё", "е"), r"[^\p{L}]+", " "))


def word_count(clean: Column | str) -> Column:
    """Number of space-separated words of a cleaned text (0 when empty)."""
    clean = F.col(clean) if isinstance(clean, str) else clean
    return F.when(clean == "", F.lit(0)).otherwise(F.size(F.split(clean, " ")))


def collapse_spaces(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def decode_entities(col: Column | str) -> Column:
    """Decode the HTML character references that appear in stored pages."""
    col = F.col(col) if isinstance(col, str) else col
    out = col
    for pattern, repl in ((r"(?i)&lt;", "<"), (r"(?i)&gt;", ">"), (r"(?i)&quot;", '"'),
                          (r"&#39;|&apos;", "'"), (r"&nbsp;", " "), (r"(?i)&amp;", "&")):
        out = F.regexp_replace(out, pattern, repl)
    return out
