"""Column expressions for cleaning and concatenating text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including non-breaking spaces. Null becomes ''."""
    return or_empty(F.btrim(text, F.lit(WHITE_SPACE)))


def concat_texts(separator: str, *texts: Column | str) -> Column:
    """Concatenate texts, treating nulls as empty strings so that every separator is preserved."""
    return F.concat_ws(separator, *map(or_empty, texts))


def clean_area(area: Column | str) -> Column:
    """Normalize a work area to a single token: 'TI - A B-' becomes 'TI_A_B'."""
    return F.btrim(F.regexp_replace(area, r"[-\p{IsWhite_Space}]+", "_"), F.lit("_"))


def word_flag(text: Column | str, word: str) -> Column:
    """Return 1 if the untrimmed text equals the ASCII ``word``, ignoring case, and 0 otherwise (including null)."""
    return F.when(F.rlike(text, F.lit(rf"(?i)\A\Q{word}\E\z")), 1).otherwise(0)


def text_length(text: Column | str) -> Column:
    """Return the length in code points, or 0 for null."""
    return F.length(or_empty(text))


def category(value: Column | str) -> Column:
    """Normalize a logged category by stripping a trailing '.0', since flags are logged as both '1' and '1.0'."""
    return F.regexp_replace(value, r"\.0\z", "")
