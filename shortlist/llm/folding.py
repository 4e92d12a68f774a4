"""Tokenization that ignores case and punctuation, with equivalent Python and Spark implementations.

A to Z are lower-cased. All non-alphanumeric ASCII characters are word separators, and non-ASCII characters are kept
unchanged as part of words.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_FROM = ascii_uppercase + _SEPARATORS
_TO = ascii_lowercase + " " * len(_SEPARATORS)
_BYTE_TRANSLATION_TABLE = bytes.maketrans(_FROM.encode(), _TO.encode())
_WORD_PATTERN = re.compile(f"[^{re.escape(_SEPARATORS)}]+")


def words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_TRANSLATION_TABLE).split()


def find_word_offsets(text: str) -> list[tuple[int, int]]:
    """Return the start and end offsets of each word in the original text."""
    return [match.span() for match in _WORD_PATTERN.finditer(text)]


def split_normalized_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, _FROM, _TO), " "), "")
