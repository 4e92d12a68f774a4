"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.sources.inputs import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "n",
    "salt",
    "start",
    "end",
    "kept",
    "n_words",
    "secrets",
    "digest",
    "length",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "é😀\u00a0\u2003x\x00y \x1f z",
    "İK ǅ\u0301 ΑΣ\n\n",
    "a  b\n\n c\t",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % 9 == 0 or i == num_words) for i, word in enumerate(words, 1)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def documents(
    spark: SparkSession, rows: Sequence[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (
            row[0],
            row[1],
            None,
            row[2] if len(row) > 2 else None,
            row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    df = create_small_df(spark, records, DOCUMENT_SCHEMA).repartition(3)
    return (
        df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else df
    )


def get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_contiguous_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ``(start, end)`` ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
