"""Column expressions over arrays and half-open spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside an array function, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the sorted gaps in ``[0, length)`` not covered by ``spans``, which may overlap or be null.

    The first and last gaps are included even if empty, so exactly one covered span lies between consecutive gaps.
    """
    spans = F.coalesce(spans, F.array())
    # With starts and ends sorted independently, there is a gap wherever the n-th end precedes the (n + 1)-th start.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), length.cast("int"))
    return let(
        F.zip_with(gap_starts, gap_ends, span),
        lambda gaps: F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(gaps) - 1),
        ),
    )


def between(all_gaps: Column) -> Column:
    """Return the covered spans between consecutive gaps from ``complement_spans``."""
    return let(
        all_gaps,
        lambda gaps: F.transform(
            F.slice(gaps, 2, F.size(gaps)),
            lambda gap, i: span(gaps[i]["end"], gap["start"]),
        ),
    )


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``."""
    return between(complement_spans(spans, F.lit(0)))


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def slice_bytes(text: Column, spans: Column) -> Column:
    """Extract each byte span of ``text`` as a string. Byte offsets avoid the scan that character offsets require."""
    return let(
        text.cast("binary"),
        lambda text_bytes: F.transform(
            spans,
            lambda s: F.substring(
                text_bytes, s["start"] + 1, s["end"] - s["start"]
            ).cast("string"),
        ),
    )


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` into non-empty tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, used in place of the text for equality comparisons."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))
