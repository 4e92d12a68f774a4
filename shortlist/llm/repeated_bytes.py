"""Exact substring deduplication at the byte level, using suffix arrays.

A corpus-wide suffix array would not fit in one task. It is also unnecessary, because equal substrings have equal
anchors. Segments whose anchor occurs more than once are deduplicated, keeping their occurrence counts, and partitioned
by anchor into small blocks. In each block's suffix array, equal substrings are adjacent and share a long common prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.anchors import split_anchored_segments
from shortlist.llm.arrays import flat_bytes, find_run_boundaries
from shortlist.llm.expressions import (
    between,
    slice_bytes,
    digest,
    complement_spans,
    let,
    merged,
    span,
    total_span_length,
)
from shortlist.llm.frames import (
    compute_bucket_count,
    row_key,
    text_or_empty,
    join_findings,
)
from shortlist.llm.suffix_array import build_lcp_array, build_suffix_array
from shortlist.operators.joins import join_summary, salted_join
from shortlist.session import stage, staged

BLOCK_BYTES = 2**17

# Anchors with more distinct segments than this are split to avoid skewed blocks.
MAX_SEGMENTS_PER_ANCHOR = 500


def remove_repeated_bytes(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once across all texts.

    All occurrences are removed, including the first. They may overlap or lie within the same ``text``, but never cross
    document boundaries.

    Returns one row per input row: ``document``, the unchanged input row; ``n_bytes``; ``spans``, the maximal removed
    ranges; ``n_removed``; and the ``kept`` bytes, which may be invalid UTF-8 if a span splits a character. Null text is
    treated as empty. Ids are ignored, so duplicate rows count as repeats of each other.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive.")
    body = text_or_empty().cast("binary").alias("body")
    texts = docs.select(
        row_key().alias("key"), F.lit(1).cast("long").alias("copies"), body
    )
    repeated_spans = _find_repeated_spans(
        texts, min_length, grams=[max(1, 2 * min_length // 5), min_length]
    )
    text = text_or_empty("document.text")
    joined = join_findings(
        docs, repeated_spans, n_bytes=F.octet_length(text_or_empty()).cast("long")
    )
    return joined.withColumn(
        "left", complement_spans(F.col("repeats"), F.col("n_bytes"))
    ).select(
        "document",
        "n_bytes",
        between(F.col("left")).alias("spans"),
        (F.col("n_bytes") - total_span_length(F.col("left"))).alias("n_removed"),
        F.array_join(slice_bytes(text, F.col("left")), "").cast("binary").alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, grams: Sequence[int]
) -> DataFrame:
    """Return the maximal repeated spans (``repeats``) per ``key``, counting each text ``copies`` times.

    The segments of a skewed anchor, such as the many contexts of one common line, are processed recursively as texts
    and re-anchored with the next n-gram size in ``grams``. The last size is the full window, which eliminates the skew.
    """
    gram_size, *next_grams = grams
    segments = _find_shared_segments(texts, length, gram_size)
    grouped = segments.groupBy("anchor", "body").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n")
    )
    deduped = stage(grouped.withColumn("key", digest(F.col("body"))))
    anchor_counts = deduped.groupBy("anchor").agg(F.count("*").alias("n"))
    hot_anchors = (
        stage(anchor_counts.filter(F.col("n") > MAX_SEGMENTS_PER_ANCHOR))
        if next_grams
        else None
    )
    if hot_anchors is None or hot_anchors.isEmpty():
        segment_spans = _search_blocks(deduped, length)
    else:
        flagged = join_summary(
            deduped,
            hot_anchors.select("anchor", F.lit(True).alias("crowded")),
            ["anchor"],
            "left",
        )
        hot_spans = _find_repeated_spans(
            flagged.filter("crowded").select("key", "copies", "body"),
            length,
            next_grams,
        )
        segment_spans = _search_blocks(
            flagged.filter(F.col("crowded").isNull()), length
        ).unionByName(hot_spans)
    offsets = segments.select(
        F.col("key").alias("text"),
        F.col("start").alias("at"),
        digest(F.col("body")).alias("key"),
    )
    runs = salted_join(offsets, stage(segment_spans), "key", sizes=deduped).select(
        "text", "at", F.inline("repeats")
    )
    text_span = span(F.col("at") + F.col("start"), F.col("at") + F.col("end"))
    return stage(
        runs.groupBy(F.col("text").alias("key")).agg(
            merged(F.collect_set(text_span)).alias("repeats")
        )
    )


def _find_shared_segments(texts: DataFrame, length: int, gram_size: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their bytes as ``body``."""
    with staged(
        split_anchored_segments(texts, flat_bytes, length, gram_size)
    ) as segments:
        occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("seen")
        shared = stage(
            segments.groupBy("anchor")
            .agg(F.count("*").alias("n"), occurrences)
            .filter(F.col("seen") > 1)
        )
        candidates = salted_join(
            segments.drop("copies", "recurs"),
            shared.select("anchor"),
            "anchor",
            sizes=shared,
        )
        segment = F.struct("start", "windows", "anchor")
        per_text = stage(
            candidates.groupBy("key").agg(
                F.sort_array(F.collect_set(segment)).alias("wanted")
            )
        )

    def extract_segments(body: Column) -> Column:
        return F.transform(
            "wanted",
            lambda seg: seg.withField(
                "body", F.substring(body, seg["start"] + 1, seg["windows"] + length - 1)
            ),
        )

    joined = texts.join(per_text.hint("shuffle_hash"), "key")
    return stage(
        joined.select("key", "copies", F.inline(let(F.col("body"), extract_segments)))
    )


def _search_blocks(segments: DataFrame, length: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        text, offsets = flat_bytes(block["body"].combine_chunks())
        rows, starts, ends = _find_repeated_runs(
            text, offsets, block["copies"].to_numpy(), length
        )
        matched_rows, first_indices = np.unique(rows, return_index=True)
        runs = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        repeats = pa.ListArray.from_arrays(np.append(first_indices, len(rows)), runs)
        return pa.table({"key": block["key"].take(matched_rows), "repeats": repeats})

    n_blocks = compute_bucket_count(
        segments.sparkSession,
        segments.agg(F.sum(F.length("body"))).first()[0],
        BLOCK_BYTES,
    )
    bucketed = segments.select(
        F.pmod("anchor", F.lit(n_blocks)).alias("block"), "key", "copies", "body"
    )
    return bucketed.groupBy("block").applyInArrow(
        search_block, "key binary, repeats array<struct<start: int, end: int>>"
    )


def _find_repeated_runs(
    text: np.ndarray, offsets: np.ndarray, copies: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and end of each run of repeated windows in a block, counting ``copies``."""
    suffix_array = build_suffix_array(text, length)
    group_ids = np.cumsum(build_lcp_array(text, suffix_array, length) < length)
    segment_ids = np.repeat(np.arange(len(copies)), np.diff(offsets))
    weights = np.where(
        np.arange(len(text)) + length <= offsets[segment_ids + 1],
        copies[segment_ids],
        0,
    )
    is_repeated = np.empty(len(text), bool)
    is_repeated[suffix_array] = (
        np.bincount(group_ids, weights[suffix_array])[group_ids] > 1
    )
    starts, ends = find_run_boundaries(is_repeated & (weights > 0), offsets)
    rows = segment_ids[starts]
    return rows, starts - offsets[rows], ends - offsets[rows] + length - 1
