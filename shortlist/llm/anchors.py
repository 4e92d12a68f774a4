"""Minimizer-based text segmentation: identical windows always fall in segments with the same anchor.

A window's anchor is its minimum n-gram hash (its minimizer), so it depends only on the window's content. Adjacent
windows usually share an anchor, and each such run forms a segment. An anchor that occurs once in the corpus rules out
duplicates for its entire segment; the remaining anchors determine which segments to compare. Anchors are only used for
candidate generation, so a hash collision just costs an extra comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shortlist.llm.arrays import hash_ngrams, concat_ranges, iter_batch_slices

# The anchor never changes in periodic text, so cap the number of windows per segment.
MAX_SEGMENT_WINDOWS = 512

_BLOCK_WINDOWS = 2**16
_SEGMENT_SCHEMA = "start int, windows int, anchor long, recurs boolean"

UnitEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def split_anchored_segments(
    texts_df: DataFrame, encoder: UnitEncoder, window_size: int, ngram_size: int
) -> DataFrame:
    """Split each row's ``body`` into one row per segment, passing the other columns through.

    ``encoder`` converts bodies to units (bytes or word hashes). A segment covers ``windows`` windows from unit
    ``start``. ``recurs`` is true whenever the segment contains its ``anchor`` n-gram twice, but allows false positives.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_batch_slices(batch, "body")
        ):
            units, offsets = encoder(chunk["body"])
            for block_start in range(0, len(units) - window_size + 1, _BLOCK_WINDOWS):
                block = units[
                    block_start : block_start + _BLOCK_WINDOWS + window_size - 1
                ]
                rows, *fields = _find_segments(
                    block, offsets - block_start, window_size, ngram_size
                )
                yield pa.record_batch(
                    [*chunk.drop_columns("body").take(rows).columns, *fields],
                    names=schema.names,
                )

    schema = StructType(
        [*texts_df.drop("body").schema, *StructType.fromDDL(_SEGMENT_SCHEMA)]
    )
    return texts_df.mapInArrow(segment_batches, schema)


def _find_segments(
    units: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, windows, anchor and recurs arrays for a block. ``offsets`` may fall outside the block."""
    ngram_hashes = hash_ngrams(units, ngram_size)
    minimizers = _sliding_minimum(ngram_hashes, window_size - ngram_size + 1)
    change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    split_points = np.sort(
        np.concatenate([change_points, offsets, offsets - window_size + 1]).clip(
            0, len(minimizers)
        )
    )
    starts, ends = split_points[:-1], split_points[1:]
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    within_one_text = starts + window_size <= offsets[rows + 1]
    segment_counts = -((starts - ends) // MAX_SEGMENT_WINDOWS) * within_one_text
    rows = np.repeat(rows, segment_counts)
    ends = np.repeat(ends, segment_counts)
    starts = np.repeat(starts, segment_counts) + MAX_SEGMENT_WINDOWS * concat_ranges(
        0, segment_counts
    )
    anchors = minimizers[starts]
    sorted_hashes = np.sort(ngram_hashes[ngram_hashes <= anchors.max(initial=0)])
    recurs = (
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors, "left")
        > 1
    )
    n_windows = np.minimum(ends - starts, MAX_SEGMENT_WINDOWS)
    return (
        rows,
        (starts - offsets[rows]).astype(np.int32),
        n_windows.astype(np.int32),
        anchors.view(np.int64),
        recurs,
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
