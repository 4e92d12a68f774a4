"""NumPy views of Arrow string columns, with word and n-gram hashing.

A batch of texts is represented as a flat array of units (bytes or words) plus ``offsets``: text ``i`` is
``units[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Bytes of text to process at a time, sized to fit in the CPU cache.
SLICE_BYTES = 2**18

# The SplitMix64 increment and its two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(units: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose elements are the raw units between consecutive offsets."""
    byte_offsets = (offsets * units.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(units)],
    )


def iter_row_ranges(
    offsets: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive row ranges of about ``target_size`` units each."""
    start_rows = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*start_rows.tolist(), len(offsets) - 1])


def iter_batch_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch, each with about ``SLICE_BYTES`` of data in ``column``."""
    for start, end in iter_row_ranges(flat_bytes(batch[column])[1]):
        yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def find_run_boundaries(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of each run of true values. Runs never cross a text boundary."""
    padded_mask = np.concatenate([[False], mask, [False]])
    is_boundary = padded_mask[1:] != padded_mask[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & padded_mask[1:]), np.flatnonzero(
        is_boundary & padded_mask[:-1]
    )


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of each word, splitting on ASCII whitespace."""
    return find_run_boundaries((data != 32) & ((data < 9) | (data > 13)), offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and the offsets of the texts in the hash array."""
    data, offsets = flat_bytes(texts)
    starts, ends = find_word_boundaries(data, offsets)
    n_chunks = (ends - starts + 7) // 8
    remaining_bytes = np.repeat(ends - starts, n_chunks) - 8 * concat_ranges(
        0, n_chunks
    )
    chunks = sliding_uint64_view(data)[np.repeat(ends, n_chunks) - remaining_bytes]
    chunks <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    chunks += remaining_bytes.astype(np.uint64) * np.uint64(_GOLDEN)
    return np.add.reduceat(
        _mix_hash(chunks), counts_to_offsets(n_chunks)[:-1]
    ), np.searchsorted(starts, offsets)


def hash_ngrams(units: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram. Requires at least ``ngram_size`` units."""
    units = units.astype(np.uint64)
    hashes, current_size = units, 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = (
            hashes[:-current_size] * np.uint64(pow(_GOLDEN, current_size, 2**64))
            + hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + units[current_size:]
            current_size += 1
    return _mix_hash(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_1)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_2)
    return values ^ (values >> np.uint64(31))
