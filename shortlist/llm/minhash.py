"""Word shingling, MinHash signatures, and BayesLSH candidate pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from shortlist.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flat_bytes,
    hash_ngrams,
    concat_ranges,
    find_word_boundaries,
    word_hashes,
)

# Number of signature values compared in each pruning step.
HASHES_PER_STEP = 16

_SEED = 2012
_SHINGLE_BATCH_SIZE = 4096


def compute_signatures(
    texts: pa.Array, shingle_size: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count (including duplicates) and its MinHash signature of ``num_hashes`` values."""
    padded, starts, counts = _build_shingle_layout(*word_hashes(texts), shingle_size)
    shingle_hashes = (
        hash_ngrams(padded, shingle_size)[starts] >> np.uint64(32)
    ).astype(np.uint32)
    factors, offsets = np.random.default_rng(_SEED).integers(
        2**32, size=(2, num_hashes), dtype=np.uint32
    )
    non_empty = np.flatnonzero(counts)
    text_starts = counts_to_offsets(counts)[non_empty]
    signatures = np.zeros((len(texts), num_hashes), np.uint32)
    for column, (factor, offset) in enumerate(zip(factors | 1, offsets)):
        signatures[non_empty, column] = np.minimum.reduceat(
            shingle_hashes * factor + offset, text_starts
        )
    return counts, signatures


def compute_required_matches(
    num_hashes: int, threshold: float, tolerance: float
) -> list[int]:
    """Return the minimum number of matching hashes a pair needs to remain a candidate after each step.

    Under a uniform prior, ``m`` matches among ``n`` values give a Beta(m + 1, n - m + 1) posterior for the similarity.
    The probability that it reaches ``threshold`` equals the binomial probability of at most ``m`` successes in
    ``n + 1`` trials with success rate ``threshold``.
    """

    def find_min_matches(n: int) -> int:
        pmf = (
            math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            for m in range(n)
        )
        return next(
            (
                m
                for m, posterior in enumerate(accumulate(pmf))
                if posterior >= tolerance
            ),
            n,
        )

    return [
        find_min_matches(min(i + HASHES_PER_STEP, num_hashes))
        for i in range(0, num_hashes, HASHES_PER_STEP)
    ]


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    required_matches: list[int],
) -> tuple[np.ndarray, ...]:
    """Return the pairs of signature row indices that meet ``required_matches`` at every step."""
    matches = np.zeros(len(left), np.int64)
    for step, min_matches in enumerate(required_matches):
        step_hashes = signatures[
            :, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP
        ]
        matches += (step_hashes[left] == step_hashes[right]).sum(axis=1)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def exact_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs of texts, which must each contain at least one word.

    Shingles are compared by their words rather than by hash.
    """
    data, bounds = flat_bytes(texts)
    word_starts, word_ends = find_word_boundaries(data, bounds)
    words_and_gaps = to_binary_array(
        data, np.column_stack([word_starts, word_ends]).ravel()
    )
    word_ids = _dictionary_encode(words_and_gaps)[::2] + 1
    padded, starts, counts = _build_shingle_layout(
        word_ids, np.searchsorted(word_starts, bounds), shingle_size
    )
    shingles = np.lib.stride_tricks.sliding_window_view(padded, shingle_size)[starts]
    shingle_ids = _dictionary_encode(
        to_binary_array(shingles, shingle_size * np.arange(len(starts) + 1))
    ).astype(np.int64)

    postings = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    shingle_ids, text_ids = np.divmod(
        postings[np.diff(postings, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_ids = text_ids[is_shared[shingle_ids]]
    intersection_sizes = np.zeros(len(left))
    for batch_start in range(0, is_shared.sum(), _SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(texts), columns[batch][-1] - batch_start + 1), np.float32
        )
        incidence[text_ids[batch], columns[batch] - batch_start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right]
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _build_shingle_layout(
    words: np.ndarray, bounds: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words zero-padded after each text, the shingle start offsets, and the shingle count per text.

    A non-empty text with fewer than ``shingle_size`` words yields a single zero-padded shingle.
    """
    lengths = np.diff(bounds)
    text_starts = bounds[:-1] + shingle_size * np.arange(len(lengths))
    padded = np.zeros(len(words) + shingle_size * len(lengths), words.dtype)
    padded[concat_ranges(text_starts, lengths)] = words
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    return padded, concat_ranges(text_starts, counts), counts
