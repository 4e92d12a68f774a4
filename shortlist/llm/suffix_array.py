"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one block of bytes, to a given depth."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ALPHABET_SIZE = 256
_COMPARISON_BATCH_SIZE = 2048


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-empty text, sorted by their first ``depth`` bytes.

    Only S-type suffixes (smaller than their successor) are sorted directly; they fill the tail of the bucket for their
    first byte. L-type suffixes (larger than their successor) are placed by induced sorting: an ascending scan of the
    buckets reaches the successor first, so each suffix can be inserted in order at the head of its bucket.
    """
    is_s_type = _find_s_type_suffixes(text)
    bucket_sizes = np.bincount(text, minlength=_ALPHABET_SIZE)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(len(text), np.int64)

    # Reverse the input so that the stable sort breaks ties in favor of the shorter suffix.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[
        np.argsort(
            _sliding_prefixes(text, depth)[s_suffixes].view(f"V{depth}").ravel(),
            kind="stable",
        )
    ]
    s_offsets = bucket_ends - np.cumsum(
        np.bincount(text[s_suffixes], minlength=_ALPHABET_SIZE)
    )
    suffix_array[s_offsets[text[s_suffixes]] + np.arange(len(s_suffixes))] = s_suffixes

    bucket_heads = bucket_ends - bucket_sizes

    def induce_from(successors: np.ndarray) -> None:
        l_suffixes = successors[successors > 0] - 1
        l_suffixes = l_suffixes[~is_s_type[l_suffixes]]
        l_suffixes = l_suffixes[np.argsort(text[l_suffixes], kind="stable")]
        counts = np.bincount(text[l_suffixes], minlength=_ALPHABET_SIZE)
        bucket_heads[:] += counts
        suffix_array[
            (bucket_heads - np.cumsum(counts))[text[l_suffixes]]
            + np.arange(len(l_suffixes))
        ] = l_suffixes

    induce_from(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        # Runs of a repeated byte induce suffixes into the bucket currently being scanned.
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce_from(pending)
        induce_from(suffix_array[cursor : bucket_ends[byte]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one, capped at ``depth``."""
    prefixes = _sliding_prefixes(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        batch = prefixes[suffix_array[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    lcp[1:] = np.minimum(
        lcp[1:], len(text) - np.maximum(suffix_array[1:], suffix_array[:-1])
    )
    return lcp


def _find_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Within a run of equal bytes, the byte after the run determines the type."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sliding_prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)
