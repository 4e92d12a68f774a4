"""Fuzzy similarity of short strings, based on the longest common subsequence (LCS).

Spark's built-in ``levenshtein`` counts a substitution as one edit; this metric counts a deletion plus an insertion.
"""

from __future__ import annotations

from collections.abc import Collection
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase placeholders for an unknown work area.
UNKNOWN_AREAS = ("", "nan", "indefinido")


def fuzzy_ratio(
    left: Column | str, right: Column | str, unknown_values: Collection[str] = ("",)
) -> Column:
    """Return a case-insensitive score from 0 to 100: 200 * LCS length / combined length, rounded half to even.

    The score is 0 if either side is null or in ``unknown_values``. Inputs repeat often, so each Arrow batch scores only
    its distinct pairs, which saves work without a shuffle. The helpers are nested so they are serialized with the UDF.
    """

    def lcs_length(first: str, second: str) -> int:
        # Bit-vector algorithm of Crochemore et al. (2001): one integer encodes a full row of the DP table.
        char_masks: dict[str, int] = {}
        for position, char in enumerate(first):
            char_masks[char] = char_masks.get(char, 0) | 1 << position
        row = full_mask = (1 << len(first)) - 1
        for char in second:
            matched = row & char_masks.get(char, 0)
            row = ((row + matched) | (row - matched)) & full_mask
        return len(first) - row.bit_count()

    def score_pair(first: str, second: str) -> int:
        if (
            not first
            or not second
            or first in unknown_values
            or second in unknown_values
        ):
            return 0
        return round(
            Fraction(200 * lcs_length(first, second), len(first) + len(second))
        )

    @F.arrow_udf("int")
    def fuzzy_ratio_udf(left_arr: pa.Array, right_arr: pa.Array) -> pa.Array:
        left_arr, right_arr = (
            arr.fill_null("").dictionary_encode() for arr in (left_arr, right_arr)
        )
        left_dict, right_dict = (
            [text.lower() for text in arr.dictionary.to_pylist()]
            for arr in (left_arr, right_arr)
        )
        pair_codes = (
            left_arr.indices.to_numpy().astype("int64") * len(right_dict)
            + right_arr.indices.to_numpy()
        )
        encoded_pairs = pa.array(pair_codes).dictionary_encode()
        index_pairs = (
            divmod(code, len(right_dict))
            for code in encoded_pairs.dictionary.to_pylist()
        )
        scores = [
            score_pair(left_dict[left_idx], right_dict[right_idx])
            for left_idx, right_idx in index_pairs
        ]
        return pa.array(scores, pa.int32()).take(encoded_pairs.indices)

    return fuzzy_ratio_udf(left, right)


def area_similarity(candidate_area: Column | str, job_area: Column | str) -> Column:
    return fuzzy_ratio(candidate_area, job_area, UNKNOWN_AREAS)
