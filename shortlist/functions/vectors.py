"""Validation and arithmetic for vectors stored in array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import EMBEDDING_DIM


def all_finite(vector_col: str) -> Column:
    """Check that a non-empty vector contains no nulls, NaNs or infinities.

    NaN sorts above infinity, and ``array_contains`` returns null if there is no match and the array has nulls. This
    allows two compiled array scans instead of a higher-order function interpreted once per element.
    """
    return F.expr(
        f"(array_max({vector_col}) < float('inf') AND NOT array_contains({vector_col}, float('-inf'))) IS TRUE"
    )


def is_valid_vector(vector_col: str, width: int = EMBEDDING_DIM) -> Column:
    """Check that a vector has exactly ``width`` elements, all finite. Never returns null."""
    return all_finite(vector_col) & (F.array_size(vector_col) == width)


def classify_vector(vector_col: str, width: int = EMBEDDING_DIM) -> Column:
    """Return the first matching status: 'null', 'wrong_width', 'not_finite', 'all_zero' or 'good'."""
    return (
        F.when(F.isnull(vector_col), "null")
        .when(F.array_size(vector_col) != width, "wrong_width")
        .when(~all_finite(vector_col), "not_finite")
        .when(
            (F.array_min(vector_col) == 0) & (F.array_max(vector_col) == 0), "all_zero"
        )
        .otherwise("good")
    )


def compress_vector(vector_col: str, width: int = EMBEDDING_DIM) -> Column:
    """Losslessly compress a float vector to reduce shuffle size in joins. Returns null for invalid vectors.

    The shuffle codec only exploits repeated sequences. This splits the floats into byte planes and entropy-codes them.
    """

    @F.arrow_udf("binary")
    def compress_udf(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        codec = pa.Codec("zstd")
        byte_planes = (
            vectors.flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(is_valid.sum(), width, 4)
            .transpose(0, 2, 1)
        )
        compressed = pa.array(
            [codec.compress(planes.tobytes(), asbytes=True) for planes in byte_planes],
            pa.binary(),
        )
        return compressed.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return compress_udf(F.when(is_valid_vector(vector_col, width), F.col(vector_col)))


def cosine(
    left_col: str, right_col: str, width: int = EMBEDDING_DIM, are_packed: bool = False
) -> Column:
    """Compute cosine similarity in double precision. Returns null if either vector is invalid or all zeros."""

    def decompress(compressed: pa.Array) -> pa.Array:
        encoded = compressed.dictionary_encode()
        codec = pa.Codec("zstd")
        planes = b"".join(
            codec.decompress(blob, 4 * width, asbytes=True)
            for blob in encoded.dictionary.to_pylist()
        )
        values = np.frombuffer(planes, np.uint8).reshape(-1, 4, width)
        values = (
            np.stack([values[:, plane] for plane in range(4)], axis=2)
            .ravel()
            .view(np.float32)
        )
        return pa.FixedSizeListArray.from_arrays(values, width).take(encoded.indices)

    @F.arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        if are_packed:
            left, right = decompress(left), decompress(right)
        valid_width = pc.and_(
            *(pc.equal(pc.list_value_length(arr), width) for arr in (left, right))
        ).fill_null(False)
        a, b = (
            arr.filter(valid_width)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, width)
            .astype(np.float64)
            for arr in (left, right)
        )
        result = np.full(len(left), np.nan)
        with np.errstate(invalid="ignore", divide="ignore"):
            norm_products = np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(
                np.einsum("ij,ij->i", b, b)
            )
            result[valid_width.to_numpy(zero_copy_only=False)] = (
                np.einsum("ij,ij->i", a, b) / norm_products
            )
        return pa.array(result, mask=~np.isfinite(result))

    return cosine_udf(left_col, right_col)


def vector_to_columns(
    vector_col: str, width: int, prefix: str | None = None
) -> list[Column]:
    """Expand a vector into one column per element, for tools without array support. Out-of-range elements are null."""
    return [
        F.expr(f"get({vector_col}, {index}) AS {prefix or vector_col}_{index}")
        for index in range(width)
    ]


def explode_sparse_vector(
    df: DataFrame, vector_col: str, start_index_col: str
) -> DataFrame:
    """Explode a Spark ML vector into one row per stored entry, with ``index`` and ``value`` columns.

    Only the last ``size - start`` stored entries are emitted, where ``start`` is the value of ``start_index_col``.
    """
    vector_struct = F.unwrap_udt(vector_col)
    other_cols = df.drop(vector_col).columns
    n_stored = F.size(vector_struct["values"])
    n_tail = F.greatest(
        F.least(
            n_stored,
            F.coalesce(vector_struct["size"], n_stored) - F.col(start_index_col),
        ),
        F.lit(0),
    )
    sliced_df = df.select(
        *other_cols,
        (n_stored - n_tail).alias("_skipped"),
        vector_struct["indices"].alias("_indices"),
        F.slice(vector_struct["values"], n_stored - n_tail + 1, n_tail).alias(
            "_values"
        ),
    )
    entries_df = sliced_df.select(
        "*", F.posexplode_outer("_values").alias("_place", "value")
    ).filter("value IS NOT NULL")
    return entries_df.selectExpr(
        *other_cols,
        "coalesce(get(_indices, _skipped + _place), _skipped + _place) AS index",
        "value",
    )
