"""Weighted principal component analysis (PCA).

Spark ML's PCA does not support weights, so it would need every vector repeated once per application, and its projection
doesn't subtract the mean. Here each task aggregates its vectors into a count, a mean and a scatter matrix, a second
stage merges those summaries, and only the final small matrix is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import PCA_COMPONENTS, EMBEDDING_JOIN_KEYS, EMBEDDING_DIM
from shortlist.functions.vectors import is_valid_vector
from shortlist.session import run_concurrently

# Variances below this threshold are floating-point noise.
VARIANCE_EPSILON = 1e-10

# Partition count for the merge stage. Limits how many summaries (about 1 MB each) are collected to the driver.
_MERGE_PARTITIONS = 8

# Vectors are upcast and centred in slices of this many rows, regardless of the Arrow batch size.
_SLICE_ROWS = 1024
_SUMMARY_SCHEMA = "n bigint, mean array<double>, scatter array<double>"


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """A PCA model fitted on ``n`` rows: the mean, all variances (descending), and the top unit eigenvectors as columns."""

    n: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    def explained(self, component: int) -> tuple[float, float]:
        """Return a component's explained variance and explained variance ratio."""
        variance = self.variances[component]
        return (
            (variance, variance / self.variances.sum())
            if variance >= VARIANCE_EPSILON
            else (0.0, 0.0)
        )

    def kept_share(self, n_components: int) -> float:
        """Return the cumulative explained variance ratio of the top ``n_components`` components."""
        return float(self.variances[:n_components].sum() / self.variances.sum())

    def components_for(self, variance_ratio: float) -> int:
        """Return the minimum number of components that explain more than ``variance_ratio`` of the variance."""
        return (
            int(
                np.searchsorted(
                    np.cumsum(self.variances),
                    variance_ratio * self.variances.sum(),
                    side="right",
                )
            )
            + 1
        )

    def to_json(self) -> dict[str, Any]:
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> PrincipalAxes:
        return cls(
            data["n"],
            *(np.array(data[name]) for name in ("mean", "variances", "components")),
        )


def _make_summary_merger(
    dim: int,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that merges summaries into one. A weighted vector is a summary with null scatter."""

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        mean = np.empty((0, dim))
        scatter = np.zeros((dim, dim))
        for chunk in (
            batch.slice(i, _SLICE_ROWS)
            for batch in batches
            for i in range(0, len(batch), _SLICE_ROWS)
        ):
            weights = np.append(chunk["n"].to_numpy(), np.full(len(mean), n))
            means = np.vstack(
                [chunk["mean"].flatten().to_numpy().reshape(-1, dim), mean]
            )
            n = weights.sum()
            # Average the offsets from the first vector so that identical vectors have exactly zero scatter.
            mean = means[:1] + weights @ (means - means[0]) / n
            offsets = (means - mean) * np.sqrt(weights)[:, None]
            scatter += offsets.T @ offsets + chunk[
                "scatter"
            ].flatten().to_numpy().reshape(-1, dim, dim).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict(
                {"n": [n], "mean": list(mean), "scatter": [scatter.ravel()]}
            )

    return merge_summaries


def fit_pca(
    weighted_df: DataFrame,
    vector_col: str,
    n_components: int = PCA_COMPONENTS,
    dim: int = EMBEDDING_DIM,
) -> PrincipalAxes | None:
    """Fit PCA on the valid vectors, weighted by column ``n``. Return None if the total weight is less than two."""
    merge_summaries = _make_summary_merger(dim)
    vectors_df = weighted_df.filter(is_valid_vector(vector_col, dim)).selectExpr(
        "bigint(n) AS n",
        f"{vector_col} AS mean",
        "CAST(NULL AS array<double>) AS scatter",
    )
    partial_summaries = (
        vectors_df.mapInArrow(merge_summaries, _SUMMARY_SCHEMA)
        .repartition(_MERGE_PARTITIONS)
        .mapInArrow(merge_summaries, _SUMMARY_SCHEMA)
        .toArrow()
    )
    summary = next(merge_summaries(partial_summaries.to_batches()), None)
    if summary is None or (n := summary["n"][0].as_py()) < 2:
        return None
    variances, eigenvectors = np.linalg.eigh(
        summary["scatter"].flatten().to_numpy().reshape(dim, dim) / (n - 1)
    )
    components = eigenvectors[:, ::-1][:, :n_components]
    # Eigenvector signs are arbitrary. Make the largest-magnitude entry positive so that results are deterministic.
    signs = np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(components.shape[1])]
    )
    return PrincipalAxes(
        n, summary["mean"].flatten().to_numpy(), variances[::-1], components * signs
    )


def fit_application_pca(
    train_df: DataFrame, vector_dfs: Mapping[str, DataFrame]
) -> dict[str, PrincipalAxes]:
    """Fit PCA on the CV and job embeddings of the training applications, omitting any that cannot be fitted.

    An embedding with a table in ``vector_dfs`` is read once per key and weighted by its application count. Otherwise
    it is read from ``train_df``.
    """

    def fit_embedding(vector_col: str) -> PrincipalAxes | None:
        if vector_col not in vector_dfs:
            return fit_pca(train_df.withColumn("n", F.lit(1)), vector_col)
        weights_df = train_df.groupBy(EMBEDDING_JOIN_KEYS[vector_col]).agg(
            F.count("*").alias("n")
        )
        return fit_pca(
            vector_dfs[vector_col].join(weights_df, EMBEDDING_JOIN_KEYS[vector_col]),
            vector_col,
        )

    models = run_concurrently(train_df.sparkSession, fit_embedding, EMBEDDING_JOIN_KEYS)
    return {
        vector_col: axes
        for vector_col, axes in zip(EMBEDDING_JOIN_KEYS, models)
        if axes
    }


def project(vector_col: str, axes: PrincipalAxes | None) -> Column:
    """Project a vector column onto the principal axes. The result is null if the vector is invalid or ``axes`` is None."""
    if axes is None:
        return F.lit(None).cast("array<double>")
    mean, components = axes.mean, axes.components
    dim, n_components = components.shape

    @F.arrow_udf("array<double>")
    def project_batch(vectors: pa.Array) -> pa.Array:
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        # Floating-point error in the product depends on a row's position in the batch. Round so equal vectors match.
        values = (
            (vectors.flatten().to_numpy().reshape(-1, dim) - mean) @ components
        ).round(9) + 0.0
        offsets = np.append(0, np.cumsum(not_null) * n_components).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(~not_null)
        )

    return project_batch(F.when(is_valid_vector(vector_col, dim), F.col(vector_col)))
