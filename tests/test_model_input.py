"""Tests for PCA and feature vectors, using NumPy on the same rows as the reference."""

import numpy as np
import pytest

from shortlist.domain import APPLICATION_KEY, SPLIT
from shortlist.models.pca import fit_pca
from shortlist.plans.features import SERVING_SET
from shortlist.queries import vectors
from shortlist.queries.vectors_sql import EMBEDDED_APPLICATIONS, vector_status_sql
from shortlist.sources.inputs import create_small_df
from tests.support import run_sql


def load_valid_vectors(data, vector_col):
    """Return a matrix of the valid training vectors and a dict of all valid vectors by application key."""
    query = f"SELECT * FROM ({EMBEDDED_APPLICATIONS}) WHERE {vector_status_sql(vector_col)} IN ('good', 'all_zero')"
    rows = (
        run_sql(query, data).select([*APPLICATION_KEY, SPLIT, vector_col]).to_pylist()
    )
    train_matrix = np.array([row[vector_col] for row in rows if row[SPLIT] == "train"])
    return train_matrix, {
        tuple(row[key] for key in APPLICATION_KEY): np.array(row[vector_col])
        for row in rows
    }


def test_pca_has_zero_variance_for_identical_vectors_and_needs_two_samples(spark):
    def fit(*weights):
        return fit_pca(
            create_small_df(
                spark, [(n, [1e7 / 3, 0.1]) for n in weights], "n int, v array<float>"
            ),
            "v",
            1,
            2,
        )

    assert fit(3, 7, 1).variances.tolist() == [0, 0]
    assert fit(1) is None and fit() is None
