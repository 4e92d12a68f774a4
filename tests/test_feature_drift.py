from random import Random

import pytest
from pyspark.ml.linalg import Vectors

from shortlist.domain import CANDIDATE_ID, JOB_ID
from shortlist.functions.vectors import explode_sparse_vector
from shortlist.session import stage
from tests.support import to_sorted_tuples

FEATURES = [
    ("nivel_ingles", "ordinal"),
    ("modalidade_remoto", "categorical"),
    ("modalidade_outra", "categorical"),
    ("emb_cv_pca_0", "emb_cv"),
    ("emb_vaga_pca_0", "emb_vaga"),
]


def applications(spark, records):
    """Build a DataFrame from (job ID, candidate ID, values) tuples, using sparse vectors for odd candidate IDs."""

    def to_vector(values, is_sparse):
        return (
            Vectors.sparse(5, {i: x for i, x in enumerate(values) if x})
            if is_sparse
            else Vectors.dense(values)
        )

    rows = [
        (job_id, candidate_id, to_vector(values, candidate_id % 2))
        for job_id, candidate_id, values in records
    ]
    return stage(spark.createDataFrame(rows, [JOB_ID, CANDIDATE_ID, "features"]))


def generate_feature_rows(
    seed, num_jobs, num_rows=1000, shift=0.0, levels=(-1, 0, 0, 3)
):
    rng = Random(seed)
    job_embeddings = [rng.gauss(0, 1) for _ in range(num_jobs)]
    return [
        (
            i % num_jobs,
            i,
            [
                rng.choice(levels),
                i % 4 == 0,
                0,
                rng.expovariate(1) + shift,
                job_embeddings[i % num_jobs],
            ],
        )
        for i in range(num_rows)
    ]


def test_explode_sparse_vector_emits_only_entries_from_start_index(spark):
    dense = Vectors.dense([1, 2, 0, 4, 5])
    sparse = Vectors.sparse(5, {0: 1, 1: 2, 3: 4, 4: 5})
    rows = [
        (0, dense, 3),
        (1, sparse, 3),
        (2, sparse, 0),
        (3, dense, 7),
        (4, Vectors.sparse(5, {}), 0),
    ]
    exploded_df = explode_sparse_vector(
        spark.createDataFrame(rows, ["id", "features", "first"]), "features", "first"
    )
    tail_entries = [
        (row_id, index, index + 1) for row_id in range(3) for index in (3, 4)
    ]
    assert to_sorted_tuples(exploded_df, "id", "index", "value") == sorted(
        [*tail_entries, (2, 0, 1), (2, 1, 2)]
    )
