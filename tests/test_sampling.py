"""Tests for splits and sampling. Results are pseudorandom, so these check properties rather than specific rows."""

from collections import Counter

import pytest

from shortlist.domain import JOB_ID, SPLIT
from shortlist.operators.ordering import deterministic_sample
from shortlist.operators.pairs import sample_negatives
from shortlist.operators.splits import fit_split, assign_hash_split
from shortlist.queries import applications
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.mark.parametrize(
    ("jobs", "shares", "sizes"),
    [
        (0, (0.1, 0.1), {}),
        (1, (0.1, 0.1), {"test": 1}),
        (4, (0.2, 0.2), {"test": 1, "val": 1, "train": 2}),
        (30, (0.1, 0.1), {"test": 3, "val": 3, "train": 24}),
        (10, (0, 0.5), {"val": 5, "train": 5}),
        (50_001, (0.1, 0.1), {"test": 5001, "val": 5000, "train": 40_000}),
    ],
)
def test_split_sizes_are_exact(spark, jobs, shares, sizes):
    ids_df = spark.range(jobs).toDF(JOB_ID)
    assert (
        dict(
            fit_split(ids_df.union(ids_df), *shares)
            .assign(ids_df)
            .groupBy(SPLIT)
            .count()
            .collect()
        )
        == sizes
    )


def test_split_rejects_fractions_that_leave_no_training_data(spark):
    with pytest.raises(ValueError, match="train"):
        fit_split(spark.range(3).toDF(JOB_ID), 0.5, 0.5)


def test_hash_split_approximates_target_fractions(spark):
    sizes = dict(
        spark.range(10_000).toDF(JOB_ID).groupBy(assign_hash_split()).count().collect()
    )
    assert abs(sizes["test"] - 1000) < 100 and abs(sizes["val"] - 1000) < 100


def test_negative_sampling_is_uniform_and_deterministic(spark):
    items_df = spark.range(2037).selectExpr("0 AS job", "id", "int(id >= 37) AS label")
    sampled = sample_negatives(items_df, "job", "id", "label").toArrow()
    assert_same_rows(
        sample_negatives(items_df.repartition(3), "job", "id", "label"), sampled
    )
    negative_lists = sampled["partners"].to_pylist()
    negative_counts = Counter(
        negative_id for negatives in negative_lists for negative_id in negatives
    )
    assert list(negative_counts.values()) == pytest.approx(
        [2000 * 10 / 37] * 37, rel=0.15
    )
    assert len(set(map(tuple, negative_lists))) > 1900


def test_deterministic_sample_is_reproducible_and_uniform(spark):
    ids_df = spark.range(10_000)
    sampled = to_sorted_tuples(deterministic_sample(ids_df, ["id"], 1000, seed=1))
    assert sampled == to_sorted_tuples(
        deterministic_sample(ids_df.repartition(7), ["id"], 1000, seed=1)
    )
    assert sampled != to_sorted_tuples(
        deterministic_sample(ids_df, ["id"], 1000, seed=2)
    )
    assert list(
        Counter(row_id // 1000 for row_id, _ in sampled).values()
    ) == pytest.approx([100] * 10, abs=35)
