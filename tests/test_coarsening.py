"""Tests that binning greatly reduces the number of values to sort without changing the KS test result."""

from statistics import NormalDist

import numpy as np
import pytest

from shortlist.operators.drift import NUMERICAL, bin_for_ks_test, ks_against_profile
from shortlist.sources.inputs import create_small_df
from tests.support import to_sorted_tuples

SAMPLE_SIZE = 20_000
REFERENCE_DISTRIBUTION = NormalDist(5, 2)


def compute_ks_statistic(sample):
    reference_cdf = np.array(
        [REFERENCE_DISTRIBUTION.cdf(value) for value in sorted(sample)]
    )
    empirical_cdf = np.arange(len(sample) + 1) / len(sample)
    return max(
        (empirical_cdf[1:] - reference_cdf).max(),
        (reference_cdf - empirical_cdf[:-1]).max(),
    )


def test_binning_preserves_exact_ks_statistic(spark):
    rng = np.random.default_rng(3)
    samples = {
        "fitting": rng.normal(5, 2, SAMPLE_SIZE),
        "higher": rng.normal(6, 2, SAMPLE_SIZE),
        "lower": rng.normal(4.9, 2, SAMPLE_SIZE),
        "within_a_cell": rng.normal(5.004, 1e-4, 500),
        "beyond_the_grid": rng.normal(0, 1e6, 500),
        "tied": rng.integers(0, 9, 500).astype(float),
        "single": np.array([1.0]),
    }
    observed_rows = [
        (name, value, 1)
        for name, sample in samples.items()
        for value in [*sample.tolist(), None]
    ]
    observed_df = create_small_df(
        spark, observed_rows, "feature string, number double, n long"
    )
    profile_rows = [
        (name, NUMERICAL, REFERENCE_DISTRIBUTION.mean, REFERENCE_DISTRIBUTION.stdev)
        for name in samples
    ]
    profile_df = create_small_df(
        spark, profile_rows, "feature string, kind string, mean double, std double"
    )

    binned_df = bin_for_ks_test(observed_df, profile_df)
    assert to_sorted_tuples(
        ks_against_profile(binned_df, profile_df), "feature", "n", "ks_statistic"
    ) == [
        (
            name,
            len(samples[name]),
            pytest.approx(compute_ks_statistic(samples[name]), abs=1e-12),
        )
        for name in sorted(samples)
    ]
    assert binned_df.filter("feature = 'higher'").distinct().count() < SAMPLE_SIZE / 4
