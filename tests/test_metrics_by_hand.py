"""Tests for ranking metrics and summary statistics against hand-computed values.

The DCG discounts for ranks 1 to 5 are 1, 0.63093, 0.5, 0.43068 and 0.38685.
"""

import pytest

from shortlist.operators.metrics import average_precision, ndcg
from shortlist.operators.pairs import compute_lambdarank_gradients, add_ideal_dcg
from shortlist.operators.telemetry import build_latency_histograms
from shortlist.sources.inputs import create_small_df
from tests.support import at, to_sorted_tuples


def items(spark, **groups):
    rows = [
        (job, item_id, *pair)
        for job, pairs in groups.items()
        for item_id, pair in enumerate(pairs)
    ]
    return create_small_df(spark, rows, "job string, item int, label int, score double")


def about(*rows):
    return [pytest.approx(row, abs=1e-5) for row in rows]


def test_ndcg_averages_labels_of_tied_scores(spark):
    tied = [(0, 0.9), (3, 0.5), (1, 0.5)]
    tied_across_cutoff = [(0, 9.0), (0, 8.0), (0, 7.0), (0, 6.0), (4, 1.0), (0, 1.0)]
    result_df = ndcg(
        items(spark, a=tied, b=tied_across_cutoff, c=[(2, 0.1), (2, 0.2)]), ["job"]
    )
    # a: DCG = 2 * (0.63093 + 0.5), ideal DCG = 3 + 0.63093. b: DCG = 2 * 0.38685, ideal DCG = 4.
    assert to_sorted_tuples(
        result_df.filter("valid"), "job", "dcg_5", "ideal_dcg_5", "ndcg_5"
    ) == about(("a", 2.26186, 3.63093, 0.62294), ("b", 0.77371, 4, 0.19343))


def test_average_precision_treats_tied_scores_as_one_threshold(spark):
    result_df = average_precision(
        items(
            spark, a=[(2, 0.9), (0, 0.5), (1, 0.5), (0, 0.2), (5, 0.1)], b=[(0, 1.0)]
        ),
        ["job"],
    )
    assert to_sorted_tuples(result_df, "job", "average_precision") == about(
        ("a", (1 + 2 / 3 + 3 / 5) / 3)
    )


def test_lambdarank_gradients(spark):
    valid_df = add_ideal_dcg(
        items(spark, a=[(0, 1.0), (2, 0.0), (1, 0.0)], b=[(1, 0.0), (1, 1.0)]),
        ["job"],
        "item",
    )
    # Pair (1, 0): rho 0.73106, delta 3 * 0.36907 / 3.63093 = 0.30494. Pair (2, 0): rho 0.73106, delta 0.13771.
    # Pair (1, 2): rho 0.5, delta 2 * 0.13093 / 3.63093 = 0.07212. Each pair lists the more relevant item first.
    assert to_sorted_tuples(
        compute_lambdarank_gradients(valid_df, ["job"], "item")
    ) == about(
        ("a", 0, 0, 0.32360, 0.08703),
        ("a", 1, 0.25899, 0, 0.07798),
        ("a", 2, 0.10067, 0.03606, 0.04510),
    )


def test_histogram_quantiles_interpolate_within_bucket(spark):
    rows = [(at(0), "/", seconds) for seconds in [0.004] * 4 + [0.2] * 4 + [0.3] * 2]
    requests_df = create_small_df(
        spark, rows, "requested_at timestamp, endpoint string, duration_seconds double"
    )
    # Rank 5 of 10 is the first of 4 values in the 0.1-0.25 bucket. Ranks 9.5 and 9.9 fall in 0.25-0.5 (2 values).
    assert to_sorted_tuples(
        build_latency_histograms(requests_df, []), "n", "p50", "p95", "p99"
    ) == about((10, 0.1375, 0.4375, 0.4875))
