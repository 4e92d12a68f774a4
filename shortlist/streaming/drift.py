"""Streaming drift detection on the production feature log."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.operators import drift
from shortlist.plans.monitoring import PRODUCTION_ORIGIN
from shortlist.session import materialize
from shortlist.sources.schemas import LOGGED_FEATURES
from shortlist.sources.workspace import Workspace
from shortlist.streaming.runner import once_per_id, start

log = logging.getLogger(__name__)

LATEST_DRIFT = "latest_drift"
RESULT_SCHEMA = "feature string, test_type string, n bigint, statistic double, p_value double, status string"
_VALUE_COUNTS = "production_value_counts"


def check_drift(workspace: Workspace, profile_df: DataFrame) -> None:
    """Run drift tests on the accumulated production value counts and write the result for each feature.

    Missing input logs a warning instead of raising.
    """
    features_by_kind = drift.get_profiled_features(profile_df, LOGGED_FEATURES)
    counts_table = workspace.table(_VALUE_COUNTS)
    if not counts_table.exists() or (counts_df := counts_table.read()).isEmpty():
        log.warning("There is no production data yet; skipping the drift check.")
    elif any(features_by_kind.values()):
        numerical_df, categorical_df = (
            counts_df.filter(F.col("feature").isin(features_by_kind[kind]))
            for kind in (drift.NUMERICAL, drift.CATEGORICAL)
        )
        workspace.table(LATEST_DRIFT).write(
            drift.run_profile_tests(
                drift.bin_for_ks_test(numerical_df, profile_df),
                categorical_df,
                profile_df,
            )
        )


def start_drift_monitor(
    workspace: Workspace,
    feature_log_df: DataFrame,
    read_profile: Callable[[], DataFrame],
    interval: str | None = "60 seconds",
    max_delay: str | None = None,
) -> StreamingQuery:
    """Start a query that checks for drift after each micro-batch, reloading the baseline profile each time.

    Both tests need only value counts, so each batch appends its own counts and the log is read just once. A check
    scans the counts and sorts only the values near each feature's maximum CDF difference (the KS statistic).
    """
    counts_table = workspace.table(_VALUE_COUNTS)

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        counts_table.append(
            materialize(
                drift.aggregate_observations(
                    drift.unpivot_features(batch_df, LOGGED_FEATURES)
                )
            ),
            stamp,
        )
        if counts_table.pending_changes() >= counts_table.MAX_CHANGES:
            counts_table.write(
                drift.aggregate_observations(counts_table.read()), stamp=stamp
            )
        check_drift(workspace, read_profile())

    production_df = once_per_id(
        feature_log_df.filter(F.col("origin") == PRODUCTION_ORIGIN),
        "row_id",
        "logged_at",
        max_delay,
    )
    return start(workspace, LATEST_DRIFT, production_df, process_batch, interval)
