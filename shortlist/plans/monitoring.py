"""Baseline profiling, production snapshots, drift checks and data validation."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import TRAIN
from shortlist.functions.parsing import to_utc_date
from shortlist.operators import drift
from shortlist.operators.quality import missing_columns, validation_report
from shortlist.sources.files import HadoopFileSystem
from shortlist.sources.inputs import FlatTables, Inputs, create_small_df
from shortlist.sources.schemas import LOGGED_FEATURES, SCHEMAS
from shortlist.sources.workspace import Workspace

log = logging.getLogger(__name__)

PRODUCTION_ORIGIN = "production"
SNAPSHOT_OUTPUT = "production_snapshot"


def deduplicate_feature_log(
    feature_log: DataFrame, columns: Sequence[str], origin: str | None = None
) -> DataFrame:
    """Select ``row_id`` and ``columns`` from the feature log and drop duplicates, optionally filtering by origin."""
    filtered_df = (
        feature_log.filter(F.col("origin") == origin) if origin else feature_log
    )
    return filtered_df.select("row_id", *columns).distinct()


def ensure_profile(
    workspace: Workspace, feature_log: DataFrame, rebuild: bool = False
) -> DataFrame:
    """Return the JSON profile of the logged training features, building it if missing or if ``rebuild`` is set.

    An existing profile is reused by default because a changing baseline would mask drift.
    """
    table = workspace.table("baseline_profile")
    if table.exists() and not rebuild:
        return table.read()
    training_df = deduplicate_feature_log(feature_log, LOGGED_FEATURES, TRAIN)
    return table.write(
        drift.build_profile(drift.unpivot_features(training_df, LOGGED_FEATURES)),
        file_format="json",
    )


def baseline_profile(workspace: Workspace, inputs: Inputs) -> DataFrame:
    """Read the workspace's baseline profile, falling back to the manually maintained one in the data directory.

    Returns an empty DataFrame if neither exists.
    """
    profile_table = workspace.table("baseline_profile")
    return (
        profile_table.read()
        if profile_table.exists()
        else inputs.read_or_empty("baseline_profile")
    )


def publish_numerical_drift(
    workspace: Workspace, feature_log: DataFrame, profile: DataFrame
) -> DataFrame:
    """Run KS tests on the numerical production features and write their p-values.

    Logs a warning and returns an empty DataFrame if input data is missing.
    """
    features = drift.get_profiled_features(profile, LOGGED_FEATURES)[drift.NUMERICAL]
    observations = drift.unpivot_features(
        deduplicate_feature_log(feature_log, features, PRODUCTION_ORIGIN), features
    )
    results_df = drift.ks_against_profile(observations, profile)
    if feature_log.filter(F.col("origin") == PRODUCTION_ORIGIN).isEmpty():
        log.warning("There is no production data yet; skipping the drift check.")
        return results_df
    return (
        workspace.table("drift_p_values").write(results_df, file_format="json")
        if features
        else results_df
    )


def read_snapshot(workspace: Workspace) -> DataFrame:
    """Read the production snapshot, or return an empty DataFrame before the first load.

    Every drift job accepts the snapshot in place of the feature log.
    """
    path = workspace.path(SNAPSHOT_OUTPUT)
    schema = f"{SCHEMAS['feature_log']}, log_date date"
    if not HadoopFileSystem(workspace.spark, path).exists(path):
        return create_small_df(workspace.spark, [], schema)
    return workspace.spark.read.schema(schema).parquet(path)


def append_snapshot(workspace: Workspace, feature_log: DataFrame) -> None:
    """Append new production rows to the snapshot, partitioned by UTC date.

    Duplicate rows share a timestamp, so the anti-join only scans partitions within the batch's date range.
    """
    batch_df = feature_log.filter(F.col("origin") == PRODUCTION_ORIGIN).withColumn(
        "log_date", to_utc_date("logged_at")
    )
    min_date, max_date = batch_df.agg(F.min("log_date"), F.max("log_date")).first()
    existing_df = read_snapshot(workspace).filter(
        F.col("log_date").between(min_date, max_date)
    )
    new_df = batch_df.distinct().join(existing_df, "row_id", "left_anti")
    new_df.hint("rebalance", "log_date").write.mode("append").partitionBy(
        "log_date"
    ).parquet(workspace.path(SNAPSHOT_OUTPUT))


class ValidationError(ValueError):
    """Raised when input tables fail validation."""


@dataclass(frozen=True)
class Validation:
    """Validation result: the full report, the names of failed checks and the missing columns per table."""

    report: DataFrame
    failed_checks: Sequence[str]
    missing_columns: Mapping[str, Sequence[str]]

    @property
    def problems(self) -> list[str]:
        schema_errors = [
            f"{table} lacks {', '.join(columns)}"
            for table, columns in self.missing_columns.items()
        ]
        return [*schema_errors, *(f"{check} failed" for check in self.failed_checks)]

    def raise_if_failed(self) -> None:
        if self.problems:
            raise ValidationError("; ".join(self.problems))


def validate(workspace: Workspace, inputs: Inputs) -> Validation:
    """Run all validation checks without stopping on failure. Missing columns are read as null in the other checks."""
    missing_by_table = {
        name: missing_columns(inputs.read_as_stored(name), inputs.read(name).columns)
        for name in (*FlatTables._fields, "cv_vectors", "vaga_vectors")
    }
    report = workspace.table("validation_report").write(
        validation_report(inputs.flat(), inputs.vectors())
    )
    failed_checks = sorted(
        row.check_name for row in report.filter("NOT passed").collect()
    )
    return Validation(
        report,
        failed_checks,
        {name: columns for name, columns in missing_by_table.items() if columns},
    )
