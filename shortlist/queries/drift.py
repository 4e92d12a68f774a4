"""Queries that detect feature drift between training and production data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlist.domain import JOB_ID, TEST, TRAIN
from shortlist.functions.parsing import to_utc_date
from shortlist.operators import drift
from shortlist.operators.feature_drift import feature_drift
from shortlist.operators.splits import filter_splits
from shortlist.plans import monitoring
from shortlist.plans.features import (
    MODEL_INPUT,
    TrainingCorpus,
    model_input,
    read_model_input,
)
from shortlist.plans.monitoring import PRODUCTION_ORIGIN, deduplicate_feature_log
from shortlist.plans.releases import RANKER, Release, training_profile
from shortlist.plans.serving import scored_input
from shortlist.session import materialize
from shortlist.sources.inputs import Inputs
from shortlist.sources.schemas import LOGGED_FEATURES
from shortlist.sources.workspace import Workspace


def _load_observations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = deduplicate_feature_log(
        Inputs(spark, data_dir).read("feature_log"), ["origin", *LOGGED_FEATURES]
    )
    return drift.unpivot_features(log_df, LOGGED_FEATURES, ["origin"])


def build_reference_profile(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build the drift baseline from logged training features, reusing an existing profile unless ``rebuild`` is set."""
    return monitoring.ensure_profile(
        Workspace(spark, work_dir), Inputs(spark, data_dir).read("feature_log"), rebuild
    )


def drift_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    from_snapshot: bool = False,
) -> DataFrame:
    """Run a KS test on each numerical production feature against the baseline profile, and write the p-values."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    log_df = (
        monitoring.read_snapshot(workspace)
        if from_snapshot
        else inputs.read_or_empty("feature_log")
    )
    return monitoring.publish_numerical_drift(
        workspace, log_df, monitoring.baseline_profile(workspace, inputs)
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on each categorical production feature against its baseline proportions."""
    inputs = Inputs(spark, data_dir)
    profile = inputs.read("baseline_profile")
    features = drift.get_profiled_features(profile, LOGGED_FEATURES)[drift.CATEGORICAL]
    production_df = deduplicate_feature_log(
        inputs.read("feature_log"), features, PRODUCTION_ORIGIN
    )
    return drift.chi_square_against_profile(
        drift.unpivot_features(production_df, features), profile
    )


def drift_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KS and chi-square tests on each job's production rows, and list the drifted features."""
    inputs = Inputs(spark, data_dir)
    production_df = deduplicate_feature_log(
        inputs.read("feature_log"), [JOB_ID, *LOGGED_FEATURES], PRODUCTION_ORIGIN
    )
    results_df = drift.check_against_profile(
        production_df, LOGGED_FEATURES, inputs.read("baseline_profile"), [JOB_ID]
    )
    return drift.summarize_drift_by_group(production_df, results_df, JOB_ID)


def drift_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's drift status by UTC date, with the minimum p-value for each date."""
    inputs = Inputs(spark, data_dir)
    log_df = inputs.read("feature_log").withColumn("log_date", to_utc_date("logged_at"))
    production_df = deduplicate_feature_log(
        log_df, ["log_date", *LOGGED_FEATURES], PRODUCTION_ORIGIN
    )
    results_df = drift.check_against_profile(
        production_df, LOGGED_FEATURES, inputs.read("baseline_profile"), ["log_date"]
    )
    min_p_value = (
        F.min("p_value").over(Window.partitionBy("log_date")).alias("day_min_p_value")
    )
    return results_df.select(
        "log_date", "feature", "test_type", "p_value", min_p_value, "status"
    )


def drift_ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's production and training values using the exact two-sample KS statistic."""
    return drift.ks_two_sample(
        _load_observations_by_origin(spark, data_dir),
        "origin",
        TRAIN,
        PRODUCTION_ORIGIN,
    )


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's two-sample KS statistic from sketches. Intended for high-cardinality features."""
    return drift.approx_ks_two_sample(
        _load_observations_by_origin(spark, data_dir),
        "origin",
        TRAIN,
        PRODUCTION_ORIGIN,
    )


def model_feature_drift(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    from_snapshot: bool = False,
    model: str = RANKER,
) -> DataFrame:
    """Check all of a ranker's features for drift against their training profile.

    Uses the rows the model has scored if ``from_snapshot`` is set, otherwise its test split. A saved model is never
    modified. If no model has been trained yet, the test split of the model input can still be checked.
    """
    workspace = Workspace.for_models(spark, data_dir, work_dir)
    if from_snapshot or workspace.output(model).exists():
        release = Release(workspace, model)
        features_df = (
            scored_input(workspace, release)
            if from_snapshot
            else filter_splits(release.held_out, TEST)
        )
        return feature_drift(materialize(features_df), release.profile)
    if not workspace.table(MODEL_INPUT).exists():
        model_input(workspace, TrainingCorpus.from_tables(Inputs(spark, data_dir)))
    return feature_drift(read_model_input(workspace, TEST), training_profile(workspace))


def coerce_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the logged string features to numbers, and report how many values fail to parse for each feature."""
    return drift.build_coercion_report(
        _load_observations_by_origin(spark, data_dir), ["origin"]
    )


def append_production_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new production rows to the date-partitioned snapshot, and return summary statistics per date."""
    workspace = Workspace(spark, work_dir)
    monitoring.append_snapshot(workspace, Inputs(spark, data_dir).read("feature_log"))
    grouped_by_date = monitoring.read_snapshot(workspace).groupBy("log_date")
    return grouped_by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(JOB_ID).alias("jobs"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
