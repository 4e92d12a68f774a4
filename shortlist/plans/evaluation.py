"""Evaluate model scores against labels and write the resulting metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import JOB_ID, LABEL, SPLIT, VAL
from shortlist.functions.parsing import is_finite
from shortlist.operators.merge import add_labels
from shortlist.operators.metrics import evaluate, classify_generalisation, mean_ndcg
from shortlist.operators.summaries import histogram
from shortlist.plans.releases import Release
from shortlist.sources.workspace import Workspace

log = logging.getLogger(__name__)

VALIDATION_SET, TEST_SET = DATASETS = ("validation", "test")
RUN_KEYS = ["model_type", "dataset"]
GROUP_KEYS = [*RUN_KEYS, JOB_ID]
METRICS_OUTPUT = "metrics"


def label_logged_scores(model_scores: DataFrame, status_scores: DataFrame) -> DataFrame:
    """Return the deduplicated finite logged scores, each with a ``label`` derived from its status."""
    labelled = add_labels(
        model_scores.filter(is_finite("score")), status_scores, "situacao", "label"
    )
    return labelled.select("score_id", *GROUP_KEYS, "label", "score").distinct()


def score_holdout_items(release: Release) -> DataFrame:
    """Score a release's validation and test rows with its saved ranker."""
    return release.ranker.score(release.held_out).select(
        F.lit(release.name).alias("model_type"),
        F.when(F.col(SPLIT) == VAL, VALIDATION_SET)
        .otherwise(TEST_SET)
        .alias("dataset"),
        JOB_ID,
        F.col(LABEL).alias("label"),
        "score",
    )


def assess_generalisation(items: DataFrame) -> DataFrame:
    """Compare validation and test NDCG@5 for each model that has both, and report whether it overfits."""
    pivoted = (
        mean_ndcg(items, RUN_KEYS, JOB_ID)
        .groupBy("model_type")
        .pivot("dataset", list(DATASETS))
        .max("ndcg")
        .dropna()
    )
    gaps = pivoted.selectExpr(
        "model_type",
        "validation AS val_ndcg",
        "test AS test_ndcg",
        "validation - test AS diff",
    )
    return gaps.withColumn("verdict", classify_generalisation(F.col("diff")))


def build_metric_histograms(report: DataFrame, bins: int = 30) -> DataFrame:
    """Build equal-width histograms of NDCG@5 and average precision from a per-job report."""
    values = report.unpivot(RUN_KEYS, ["ndcg_5", "map_score"], "metric", "value")
    decimal_values = values.withColumn("value", F.col("value").cast("decimal(12, 9)"))
    return histogram(
        decimal_values, [*RUN_KEYS, "metric"], "value", bins
    ).withColumnRenamed("n", "jobs")


def write_evaluation(
    workspace: Workspace,
    items: DataFrame,
    datasets: Sequence[str] | None = None,
    fingerprint: str | None = None,
) -> DataFrame:
    """Evaluate every model on the given ``datasets`` (all by default) and write the results as JSON.

    A dataset with no items is skipped with a warning.
    """
    selected = items.filter(F.col("dataset").isin(*datasets)) if datasets else items
    results = workspace.table(METRICS_OUTPUT).write(
        evaluate(selected, RUN_KEYS, JOB_ID), stamp=fingerprint, file_format="json"
    )
    expected = datasets or DATASETS
    found = (
        results.filter(F.col("dataset").isin(*expected))
        .agg(F.collect_set("dataset"))
        .first()[0]
    )
    for dataset in expected:
        if dataset not in found:
            log.warning(
                "There are no scores for dataset '%s'; going on without it.", dataset
            )
    return results
