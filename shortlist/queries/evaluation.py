"""Queries that evaluate each model's ranking quality from its logged scores on held-out jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import JOB_ID
from shortlist.functions.parsing import is_finite
from shortlist.operators import metrics, pairs, summaries
from shortlist.operators.ordering import add_row_numbers, top_n
from shortlist.plans.evaluation import (
    GROUP_KEYS,
    RUN_KEYS,
    assess_generalisation,
    label_logged_scores,
    build_metric_histograms,
    write_evaluation,
)
from shortlist.session import materialize
from shortlist.sources.inputs import Inputs
from shortlist.sources.workspace import Workspace

_LABEL_GROUP_KEYS = [*RUN_KEYS, "label"]


def _load_scored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return label_logged_scores(
        inputs.read("model_scores"), inputs.read("status_scores")
    )


def _compute_rounded_ndcg(items: DataFrame) -> DataFrame:
    """Return group statistics and NDCG@5 per valid job, rounding NDCG so floating-point error does not break ties."""
    job_metrics = metrics.compute_group_stats(items, GROUP_KEYS).join(
        metrics.ndcg(items, GROUP_KEYS), GROUP_KEYS
    )
    return job_metrics.withColumn("ndcg_5", F.round("ndcg_5", 9))


def evaluate_ranker(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Write each model's mean NDCG@5 and mean average precision for 'validation', 'test' or both (the default)."""
    return write_evaluation(
        Workspace(spark, work_dir),
        _load_scored_items(spark, data_dir),
        [dataset] if dataset else None,
    )


def generalisation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's validation and test NDCG@5 to detect overfitting."""
    return assess_generalisation(_load_scored_items(spark, data_dir))


def ndcg_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@5 per job, averaging labels across tied scores."""
    valid_df = metrics.ndcg(_load_scored_items(spark, data_dir), GROUP_KEYS).filter(
        "valid"
    )
    return valid_df.selectExpr(
        *GROUP_KEYS, "dcg_5 AS dcg", "ideal_dcg_5 AS ideal_dcg", "ndcg_5 AS ndcg"
    )


def average_precision_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision over each job's full ranking, treating tied scores as a single threshold."""
    return (
        metrics.average_precision(_load_scored_items(spark, data_dir), GROUP_KEYS)
        .filter("labels_differ")
        .drop("labels_differ")
    )


def precision_recall_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's precision-recall curve over descending score thresholds."""
    curve = metrics.precision_recall_curve(
        _load_scored_items(spark, data_dir), GROUP_KEYS
    )
    return curve.select(
        *GROUP_KEYS, "score", "retrieved", "hits", "precision", "recall"
    )


def ranking_metrics_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean NDCG@k and MAP@k for k = 3, 5 and 10."""
    return metrics.metrics_at_cutoffs(
        _load_scored_items(spark, data_dir), RUN_KEYS, JOB_ID, tiebreak="score_id"
    )


def rank_in_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scored application within its job, by score and by label."""
    ranked = metrics.add_score_and_ideal_ranks(
        _load_scored_items(spark, data_dir), GROUP_KEYS, "score_id"
    )
    return ranked.select(
        "score_id", *GROUP_KEYS, "label", "score_rank", "ideal_rank", "group_size"
    )


def rank_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concordant, discordant and tied pairs of differently labelled candidates per model and job."""
    relevance_levels = (
        Inputs(spark, data_dir)
        .read("status_scores")
        .agg(F.collect_set("relevance"))
        .first()[0]
    )
    return pairs.count_concordant_pairs(
        _load_scored_items(spark, data_dir), GROUP_KEYS, [0, *relevance_levels]
    )


def lambda_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's LambdaRank gradient for NDCG@5 from its logged score."""
    items = pairs.add_ideal_dcg(
        materialize(_load_scored_items(spark, data_dir)), GROUP_KEYS, "score_id"
    )
    ranked = materialize(
        add_row_numbers(items, GROUP_KEYS, [F.desc("score"), "score_id"])
    )
    gradients = pairs.compute_lambdarank_gradients(
        ranked.select(items.columns), GROUP_KEYS, "score_id"
    )
    return gradients.join(ranked.select("score_id", "rank"), "score_id").selectExpr(
        "score_id", *GROUP_KEYS, "int(rank) AS rank", "push_up", "push_down", "hessian"
    )


def job_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranking metrics and score statistics per job for error analysis."""
    return metrics.build_group_report(_load_scored_items(spark, data_dir), GROUP_KEYS)


def job_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per-job metrics: mean, standard deviation, correlation and the proportion of poorly ranked jobs."""
    return metrics.summarize_report(job_ranking_report(spark, data_dir), RUN_KEYS)


def worst_jobs(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` jobs with the lowest NDCG@5 for each model and dataset."""
    worst_df = top_n(
        _compute_rounded_ndcg(_load_scored_items(spark, data_dir)),
        RUN_KEYS,
        ["ndcg_5", JOB_ID],
        count,
    )
    return worst_df.select(*RUN_KEYS, "rank", JOB_ID, "ndcg_5", "group_size")


def job_metric_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms of per-job NDCG@5 and average precision."""
    return build_metric_histograms(job_ranking_report(spark, data_dir), bins)


def ndcg_box_by_max_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of NDCG@5, grouping jobs by their maximum relevance label."""
    return summaries.box_plot(
        _compute_rounded_ndcg(_load_scored_items(spark, data_dir)),
        [*RUN_KEYS, "max_relevance"],
        "ndcg_5",
    )


def score_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the predicted score for each true label."""
    return summaries.moments(
        _load_scored_items(spark, data_dir), _LABEL_GROUP_KEYS, "score"
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of each model's predicted scores."""
    scores = Inputs(spark, data_dir).read("model_scores").filter(is_finite("score"))
    counts = summaries.histogram(
        scores.select("score_id", *RUN_KEYS, "score").distinct(),
        RUN_KEYS,
        "score",
        bins,
    )
    return counts.withColumns(
        {edge: F.round(edge, 9) for edge in ("bin_low", "bin_high")}
    )


def score_box_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the predicted score for each true label."""
    return summaries.box_plot(
        _load_scored_items(spark, data_dir), _LABEL_GROUP_KEYS, "score"
    )


def score_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the score quartiles per true label in a single pass. Use when exact quartiles are too expensive."""
    return summaries.approximate_quantiles(
        _load_scored_items(spark, data_dir),
        _LABEL_GROUP_KEYS,
        "score",
        summaries.QUARTILES,
    )
