"""PCA and cosine similarity queries over the stored CV and job embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import (
    CANDIDATE_ID,
    PCA_COMPONENTS,
    JOB_ID,
    LABEL,
    MISSING_NUMBER,
    APPLICATION_KEY,
    SPLIT,
    TRAIN,
    EMBEDDING_JOIN_KEYS,
    EMBEDDING_DIM,
)
from shortlist.functions.vectors import (
    cosine,
    is_valid_vector,
    compress_vector,
    vector_to_columns,
)
from shortlist.models.pca import PrincipalAxes, fit_application_pca, project
from shortlist.operators.joins import SkewJoiner
from shortlist.operators.merge import get_matched_pairs, add_labels, join_vectors
from shortlist.operators.metrics import mean_ndcg
from shortlist.operators.splits import filter_splits
from shortlist.plans.features import merge_and_split_applications
from shortlist.session import materialize
from shortlist.sources.inputs import Inputs, create_small_df
from shortlist.sources.workspace import Workspace


def _fit_training_pca(inputs: Inputs) -> dict[str, PrincipalAxes]:
    return fit_application_pca(
        materialize(
            filter_splits(merge_and_split_applications(inputs.flat()), TRAIN).select(
                *APPLICATION_KEY
            )
        ),
        inputs.vectors(),
    )


def _with_cosine_similarity(
    applications_df: DataFrame, inputs: Inputs, skew_joiner: SkewJoiner
) -> DataFrame:
    compressed_vectors = {
        name: df.withColumn(name, compress_vector(name))
        for name, df in inputs.vectors().items()
    }
    return join_vectors(applications_df, compressed_vectors, skew_joiner).withColumn(
        "cosine", cosine("emb_cv", "emb_vaga", are_packed=True)
    )


def pca_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit PCA on the training embeddings, save the principal axes, and report the explained variance per component."""
    pca_models = _fit_training_pca(Inputs(spark, data_dir))
    Workspace(spark, work_dir).document("principal_axes").write(
        {name: pca.to_json() for name, pca in pca_models.items()}
    )
    rows = [
        (name, component, pca.n, *pca.explained(component))
        for name, pca in pca_models.items()
        for component in range(PCA_COMPONENTS)
    ]
    return create_small_df(
        spark,
        rows,
        "vector_name string, component int, n bigint, explained_variance double, explained_ratio double",
    )


def pca_variance_cutoff(
    spark: SparkSession, data_dir: str, share: float = 0.95
) -> DataFrame:
    """Find how many principal components explain ``share`` (95% by default) of each embedding column's variance."""
    rows = []
    for name, pca in _fit_training_pca(Inputs(spark, data_dir)).items():
        if pca.variances.any():
            num_components = pca.components_for(share)
            rows.append(
                (
                    name,
                    pca.variances.sum(),
                    num_components,
                    pca.kept_share(num_components),
                    pca.kept_share(PCA_COMPONENTS),
                )
            )
    return create_small_df(
        spark,
        rows,
        "vector_name string, total_variance double, components int, kept_ratio double, ratio_at_75 double",
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each application's CV and job embeddings onto 75 principal components fitted on the training split."""
    inputs = Inputs(spark, data_dir)
    pca_models = _fit_training_pca(inputs)
    projected_vectors = {
        name: df.select(
            EMBEDDING_JOIN_KEYS[name],
            is_valid_vector(name).alias(f"{name}_usable"),
            project(name, pca_models.get(name)).alias(f"{name}_pca"),
        )
        for name, df in inputs.vectors().items()
    }
    skew_joiner = SkewJoiner(inputs.read("prospects"))
    return join_vectors(
        get_matched_pairs(inputs.flat(), skew_joiner), projected_vectors, skew_joiner
    ).selectExpr(
        *APPLICATION_KEY,
        "emb_cv_usable IS TRUE AS cv_usable",
        "emb_vaga_usable IS TRUE AS vaga_usable",
        "emb_cv_pca",
        "emb_vaga_pca",
    )


def cv_vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each CV embedding into one column per dimension, for tools that do not support arrays."""
    return (
        Inputs(spark, data_dir)
        .read("cv_vectors")
        .select(CANDIDATE_ID, *vector_to_columns("emb_cv", EMBEDDING_DIM))
    )


def cv_job_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between the CV and job embeddings of each application."""
    inputs = Inputs(spark, data_dir)
    skew_joiner = SkewJoiner(inputs.read("prospects"))
    return _with_cosine_similarity(
        get_matched_pairs(inputs.flat(), skew_joiner), inputs, skew_joiner
    ).select(*APPLICATION_KEY, "cosine")


def cosine_baseline_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG for the two baselines a model must beat: cosine similarity ranking and a constant score."""
    inputs = Inputs(spark, data_dir)
    skew_joiner = SkewJoiner(inputs.read("prospects"))
    labelled_df = add_labels(
        merge_and_split_applications(inputs.flat(), skew_joiner),
        inputs.read("status_scores"),
    )
    similarity_expr = f"coalesce(round(cosine, 6), {MISSING_NUMBER})"
    scored_df = _with_cosine_similarity(labelled_df, inputs, skew_joiner).selectExpr(
        SPLIT,
        JOB_ID,
        f"{LABEL} AS label",
        f"stack(2, true, {similarity_expr}, false, 0D) AS (by_cosine, score)",
    )
    return (
        mean_ndcg(scored_df, [SPLIT, "by_cosine"], JOB_ID)
        .groupBy(SPLIT, "total_groups", "valid_groups")
        .agg(
            F.max_by("ndcg", "by_cosine").alias("cosine_ndcg"),
            F.min_by("ndcg", "by_cosine").alias("flat_ndcg"),
        )
    )
