"""Queries that merge, embed, label and split applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import (
    CANDIDATE_ID,
    JOB_ID,
    LABEL,
    APPLICATION_KEY,
    SEED,
    SPLIT,
    TRAIN,
    VAL,
)
from shortlist.models.sentence_encoder import load_onnx_encoder, extract_model_files
from shortlist.operators.embedding import (
    HASHING_ENCODER,
    TEXT_AND_VECTOR_COLUMNS,
    Encoder,
    embed_entities,
)
from shortlist.operators.merge import (
    MERGED_COLUMNS,
    get_matched_pairs,
    merge_tables,
    add_labels,
)
from shortlist.operators.ordering import deterministic_sample
from shortlist.operators.pairs import sample_negatives
from shortlist.operators.splits import (
    filter_splits,
    compute_split_overlap,
    assign_hash_split,
    add_job_stats,
    add_training_weights,
)
from shortlist.operators.summaries import label_shares
from shortlist.plans import dataset
from shortlist.plans.features import merge_and_split_applications
from shortlist.sources.inputs import Inputs
from shortlist.sources.workspace import Workspace


def _get_labelled_splits(inputs: Inputs) -> DataFrame:
    """Return the key columns, split and label of each merged application."""
    return add_labels(
        merge_and_split_applications(inputs.flat()), inputs.read("status_scores")
    ).select(*APPLICATION_KEY, SPLIT, LABEL)


def merge_applications(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join applications to their jobs and candidates, and write the deduplicated wide table."""
    merged = merge_tables(Inputs(spark, data_dir).flat())
    return (
        Workspace(spark, work_dir).table("merged").write(merged).select(MERGED_COLUMNS)
    )


def label_applications(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the merged applications with a relevance label (0 to 5) derived from the application status."""
    inputs = Inputs(spark, data_dir)
    merged = merge_tables(inputs.flat())
    status_scores = inputs.read("status_scores")
    labelled = dataset.write_labelled(
        Workspace(spark, work_dir), "labelled", merged, status_scores
    )
    return labelled.select(*APPLICATION_KEY, "situacao_candidato", LABEL)


def embed_application_texts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoder: Encoder = HASHING_ENCODER,
) -> DataFrame:
    """Write each application's job text and CV with their embeddings, reusing the output if it already exists."""
    embedded = dataset.write_embedded(
        Workspace(spark, work_dir), Inputs(spark, data_dir), encoder
    )
    return embedded.select(*APPLICATION_KEY, *TEXT_AND_VECTOR_COLUMNS)


def embed_with_pretrained_encoder(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Embed each job text and CV with a pretrained ONNX sentence encoder, and write the vectors.

    The model is loaded from ``model_dir`` if given, otherwise from the ``encoder_files`` table.
    """
    inputs = Inputs(spark, data_dir)
    encoder = load_onnx_encoder(spark, model_dir or extract_model_files(inputs))
    vectors = embed_entities(inputs.read("vagas"), inputs.read("applicants"), encoder)
    return (
        Workspace(spark, work_dir)
        .table("text_vectors")
        .write(vectors, partition_by=["entity"])
    )


def build_rank_ready(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoder: Encoder = HASHING_ENCODER,
) -> DataFrame:
    """Build the labelled, embedded table from the raw exports in resumable stages."""
    rank_ready_df = dataset.build_rank_ready(
        Workspace(spark, work_dir), Inputs(spark, data_dir), encoder
    )
    return rank_ready_df.select(
        *APPLICATION_KEY,
        "nome_candidato",
        "cliente",
        "vaga_sap",
        "situacao_candidato",
        *TEXT_AND_VECTOR_COLUMNS,
        LABEL,
    )


def backfill_cv_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoder: Encoder = HASHING_ENCODER,
) -> DataFrame:
    """Encode CVs with a missing or invalid vector, leaving all other vectors unchanged."""
    inputs = Inputs(spark, data_dir)
    applicants = inputs.read("applicants")
    vectors = inputs.read("cv_vectors")
    return dataset.backfill_cv_vectors(
        Workspace(spark, work_dir), applicants, vectors, encoder
    )


def split_by_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split jobs exactly 80/10/10, write the applications partitioned by split, and return their count per job."""
    applications = merge_and_split_applications(Inputs(spark, data_dir).flat())
    splits_df = (
        Workspace(spark, work_dir)
        .table("splits")
        .write(applications, partition_by=[SPLIT])
    )
    return splits_df.groupBy(JOB_ID, SPLIT).agg(F.count("*").alias("applications"))


def split_by_job_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split jobs roughly 80/10/10 by hashing the job ID, so assignments stay stable as the data grows."""
    jobs = (
        merge_tables(Inputs(spark, data_dir).flat())
        .groupBy(JOB_ID)
        .agg(F.count("*").alias("applications"))
    )
    return jobs.withColumn(SPLIT, assign_hash_split())


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs, candidates and clients shared between splits. Job overlap should be zero."""
    applications = merge_and_split_applications(Inputs(spark, data_dir).flat())
    return compute_split_overlap(
        applications, {"job": JOB_ID, "candidate": CANDIDATE_ID, "cliente": "cliente"}
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution of each split."""
    return label_shares(_get_labelled_splits(Inputs(spark, data_dir)), [SPLIT], LABEL)


def training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group and class weights so that large jobs and frequent labels do not dominate training."""
    return add_training_weights(
        filter_splits(_get_labelled_splits(Inputs(spark, data_dir)), TRAIN).drop(SPLIT)
    )


def final_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the training and validation splits, adding each job's size and whether it is a valid ranking group."""
    return add_job_stats(
        filter_splits(_get_labelled_splits(Inputs(spark, data_dir)), TRAIN, VAL)
    )


def sample_rank_pairs(
    spark: SparkSession, data_dir: str, partners: int = 10
) -> DataFrame:
    """Build weighted training pairs by sampling lower-labelled negatives from the same job for each candidate."""
    inputs = Inputs(spark, data_dir)
    labelled = add_labels(merge_tables(inputs.flat()), inputs.read("status_scores"))
    return sample_negatives(
        labelled.groupBy(*APPLICATION_KEY).agg(F.max(LABEL).alias(LABEL)),
        JOB_ID,
        CANDIDATE_ID,
        LABEL,
        partners,
    )


def sample_applications(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of applications for spot checks."""
    pairs = get_matched_pairs(Inputs(spark, data_dir).flat()).selectExpr(
        *APPLICATION_KEY, "titulo_vaga", "nome_candidato_1 AS nome"
    )
    return deterministic_sample(pairs, APPLICATION_KEY, size, seed).select(
        "sample_no", *pairs.columns
    )
