"""Feature engineering queries for the ranking models, from individual steps to the full model input."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import (
    PCA_COMPONENTS,
    JOB_ID,
    LABEL,
    APPLICATION_KEY,
    SPLIT,
    TRAIN,
    EMBEDDING_JOIN_KEYS,
)
from shortlist.functions.text import clean_area
from shortlist.models.encoders import feature_names, count_features
from shortlist.models.onehot import fit_vocabulary, count_slots, add_slot_indices
from shortlist.models.scaling import fit_scaler, standardise
from shortlist.operators.merge import get_matched_pairs, merge_tables
from shortlist.operators.preparation import (
    CATEGORICAL_FEATURES,
    ORDINAL_SCALES,
    PASSTHROUGH_FEATURES,
    fill_missing,
    prepare,
    add_area_features,
    encode_levels,
)
from shortlist.operators.splits import filter_splits
from shortlist.operators.summaries import ranked_value_counts
from shortlist.plans.features import (
    TrainingCorpus,
    ensure_encoders,
    model_input,
    serving_set,
    merge_and_split_applications,
)
from shortlist.session import materialize, stage
from shortlist.sources.inputs import Inputs
from shortlist.sources.workspace import Workspace

_NUMERIC_FEATURES = (*ORDINAL_SCALES, *PASSTHROUGH_FEATURES)


def _load_categorical_features(inputs: Inputs) -> DataFrame:
    return add_area_features(
        fill_missing(merge_and_split_applications(inputs.flat()))
    ).select(*APPLICATION_KEY, SPLIT, *CATEGORICAL_FEATURES)


def _load_prepared_features(inputs: Inputs) -> DataFrame:
    return prepare(
        merge_and_split_applications(inputs.flat()), inputs.read("level_orders")
    )


def _fit_training_vocabulary(features_df: DataFrame) -> DataFrame:
    return fit_vocabulary(filter_splits(features_df, TRAIN), CATEGORICAL_FEATURES)


def area_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the string similarity (0 to 100) between each candidate's work area and the job's."""
    scored_df = add_area_features(
        fill_missing(get_matched_pairs(Inputs(spark, data_dir).flat()))
    )
    return scored_df.selectExpr(
        *APPLICATION_KEY, "candidato_area_atuacao AS candidate_area", "area_similarity"
    )


def area_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by cleaned job area and by cleaned candidate area, with proportions and ranks."""
    areas_df = merge_tables(Inputs(spark, data_dir).flat()).select(
        clean_area("vaga_areas_atuacao").alias("job"),
        clean_area("candidato_area_atuacao").alias("candidate"),
    )
    return ranked_value_counts(
        areas_df.unpivot([], areas_df.columns, "side", "area"), ["side"], "area"
    )


def ordinal_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the seniority, education and English levels of candidates and jobs."""
    inputs = Inputs(spark, data_dir)
    return encode_levels(
        get_matched_pairs(inputs.flat()), inputs.read("level_orders")
    ).select(*APPLICATION_KEY, *ORDINAL_SCALES)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the row-level preprocessing shared by training and scoring."""
    inputs = Inputs(spark, data_dir)
    return prepare(merge_tables(inputs.flat()), inputs.read("level_orders")).select(
        *APPLICATION_KEY,
        "nome_candidato",
        "cliente",
        "recrutador",
        "candidato_area_atuacao",
        "vaga_areas_atuacao_clean",
        "area_similarity",
        "vaga_sap",
        *ORDINAL_SCALES,
    )


def onehot_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the one-hot vocabulary on the training split and save it. A column's infrequent categories share one slot."""
    return (
        Workspace(spark, work_dir)
        .table("vocabulary")
        .write(
            _fit_training_vocabulary(
                _load_categorical_features(Inputs(spark, data_dir))
            )
        )
    )


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three one-hot slot indices for each application. Categories unseen in training map to null."""
    categorical_df = materialize(_load_categorical_features(Inputs(spark, data_dir)))
    return add_slot_indices(
        categorical_df,
        stage(_fit_training_vocabulary(categorical_df)),
        CATEGORICAL_FEATURES,
    ).selectExpr(
        *APPLICATION_KEY,
        SPLIT,
        "cliente_slot",
        "recrutador_slot",
        "vaga_areas_atuacao_clean_slot AS area_slot",
    )


def standardize_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Standardise the scalar numeric features using the training mean and standard deviation, and save both."""
    features_df = materialize(
        _load_prepared_features(Inputs(spark, data_dir)).select(
            *APPLICATION_KEY, SPLIT, *_NUMERIC_FEATURES
        )
    )
    scaler_params = fit_scaler(filter_splits(features_df, TRAIN), _NUMERIC_FEATURES)
    Workspace(spark, work_dir).document("feature_scales").write(scaler_params)
    return standardise(features_df, scaler_params)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature name and block for each index of the feature vector."""
    vocabulary_df = materialize(
        _fit_training_vocabulary(_load_categorical_features(Inputs(spark, data_dir)))
    )
    return feature_names(
        vocabulary_df, count_slots(vocabulary_df, CATEGORICAL_FEATURES)
    )


def model_input_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and sparsity of each split's feature matrix, counting all PCA components as non-zero."""
    features_df = materialize(
        _load_prepared_features(Inputs(spark, data_dir)).select(
            JOB_ID, SPLIT, *_NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        )
    )
    vocabulary_df = stage(_fit_training_vocabulary(features_df))
    non_zero_conditions = [f"{name} != 0" for name in _NUMERIC_FEATURES] + [
        f"{name}_slot IS NOT NULL" for name in CATEGORICAL_FEATURES
    ]
    non_zeros_per_row = " + ".join(
        [
            *(f"int({condition})" for condition in non_zero_conditions),
            str(len(EMBEDDING_JOIN_KEYS) * PCA_COMPONENTS),
        ]
    )
    return (
        add_slot_indices(features_df, vocabulary_df, CATEGORICAL_FEATURES)
        .groupBy(SPLIT)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(JOB_ID).alias("group_count"),
            F.lit(
                count_features(count_slots(vocabulary_df, CATEGORICAL_FEATURES))
            ).alias("width"),
            F.expr(f"sum({non_zeros_per_row}) AS non_zeros"),
        )
        .withColumn("sparsity", F.expr("1 - non_zeros / (row_count * width)"))
    )


def build_model_input(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit all encoders on the training split, save them, and write the feature vectors and labels for every split."""
    model_input_df = model_input(
        Workspace(spark, work_dir), TrainingCorpus.from_tables(Inputs(spark, data_dir))
    )
    dense_df = model_input_df.withColumn("features", vector_to_array(F.col("features")))
    return dense_df.selectExpr(
        *APPLICATION_KEY, SPLIT, LABEL, "size(features) AS width", "features"
    )


def export_serving_set(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the raw test-split applications and the fitted encoders used by the ranking service."""
    workspace = Workspace(spark, work_dir)
    corpus = TrainingCorpus.from_tables(Inputs(spark, data_dir))
    ensure_encoders(workspace, corpus)
    serving_df = serving_set(workspace, corpus)
    return serving_df.select(
        *APPLICATION_KEY,
        "nome_candidato",
        "cliente",
        "recrutador",
        "situacao_candidato",
        LABEL,
        *EMBEDDING_JOIN_KEYS,
    )
