"""Fitted encoders that transform merged application rows into feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import (
    PCA_COMPONENTS,
    MISSING_NUMBER,
    APPLICATION_KEY,
    EMBEDDING_JOIN_KEYS,
)
from shortlist.models.onehot import (
    fit_vocabulary,
    count_slots,
    get_slot_names,
    one_hot_encode,
    add_slot_indices,
)
from shortlist.models.pca import PrincipalAxes, fit_application_pca, project
from shortlist.operators.joins import SkewJoiner
from shortlist.operators.preparation import (
    CATEGORICAL_FEATURES,
    ORDINAL_SCALES,
    PASSTHROUGH_FEATURES,
    fill_missing,
    prepare,
    add_area_features,
)
from shortlist.session import materialize
from shortlist.sources.outputs import read_json, write_json
from shortlist.sources.schemas import SCHEMAS

_VOCABULARY_SCHEMA = (
    "column_name string, category string, n bigint, pooled boolean, slot int"
)


@dataclass(frozen=True)
class FeatureEncoders:
    """Ordinal level orders, one-hot vocabulary and PCA axes.

    A feature vector contains the ordinal codes, the one-hot slots, the CV and job PCA components, and the passthrough
    features, in that order. Text embeddings are read from their tables in ``embeddings``, falling back to columns of
    the input DataFrame.
    """

    level_orders: DataFrame
    vocabulary: DataFrame
    slots: Mapping[str, int]
    axes: Mapping[str, PrincipalAxes]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        embeddings: Mapping[str, DataFrame],
        level_orders: DataFrame,
        min_frequency: int,
    ) -> FeatureEncoders:
        categorical = materialize(
            add_area_features(fill_missing(train)).select(
                *APPLICATION_KEY, *CATEGORICAL_FEATURES
            )
        )
        vocabulary = materialize(
            fit_vocabulary(categorical, CATEGORICAL_FEATURES, min_frequency)
        )
        axes = fit_application_pca(
            categorical if len(embeddings) == len(EMBEDDING_JOIN_KEYS) else train,
            embeddings,
        )
        return cls(
            level_orders,
            vocabulary,
            count_slots(vocabulary, CATEGORICAL_FEATURES),
            axes,
        )

    @property
    def width(self) -> int:
        return count_features(self.slots)

    def catalog(self) -> DataFrame:
        return feature_names(self.vocabulary, self.slots)

    def transform(
        self,
        merged: DataFrame,
        embeddings: Mapping[str, DataFrame],
        joiner: SkewJoiner,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the key columns, the unchanged columns in ``keep``, and ``features``.

        PCA is applied to the embedding tables before the join, so it runs once per job or candidate and the joined
        vectors are a fifth of their original size.
        """
        df = prepare(
            merged.withColumn("_kept", F.struct(*APPLICATION_KEY, *keep)),
            self.level_orders,
        )
        df = add_slot_indices(df, self.vocabulary, CATEGORICAL_FEATURES)
        df, onehot_cols = one_hot_encode(
            self._with_coordinates(df, embeddings, joiner), self.slots
        )
        df = df.select(
            "*", *[_to_feature_block(f"{name}_pca") for name in EMBEDDING_JOIN_KEYS]
        )
        inputs = [
            *ORDINAL_SCALES,
            *onehot_cols,
            *[f"{name}_pca_block" for name in EMBEDDING_JOIN_KEYS],
            *PASSTHROUGH_FEATURES,
        ]
        assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(
            df
        )
        # Feature names are kept in the catalog; listing them in the schema would make it grow with the vocabulary.
        return assembled.select(
            "_kept.*", _with_size_metadata(F.col("features"), "features", self.width)
        )

    def _with_coordinates(
        self, df: DataFrame, embeddings: Mapping[str, DataFrame], joiner: SkewJoiner
    ) -> DataFrame:
        for name, join_key in EMBEDDING_JOIN_KEYS.items():
            pca_col = project(name, self.axes.get(name)).alias(f"{name}_pca")
            if name in embeddings:
                df = joiner.join(
                    df, embeddings[name].select(join_key, pca_col), join_key, "left"
                )
            else:
                df = df.select("*", pca_col)
        return df

    def save(self, folder: str) -> None:
        self.level_orders.write.parquet(f"{folder}/level_orders")
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        params = {
            "slots": dict(self.slots),
            "axes": {name: axes.to_json() for name, axes in self.axes.items()},
        }
        write_json(self.vocabulary.sparkSession, f"{folder}/fitted.json", params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoders:
        params = read_json(spark, f"{folder}/fitted.json")
        return cls(
            spark.read.schema(SCHEMAS["level_orders"]).parquet(
                f"{folder}/level_orders"
            ),
            spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary"),
            params["slots"],
            {
                name: PrincipalAxes.from_json(axes_json)
                for name, axes_json in params["axes"].items()
            },
        )


def _with_size_metadata(vector: Column, name: str, size: int) -> Column:
    """Set the vector size in the column metadata so that Spark ML does not run a job to infer it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def _to_feature_block(pca_col: str) -> Column:
    filled = F.coalesce(
        pca_col, F.array_repeat(F.lit(float(MISSING_NUMBER)), PCA_COMPONENTS)
    )
    return _with_size_metadata(
        array_to_vector(filled), f"{pca_col}_block", PCA_COMPONENTS
    )


def count_features(slot_counts: Mapping[str, int]) -> int:
    return (
        len(ORDINAL_SCALES)
        + sum(slot_counts.values())
        + len(EMBEDDING_JOIN_KEYS) * PCA_COMPONENTS
        + len(PASSTHROUGH_FEATURES)
    )


def feature_names(vocabulary: DataFrame, slot_counts: Mapping[str, int]) -> DataFrame:
    """Return the ``feature`` name and ``block`` for each ``feature_index``."""
    leading = [(name, "ordinal") for name in ORDINAL_SCALES]
    trailing = [
        (f"{name}_pca_{component}", name)
        for name in EMBEDDING_JOIN_KEYS
        for component in range(PCA_COMPONENTS)
    ]
    trailing += [(name, "passthrough") for name in PASSTHROUGH_FEATURES]
    indexed_features = [
        *enumerate(leading),
        *enumerate(trailing, len(leading) + sum(slot_counts.values())),
    ]
    values_sql = ", ".join(
        f"({index}, '{name}', '{block}')" for index, (name, block) in indexed_features
    )
    fixed_features = vocabulary.sparkSession.sql(
        f"VALUES {values_sql} AS fixed(feature_index, feature, block)"
    )
    onehot_features = get_slot_names(vocabulary).selectExpr(
        f"slot + {len(leading)} AS feature_index", "feature", "'categorical' AS block"
    )
    return fixed_features.unionByName(onehot_features)
