"""Feature pipeline that builds the saved encoders, model input and serving set from labelled applications."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from shortlist.domain import LABEL, SPLIT, TEST, TRAIN
from shortlist.models.encoders import FeatureEncoders
from shortlist.models.onehot import MIN_FREQUENCY
from shortlist.operators.joins import SkewJoiner
from shortlist.operators.merge import (
    MERGED_COLUMNS,
    merge_tables,
    get_merged_job_ids,
    add_labels,
    join_vectors,
)
from shortlist.operators.quality import missing_columns
from shortlist.operators.splits import fit_split, filter_splits
from shortlist.sources.inputs import (
    VECTOR_TABLES,
    FlatTables,
    Inputs,
    compute_fingerprint,
)
from shortlist.sources.workspace import Workspace

ENCODERS = "encoders"
MODEL_INPUT = "model_input"
FEATURE_NAMES = "feature_names"
SERVING_SET = "serving_set"


def merge_and_split_applications(
    tables: FlatTables, skew_joiner: SkewJoiner | None = None
) -> DataFrame:
    """Merge the flat tables and assign each row to a split."""
    skew_joiner = skew_joiner or SkewJoiner(tables.prospects)
    return fit_split(get_merged_job_ids(tables, skew_joiner)).assign(
        merge_tables(tables, skew_joiner)
    )


def get_corpus_fingerprint(inputs: Inputs) -> str:
    return inputs.stamp(
        *FlatTables._fields, *VECTOR_TABLES.values(), "status_scores", "level_orders"
    )


@dataclass(frozen=True)
class TrainingCorpus:
    """The inputs needed to train a ranker.

    ``labelled`` holds the merged, labelled applications, and ``jobs`` their job ids. ``vectors`` holds the tables of
    text vectors not already included in the applications. ``content`` is the fingerprint of all this data.
    ``min_frequency`` is the minimum number of training rows a category needs to get its own feature.
    """

    labelled: DataFrame
    jobs: DataFrame
    vectors: Mapping[str, DataFrame]
    level_orders: DataFrame
    content: str
    hot: SkewJoiner
    min_frequency: int = MIN_FREQUENCY

    @classmethod
    def from_tables(
        cls, inputs: Inputs, min_frequency: int = MIN_FREQUENCY
    ) -> TrainingCorpus:
        tables, vectors = inputs.flat(), inputs.vectors()
        status_scores = inputs.read("status_scores")
        level_orders = inputs.read("level_orders")
        fingerprint = get_corpus_fingerprint(inputs)
        skew_joiner = SkewJoiner(tables.prospects)
        labelled = add_labels(merge_tables(tables, skew_joiner), status_scores)
        return cls(
            labelled,
            get_merged_job_ids(tables, skew_joiner),
            vectors,
            level_orders,
            fingerprint,
            skew_joiner,
            min_frequency,
        )

    @property
    def stamp(self) -> str:
        """The fingerprint that identifies this corpus's encoders, tables and models in a workspace."""
        return compute_fingerprint(self.content, self.min_frequency)

    @cached_property
    def applications(self) -> DataFrame:
        """The labelled applications with their assigned split."""
        return fit_split(self.jobs).assign(self.labelled)


def load_encoders(workspace: Workspace) -> FeatureEncoders:
    return FeatureEncoders.load(workspace.spark, workspace.output(ENCODERS).folder())


def ensure_encoders(workspace: Workspace, corpus: TrainingCorpus) -> None:
    """Fit the encoders on the training split and save them, unless they are already saved for this corpus."""
    output = workspace.output(ENCODERS)
    if not output.has_stamp(corpus.stamp):
        train_df = filter_splits(corpus.applications, TRAIN)
        with output.replacing(corpus.stamp) as folder:
            FeatureEncoders.fit(
                train_df, corpus.vectors, corpus.level_orders, corpus.min_frequency
            ).save(folder)


def model_input(workspace: Workspace, corpus: TrainingCorpus) -> DataFrame:
    """Store and return each application's ids, label and features, partitioned by split. Also store feature names."""

    def build() -> DataFrame:
        encoders = load_encoders(workspace)
        workspace.table(FEATURE_NAMES).write(
            encoders.catalog().orderBy("feature_index")
        )
        return encoders.transform(
            corpus.applications, corpus.vectors, corpus.hot, keep=[SPLIT, LABEL]
        )

    ensure_encoders(workspace, corpus)
    return workspace.stage(MODEL_INPUT, corpus.stamp, build, partition_by=[SPLIT])


def read_model_input(workspace: Workspace, *splits: str) -> DataFrame:
    """Read the given splits of the stored model input. Partition pruning skips the other splits' files."""
    return filter_splits(workspace.table(MODEL_INPUT).read(), *splits)


def serving_set(workspace: Workspace, corpus: TrainingCorpus) -> DataFrame:
    """Store and return the raw test applications with their labels and vectors. No encoders are fitted."""

    def build() -> DataFrame:
        df = join_vectors(
            filter_splits(corpus.applications, TEST).drop(SPLIT),
            corpus.vectors,
            corpus.hot,
        )
        if missing := missing_columns(df, MERGED_COLUMNS):
            raise ValueError(
                f"The serving set lacks the merged columns: {', '.join(missing)}"
            )
        return df

    return workspace.stage(SERVING_SET, corpus.content, build)


def get_serving_set(workspace: Workspace, inputs: Inputs) -> tuple[DataFrame, str]:
    """Return the serving set and its fingerprint. An up-to-date stored copy is read without planning the merge."""
    table = workspace.table(SERVING_SET)
    fingerprint = get_corpus_fingerprint(inputs)
    return (
        table.read()
        if table.has_stamp(fingerprint)
        else serving_set(workspace, TrainingCorpus.from_tables(inputs))
    ), fingerprint
