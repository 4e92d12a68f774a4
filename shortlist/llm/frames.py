"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.operators.joins import KEYS_PER_TASK
from shortlist.session import get_parallelism
from shortlist.sources.inputs import Inputs, repartition_if_needed

ALL_COLUMNS = ("*",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Inputs(spark, data_dir).read_as_stored(name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a join key from a row's id and content hash, so that null or duplicate ids do not cause false matches."""
    return F.struct(
        F.col(id_column).cast("long").alias("id"),
        F.hash(text_or_empty(content_column)).alias("version"),
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    keep: Sequence[str] = ALL_COLUMNS,
    **metrics: Column,
) -> DataFrame:
    """Left join ``docs`` to ``findings``, matching each document's ``row_key`` to the ``key`` column.

    From ``docs``, only the ``keep`` columns (as the struct ``document``) and the computed ``metrics`` are shuffled.
    Findings grow with the corpus, so they are never broadcast.
    """
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    keyed_docs = docs.select(
        row_key().alias("key"), F.struct(*keep).alias("document"), *metric_columns
    )
    return keyed_docs.join(findings.hint("shuffle_hash"), "key", "left").drop("key")


def compute_bucket_count(
    spark: SparkSession, total_size: int | None, bucket_size: int
) -> int:
    """Return the hash bucket count for ``total_size`` at ``bucket_size`` each, with enough buckets to balance tasks."""
    return max(KEYS_PER_TASK * get_parallelism(spark), (total_size or 0) // bucket_size)
