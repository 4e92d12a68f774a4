"""One-hot encoding in which infrequent categories share a slot and unseen categories encode as all zeros.

The vocabulary grows with the data, so it stays a DataFrame from fit to transform and is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.operators.joins import skew_aware_join
from shortlist.operators.ordering import add_running_totals

MIN_FREQUENCY = 100


def fit_vocabulary(
    train: DataFrame, columns: Sequence[str], min_frequency: int = MIN_FREQUENCY
) -> DataFrame:
    """Return each column's categories with their count ``n``, a ``pooled`` flag if infrequent, and their ``slot``.

    Slots are numbered from 0 across all columns. Within a column, frequent categories come first in code point order,
    followed by one slot shared by all infrequent categories.
    """
    counts = (
        train.unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n"))
        .withColumn("pooled", F.col("n") < min_frequency)
        .withColumn(
            "place", F.array_position(F.lit(list(columns)), F.col("column_name"))
        )
    )
    preceding_positions = range(1, len(columns))
    rare_flags = {
        f"rare_{pos}": F.expr(f"int(pooled AND place = {pos})")
        for pos in preceding_positions
    }
    totals = add_running_totals(
        counts,
        [],
        ["place", "pooled", "category"],
        {"own": F.expr("int(NOT pooled)"), **rare_flags},
    )
    pooled_offset_sql = "".join(
        f" + int(place > {pos} AND rare_{pos} > 0)" for pos in preceding_positions
    )
    slot_sql = f"int(own - int(NOT pooled){pooled_offset_sql}) AS slot"
    return totals.selectExpr("column_name", "category", "n", "pooled", slot_sql)


def count_slots(vocabulary: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the number of slots per column, in column order."""
    slot_counts = dict(
        vocabulary.groupBy("column_name")
        .agg(F.expr("max(slot) - min(slot) + 1"))
        .collect()
    )
    return {column: slot_counts.get(column, 0) for column in columns}


def get_slot_names(vocabulary: DataFrame) -> DataFrame:
    """Return each ``slot`` with its ``feature`` name."""
    name_sql = "concat(column_name, '_', IF(pooled, 'infrequent', category))"
    return vocabulary.selectExpr("slot", f"{name_sql} AS feature").distinct()


def add_slot_indices(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each column's slot as ``<column>_slot``, which is null for categories not seen in training.

    If the vocabulary is too large to broadcast, its category counts determine which join keys are salted.
    """
    for column in columns:
        column_vocab = vocabulary.filter(
            F.col("column_name") == column
        ).withColumnRenamed("category", column)
        slots = column_vocab.selectExpr(column, f"slot AS {column}_slot")
        df = skew_aware_join(df, slots, [column], "left", sizes=column_vocab).select(
            *df.columns, f"{column}_slot"
        )
    return df


def one_hot_encode(
    df: DataFrame, slot_counts: Mapping[str, int]
) -> tuple[DataFrame, list[str]]:
    """Encode slots as sparse one-hot vectors. Returns the DataFrame and the new column names in slot order."""
    slot_offsets = dict(zip(slot_counts, accumulate(slot_counts.values(), initial=0)))
    # Unseen categories get an extra index after the column's slots, which the encoder drops via dropLast.
    index_cols = {
        f"{column}_index": F.expr(
            f"coalesce({column}_slot - {slot_offsets[column]}, {count})"
        ).alias(
            f"{column}_index",
            metadata={"ml_attr": {"type": "nominal", "num_vals": count + 1}},
        )
        for column, count in slot_counts.items()
        if count
    }
    if not index_cols:
        return df, []
    indexed = df.select("*", *index_cols.values())
    encoder = OneHotEncoder(
        inputCols=list(index_cols),
        outputCols=[f"{name}_hot" for name in index_cols],
        dropLast=True,
    )
    return encoder.fit(indexed).transform(indexed), encoder.getOutputCols()
