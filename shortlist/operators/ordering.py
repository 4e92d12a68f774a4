"""Skew-tolerant ranks and running sums within groups.

A plain window sorts each group in one task, which fails when one job or one feature holds a third of all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.operators.joins import KEYS_PER_TASK
from shortlist.session import materialize, get_parallelism

SortOrder = Sequence[Column | str]

# Groups up to this size are cheap to sort in one task, so they are never treated as skewed.
MIN_SLICED_ROWS = 5_000


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column | str],
) -> DataFrame:
    """For each entry in ``values``, add its inclusive running sum as ``<name>`` and its group sum as ``<name>_total``.

    Group sizes are counted first to detect skew. Regular groups use a plain window and one shuffle. Only hot groups,
    which exceed a quarter of the average rows per task (so there are at most four per task), are range-partitioned.

    ``order`` must uniquely order the rows of a group, and the values must not be null.
    """
    values_df = materialize(
        df.withColumns(
            {name: F.col(c) if isinstance(c, str) else c for name, c in values.items()}
        )
    )
    key_hash = F.xxhash64(F.lit(0), *keys)
    max_hot_keys = KEYS_PER_TASK * get_parallelism(df.sparkSession)
    counts = (
        values_df.select(key_hash.alias("group"))
        .rollup("group")
        .count()
        .filter(F.col("count") > MIN_SLICED_ROWS)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
    total_rows = top_counts.pop(None, 0)
    hot_hashes = [
        hash_value
        for hash_value, size in top_counts.items()
        if size * max_hot_keys > total_rows
    ]

    passthrough_cols = [name for name in df.columns if name not in values]
    sum_cols = [
        window_sum.alias(name)
        for name, window_sum in _build_window_sums(keys, order, values).items()
    ]
    regular_df = values_df.filter(~key_hash.isin(hot_hashes)).select(
        *passthrough_cols, *sum_cols
    )
    if not hot_hashes:
        return regular_df
    return regular_df.unionByName(
        _sum_by_range_partition(
            values_df.filter(key_hash.isin(hot_hashes)), keys, order, list(values)
        )
    )


def _build_window_sums(
    keys: Sequence[str], order: SortOrder, value_cols: Iterable[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys or [F.lit(0)]).orderBy(*order)
    frame_ends = {"": Window.currentRow, "_total": Window.unboundedFollowing}
    return {
        f"{name}{suffix}": F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name in value_cols
        for suffix, end in frame_ends.items()
    }


def _sum_by_range_partition(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value_cols: Sequence[str]
) -> DataFrame:
    """Range-partition by group and order, sum within each partition, and add the group's sums from other partitions.

    Only the first and last group of a partition can span multiple partitions, so at most two rows per partition are
    broadcast, regardless of data size.
    """
    # Range boundaries are sampled. Materialize so both reads below, and any retried task, see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct("_slice", *keys).alias("_piece")

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            join_key,
            F.count("*").over(full_frame).alias("_pieces"),
            F.struct(
                *[F.sum(name).over(preceding_frame).alias(name) for name in value_cols]
            ).alias("_earlier"),
            F.struct(
                *[F.sum(name).over(full_frame).alias(name) for name in value_cols]
            ).alias("_every"),
        )
        .filter("_pieces > 1")
    )

    local_sums = _build_window_sums(["_slice", *keys], order, value_cols)
    sum_cols = []
    for name in value_cols:
        sum_cols.append(
            (local_sums[name] + F.coalesce(f"_earlier.{name}", F.lit(0))).alias(name)
        )
        sum_cols.append(
            F.coalesce(f"_every.{name}", local_sums[f"{name}_total"]).alias(
                f"{name}_total"
            )
        )
    passthrough_cols = [name for name in df.columns if name not in value_cols]
    return (
        partitioned.select("*", join_key)
        .join(F.broadcast(offsets), "_piece", "left")
        .select(*passthrough_cols, *sum_cols)
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str = "rank"
) -> DataFrame:
    """Add the 1-based row number within each group as ``name``, and the group size as ``<name>_total``."""
    return add_running_totals(df, keys, order, {name: F.lit(1)})


def top_n(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank as ``name``.

    Up to the window group limit threshold, Spark keeps only ``n`` rows per group in each task before the shuffle, so a
    hot group never lands whole in one task. A larger ``n`` falls back to the skew-tolerant ``add_row_numbers``.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.filter(F.col(name) <= n)
    ranked = add_row_numbers(df, keys, order, name).drop(f"{name}_total")
    return ranked.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    return top_n(df, keys, order, 1, "_first").drop("_first")


def deterministic_sample(
    df: DataFrame, ids: Sequence[str], n: int, seed: int, name: str = "sample_no"
) -> DataFrame:
    """Sample ``n`` rows without replacement using a seeded hash of their unique ``ids``, and number them from 1."""
    return top_n(df, [], [F.xxhash64(F.lit(seed), *ids), *ids], n, name)
