"""Join and union helpers that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import APPLICATION_KEY, ROW_HASH
from shortlist.session import fits_a_broadcast, materialize, get_parallelism

# Maximum row count for broadcasting a narrow per-key summary table.
BROADCAST_ROWS = 100_000

# Salted keys are hash-partitioned, so the load is only balanced if there are several per task.
KEYS_PER_TASK = 4

# Maximum number of hot key hashes to broadcast. Keys beyond this limit hold a smaller fraction of the rows.
MAX_HOT_KEYS = 100_000
SALT, ROWS_PER_SALT = "_salt", 128


class SkewJoiner:
    """Joins applications to their jobs or candidates, salting hot ids to spread their rows over many tasks.

    Adaptive query execution detects skew from the size of the join input. Application rows are narrow on input but gain
    kilobytes of text or vectors each, so a straggler task can still look too small to split.

    Id counts are computed once, and only when a join needs a shuffle. At most ``max_hot_keys`` ids are salted, each
    with at least ``min_rows`` rows.
    """

    def __init__(
        self, applications: DataFrame, min_rows: int = 10_000, max_hot_keys: int = 1000
    ):
        self.applications = applications
        self.min_rows = min_rows
        self.most = max_hot_keys

    @cached_property
    def salts(self) -> dict[str, dict[int, int]]:
        """Salt count per hot id for each id column. An id is hot if it exceeds a quarter of the average rows per task."""
        ids_df = self.applications.unpivot([], APPLICATION_KEY, "column", "id").dropna()
        counts_df = ids_df.groupingSets([["column", "id"], []], "column", "id").agg(
            F.count("*").alias("n")
        )
        top_counts = (
            counts_df.filter(F.col("n") >= self.min_rows)
            .orderBy(F.desc("n"))
            .take(self.most + 1)
        )
        # The largest count is the grand total from the empty grouping set.
        skew_threshold = (
            max((row.n for row in top_counts), default=0)
            / len(APPLICATION_KEY)
            / get_parallelism(ids_df.sparkSession)
            / 4
        )
        hot_key_counts = [row for row in top_counts if row.n > skew_threshold]
        return {
            key: {
                row.id: math.ceil(KEYS_PER_TASK * row.n / skew_threshold)
                for row in hot_key_counts
                if row.column == key
            }
            for key in APPLICATION_KEY
        }

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "inner",
        num_partitions: int = 0,
    ) -> DataFrame:
        """Inner or left join to ``lookup_df``, which must be unique by ``key``, replicating its hot rows once per salt.

        If ``num_partitions`` is set, use a shuffle hash join with that many partitions: each task holds its partition
        of ``lookup_df`` in memory and streams ``df`` without sorting it.
        """

        def shuffle_join(
            left_df: DataFrame, right_df: DataFrame, *keys: str
        ) -> DataFrame:
            if num_partitions:
                left_df = left_df.repartition(num_partitions, *keys)
                right_df = right_df.repartition(num_partitions, *keys).hint(
                    "shuffle_hash"
                )
            return left_df.join(right_df, list(keys), how)

        if fits_a_broadcast(lookup_df):
            return df.join(lookup_df, key, how)
        if not (salt_counts := self.salts[key]):
            return shuffle_join(df, lookup_df, key)
        map_entries = ", ".join(
            f"{hot_id}L, {count}" for hot_id, count in salt_counts.items()
        )
        num_salts = F.when(
            F.col(key).isin(*salt_counts), F.expr(f"map({map_entries})[{key}]")
        ).otherwise(1)
        row_hash = (
            F.col(ROW_HASH) if ROW_HASH in df.columns else F.xxhash64(*APPLICATION_KEY)
        )
        salted_df = df.withColumn("_salt", F.pmod(row_hash, num_salts).cast("int"))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return shuffle_join(salted_df, replicated_df, key, "_salt").drop("_salt")


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate the matching rows of ``lookup_df`` once per salt.

    ``sizes`` optionally provides precomputed row counts per key in column ``n``. Salts are derived from a hash of the
    row, so they are deterministic across task retries.
    """
    hash_col = f"_hash_of_{'_'.join(keys)}"
    if sizes is None:
        sizes = df.groupBy(*keys).agg(F.count("*").alias("n"))
    max_salts = KEYS_PER_TASK * get_parallelism(df.sparkSession)
    frequent_keys_df = sizes.filter(F.col("n") > rows_per_salt).select(
        F.xxhash64(*keys).alias(hash_col), "n"
    )
    num_salts = (
        F.least(F.ceil(F.max("n") / rows_per_salt), F.lit(max_salts))
        .cast("int")
        .alias("_salts")
    )
    hot_keys_df = F.broadcast(
        frequent_keys_df.orderBy(F.desc("n"), hash_col)
        .limit(MAX_HOT_KEYS)
        .groupBy(hash_col)
        .agg(num_salts)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        typed_keys = [F.col(key).cast(sizes.schema[key].dataType) for key in keys]
        joined_df = input_df.withColumn(hash_col, F.xxhash64(*typed_keys)).join(
            hot_keys_df, hash_col, "left"
        )
        return joined_df.withColumn(SALT, salt).drop(hash_col, "_salts")

    row_salt = F.when(
        F.isnotnull("_salts"), F.pmod(F.hash(*df.columns), "_salts")
    ).otherwise(0)
    return add_salt(df, row_salt), add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to handle skew in ``df``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    salted_df, replicated_df = salt_hot_keys(df, lookup_df, keys, sizes)
    return salted_df.join(replicated_df, [*keys, SALT], how).drop(SALT)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join to a stored table, using a broadcast join if its files are small enough and a salted join otherwise."""
    return (
        df.join(lookup_df, list(keys), how)
        if fits_a_broadcast(lookup_df)
        else salted_join(df, lookup_df, keys, how, sizes)
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key ``summary_df`` back to ``df``, handling skewed keys.

    The summary is materialized and counted first. Adaptive query execution would otherwise shuffle ``df`` on possibly
    low-cardinality keys before finding that the summary is small enough to broadcast.
    """
    materialized_df = materialize(summary_df)
    if materialized_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(materialized_df), list(keys), how)
    return salted_join(df, materialized_df, keys, how)


def map_with_lookup(
    df: DataFrame,
    column: str,
    lookup_df: DataFrame,
    default: object,
    into: str | None = None,
) -> DataFrame:
    """Map ``column`` through a small two-column lookup table of unique keys and values, falling back to ``default``."""
    lookup_df = lookup_df.toDF("_key", "_value")
    joined_df = df.join(lookup_df, F.col(column) == F.col("_key"), "left")
    return joined_df.withColumn(
        into or column, F.coalesce("_value", F.lit(default))
    ).drop("_key", "_value")


def upsert(
    target_df: DataFrame, replaced_keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Drop the rows of ``target_df`` whose keys are in ``replaced_keys_df``, then append ``updates_df``."""
    return (
        skew_aware_join(
            target_df, replaced_keys_df, replaced_keys_df.columns, "left_anti"
        )
        .select(target_df.columns)
        .unionByName(updates_df)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
