"""Train, validation and test splits, grouped by job so that no job appears in more than one split."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.domain import JOB_ID, LABEL, SEED, SPLIT, TEST, TRAIN, VAL
from shortlist.operators.joins import join_summary
from shortlist.session import materialize

# Jobs are bucketed by this many leading hex digits of their hash, giving 4,096 evenly sized buckets.
_BUCKET_DIGITS = 3


def _split_sort_key(seed: int) -> Column:
    """Return the key that orders jobs pseudo-randomly: the MD5 of seed and id, with the id as tiebreaker."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(JOB_ID).cast("string")))
    return F.struct(digest.alias("digest"), F.col(JOB_ID).cast("bigint").alias("id"))


@dataclass(frozen=True)
class JobSplit:
    """An exact split, defined by the sort keys of the last test job and the last validation job.

    Splits are assigned by a per-row comparison. No join is needed, so skewed jobs add no cost.
    """

    seed: int
    last_test: tuple[str, int]
    last_val: tuple[str, int]

    def assign(self, df: DataFrame) -> DataFrame:
        sort_key = _split_sort_key(self.seed)

        def is_within(bound: tuple[str, int]) -> Column:
            return sort_key <= F.struct(
                F.lit(bound[0]).alias("digest"),
                F.lit(bound[1]).cast("bigint").alias("id"),
            )

        split = (
            F.when(is_within(self.last_test), TEST)
            .when(is_within(self.last_val), VAL)
            .otherwise(TRAIN)
        )
        return df.withColumn(SPLIT, split)


def fit_split(
    jobs: DataFrame, test_share: float = 0.1, val_share: float = 0.1, seed: int = SEED
) -> JobSplit:
    """Split the distinct jobs: take the test share, rounded up, then take the validation set from the remainder.

    Avoids a global sort: bucket counts locate the two split boundaries, and only the buckets containing them are
    ranked.
    """
    test_frac = Fraction(str(test_share))
    val_frac = Fraction(str(val_share))
    if min(test_frac, val_frac) < 0 or test_frac + val_frac >= 1:
        raise ValueError(
            "The test and validation shares must not be negative, and must leave jobs to train on."
        )
    sort_keys = (
        jobs.select(JOB_ID)
        .distinct()
        .select(_split_sort_key(seed).alias("ticket"))
        .select("ticket.*")
    )
    sort_keys = materialize(sort_keys).withColumn(
        "bucket", F.substring("digest", 1, _BUCKET_DIGITS)
    )
    bucket_sizes = sorted(map(tuple, sort_keys.groupBy("bucket").count().collect()))
    num_jobs = sum(size for _, size in bucket_sizes)
    num_test = math.ceil(num_jobs * test_frac)
    num_val = math.ceil((num_jobs - num_test) * val_frac / (1 - test_frac))
    return JobSplit(
        seed,
        *_get_sort_keys_at(sort_keys, bucket_sizes, [num_test, num_test + num_val]),
    )


def _get_sort_keys_at(
    sort_keys: DataFrame, bucket_sizes: list[tuple[str, int]], ranks: Sequence[int]
) -> list[tuple[str, int]]:
    """Return the sort keys at the given 1-based ranks. Rank 0 returns a sentinel that sorts before all other keys."""
    bucket_ends = list(accumulate(size for _, size in bucket_sizes))
    positions = {}
    for rank in filter(None, ranks):
        index = bisect_left(bucket_ends, rank)
        bucket, size = bucket_sizes[index]
        positions[rank] = f"{bucket}:{rank - (bucket_ends[index] - size)}"
    ranked = sort_keys.filter(
        F.col("bucket").isin([pos[:_BUCKET_DIGITS] for pos in positions.values()])
    ).withColumn(
        "seat",
        F.concat_ws(
            ":",
            "bucket",
            F.row_number().over(Window.partitionBy("bucket").orderBy("digest", "id")),
        ),
    )
    key_by_position = {
        row.seat: (row.digest, row.id)
        for row in ranked.filter(F.col("seat").isin([*positions.values()])).collect()
    }
    return [key_by_position[positions[rank]] if rank else ("", 0) for rank in ranks]


def assign_hash_split(
    test_share: float = 0.1, val_share: float = 0.1, seed: int = SEED
) -> Column:
    """Assign splits by hashing the job id. Shares are approximate, but assignments stay stable as the data grows."""
    hash_frac = (
        F.conv(F.substring(_split_sort_key(seed).digest, 1, 12), 16, 10).cast("bigint")
        / 16**12
    )
    return (
        F.when(hash_frac < test_share, TEST)
        .when(hash_frac < test_share + val_share, VAL)
        .otherwise(TRAIN)
    )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(F.col(SPLIT).isin(*splits))


def compute_split_overlap(df: DataFrame, entities: Mapping[str, str]) -> DataFrame:
    """For each pair of splits and each entity, count the distinct non-null values in both splits and in each alone."""
    values = df.selectExpr(
        SPLIT,
        *[f"CAST({column} AS string) AS {name}" for name, column in entities.items()],
    )
    membership = (
        values.unpivot(SPLIT, list(entities), "entity", "value")
        .filter("value IS NOT NULL")
        .groupBy("entity", "value")
        .agg(
            *[
                F.bool_or(F.col(SPLIT) == split).alias(f"in_{split}")
                for split in (TRAIN, VAL, TEST)
            ]
        )
    )
    struct_exprs = [
        f"""struct('{a}' AS split_a, '{b}' AS split_b, '{entity}' AS entity,
            count_if(entity = '{entity}' AND in_{a} AND in_{b}) AS in_both,
            count_if(entity = '{entity}' AND in_{a} AND NOT in_{b}) AS only_a,
            count_if(entity = '{entity}' AND in_{b} AND NOT in_{a}) AS only_b)"""
        for a, b in combinations((TRAIN, VAL, TEST), 2)
        for entity in entities
    ]
    return membership.agg(F.expr(f"array({', '.join(struct_exprs)}) AS lines")).select(
        F.inline("lines")
    )


def add_training_weights(df: DataFrame) -> DataFrame:
    """Add inverse-frequency weights that balance jobs and labels. Each weight column sums to the row count."""
    df = materialize(df)
    weighted = df
    for key, name in ((LABEL, "class_weight"), (JOB_ID, "group_weight")):
        sizes = df.groupBy(key).agg(F.count("*").alias("size"))
        mean_size = sizes.agg(F.avg("size")).scalar()
        weighted = join_summary(
            weighted, sizes.select(key, (mean_size / F.col("size")).alias(name)), [key]
        )
    return weighted.select(*df.columns, "group_weight", "class_weight")


def add_job_stats(df: DataFrame) -> DataFrame:
    """Add each job's row count, whether its labels differ, and whether any label is positive."""
    df = materialize(df)
    job_stats = df.groupBy(JOB_ID).agg(
        F.count("*").alias("group_size"),
        (F.min(LABEL) < F.max(LABEL)).alias("valid_group"),
        (F.max(LABEL) > 0).alias("has_relevant"),
    )
    return join_summary(df, job_stats, [JOB_ID])
