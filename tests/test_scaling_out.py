"""Tests for partition balance and query plan efficiency on large tables with a skewed key."""

from collections import Counter, defaultdict
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shortlist.domain import CANDIDATE_ID, JOB_ID
from shortlist.models.onehot import fit_vocabulary, add_slot_indices
from shortlist.operators.joins import SkewJoiner, join_summary, upsert
from shortlist.operators.merge import merge_tables
from shortlist.operators.ordering import add_row_numbers, add_running_totals, top_n
from shortlist.queries import evaluation, features, quality
from shortlist.session import get_checkpoint_dir
from shortlist.sources.inputs import Inputs, create_small_df
from shortlist.sources.schemas import SCHEMAS
from tests.support import get_final_plan, settings, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 30,000 applications, a third of which belong to job 0."""
    return spark.range(0, 30_000, 1, 6).selectExpr(
        f"IF(id % 3 = 0, 0, id div 10) AS {JOB_ID}", f"id AS {CANDIDATE_ID}"
    )


def compute_max_task_share(df):
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_running_totals_match_python_reference(spark, as_on_a_cluster):
    rng = Random(2)
    keys = [None, None, "a", "hot", "hot", "hot"]
    rows = [
        (rng.choice([*keys, str(position)]), position, rng.randint(-3, 9))
        for position in range(400)
    ]
    totals_by_key = defaultdict(int)
    running_totals = {}
    for key, position, amount in reversed(rows):
        totals_by_key[key] += amount
        running_totals[position] = totals_by_key[key]
    df = create_small_df(spark, rows, "key string, place int, amount int")
    result_df = add_running_totals(df, ["key"], [F.desc("place")], {"sum": "amount"})
    expected = [
        (position, running_totals[position], totals_by_key[key])
        for key, position, _ in rows
    ]
    assert to_sorted_tuples(result_df, "place", "sum", "sum_total") == expected


def test_row_numbering_spreads_hot_key_across_partitions(
    spark, skewed, as_on_a_cluster
):
    with settings(spark, {"spark.sql.shuffle.partitions": 30}):
        assert (
            compute_max_task_share(add_row_numbers(skewed, [JOB_ID], [CANDIDATE_ID]))
            < 0.15
        )


def test_top_n_limits_groups_before_shuffle_and_is_exact_for_large_n(
    spark, skewed, as_on_a_cluster
):
    assert "row_number(), 5, Partial" in get_final_plan(
        top_n(skewed, [JOB_ID], [CANDIDATE_ID], 5)
    )
    assert top_n(skewed, [JOB_ID], [CANDIDATE_ID], 0).isEmpty()
    hot_job_df = top_n(skewed, [JOB_ID], [CANDIDATE_ID], 2000).filter(f"{JOB_ID} = 0")
    assert to_sorted_tuples(hot_job_df, "rank") == [(rank,) for rank in range(1, 2001)]


def test_skew_join_spreads_hot_key_across_partitions(spark, skewed, as_on_a_cluster):
    with settings(spark, {"spark.sql.shuffle.partitions": 30}):
        assert (
            compute_max_task_share(
                SkewJoiner(skewed).join(skewed, spark.range(3000).toDF(JOB_ID), JOB_ID)
            )
            < 0.12
        )


def test_broadcast_joins_skip_hot_key_detection(spark, tiny):
    flat_tables = Inputs(spark, tiny).flat()
    assert "SortMergeJoin" not in get_final_plan(
        merge_tables(flat_tables, SkewJoiner(applications=None))
    )


def test_small_summary_is_broadcast_without_shuffling_input(skewed):
    plan = get_final_plan(
        join_summary(skewed, skewed.groupBy(JOB_ID).count(), [JOB_ID])
    )
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_joins_spread_hot_key_across_partitions_without_broadcast(
    spark, skewed, workspace, as_on_a_cluster
):
    odd_job_ids_df = spark.range(1, 3000, 2).toDF(JOB_ID)
    table = workspace.table("t")
    table.write(skewed)
    table.replace_groups(odd_job_ids_df, skewed.limit(0))
    named_df = skewed.withColumn("name", F.col(JOB_ID).cast("string"))
    remaining_count = skewed.filter(f"{JOB_ID} % 2 = 0").count()
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 30,
            "spark.sql.adaptive.skewJoin.enabled": "false",
        },
    ):
        cases = [
            (join_summary(skewed, skewed.groupBy(JOB_ID).count(), [JOB_ID]), 30_000),
            (upsert(skewed, odd_job_ids_df, skewed.limit(0)), remaining_count),
            (table.read(), remaining_count),
            (
                add_slot_indices(
                    named_df, fit_vocabulary(named_df, ["name"]), ["name"]
                ).filter("name_slot IN (0, 1)"),
                30_000,
            ),
        ]
        for joined_df, expected_count in cases:
            assert (
                compute_max_task_share(joined_df) < 0.15
                and joined_df.count() == expected_count
            )


def test_queries_prune_unused_text_columns(spark, tiny):
    for query in (features.ordinal_levels, quality.orphan_keys):
        plan = get_final_plan(query(spark, tiny))
        assert "cv#" not in plan and "principais_atividades#" not in plan


def test_pairwise_metrics_avoid_cartesian_and_nested_loop_joins(spark, tiny):
    for query in (evaluation.rank_pair_counts, evaluation.lambda_gradients):
        plan = get_final_plan(query(spark, tiny))
        assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_stored_tables(spark, tiny, name):
    inputs = Inputs(spark, tiny)
    assert inputs.read(name).dtypes == inputs.read_as_stored(name).dtypes


def test_checkpoint_dir_is_required_on_cluster():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=mock_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
