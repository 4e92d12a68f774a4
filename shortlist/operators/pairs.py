"""Pairwise ranking operators over items with different labels. None of them enumerates all pairs in a group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortlist.domain import SEED, TOP_N
from shortlist.operators.joins import join_summary
from shortlist.operators.metrics import discount_sum_sql
from shortlist.operators.ordering import add_row_numbers, add_running_totals, top_n
from shortlist.session import materialize

LANE, LANE_ITEMS = "lane", 2_000


def count_concordant_pairs(
    items: DataFrame, keys: Sequence[str], labels: Sequence[int]
) -> DataFrame:
    """Count the concordant, discordant and tied pairs in each group with more than one distinct label.

    ``labels`` lists the possible label values. A running count per label gives the number of lower-labelled items
    below and above each score, so all pairs are counted exactly at the cost of one sort.
    """
    label_indices = range(len(set(labels)))
    tie_blocks = items.groupBy(*keys, "score").agg(
        *[
            F.expr(f"count_if(label = {label}) AS at_{i}")
            for i, label in zip(label_indices, sorted(set(labels)))
        ]
    )
    running_counts = add_running_totals(
        tie_blocks, keys, ["score"], {f"up_to_{i}": f"at_{i}" for i in label_indices}
    )

    def pair_count_sql(count_template: str) -> str:
        products = [
            f"at_{high} * ({count_template.format(low)})"
            for low, high in combinations(label_indices, 2)
        ]
        return f"sum({' + '.join(products) or 0})"

    counts = running_counts.groupBy(*keys).agg(
        F.expr(pair_count_sql("up_to_{0} - at_{0}")).alias("concordant"),
        F.expr(pair_count_sql("up_to_{0}_total - up_to_{0}")).alias("discordant"),
        F.expr(pair_count_sql("at_{0}")).alias("tied"),
    )
    return (
        counts.selectExpr(
            *keys,
            "concordant + discordant + tied AS pair_count",
            "concordant",
            "discordant",
            "tied",
        )
        .filter("pair_count > 0")
        .withColumn("pair_accuracy", F.expr("(concordant + tied / 2) / pair_count"))
    )


def sample_negatives(
    items: DataFrame,
    group_col: str,
    item_col: str,
    label_col: str,
    num_negatives: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """For each item, sample up to ``num_negatives`` distinct lower-labelled items from its group.

    Each group is sorted by label and then by hash, so an item's ``lower_count`` lower-labelled items occupy the first
    positions. These are divided into ``num_negatives`` equal strata, rotated by a random offset, and one position is
    sampled from each, so sampling is uniform and without replacement. ``pair_weight`` scales the sample up to all of
    the item's pairs.
    """
    indexed = add_row_numbers(
        items,
        [group_col],
        [label_col, F.xxhash64(F.lit(seed), group_col, item_col), item_col],
        "seat",
    )
    indexed = materialize(indexed.drop("seat_total"))
    lower_counts = (
        indexed.groupBy(group_col, label_col)
        .agg((F.min("seat") - 1).alias("lower_count"))
        .filter("lower_count > 0")
    )

    hash_args = f"{seed}, {group_col}, {item_col}"
    start = "(draw * lower_count div draws)"
    end = "((draw + 1) * lower_count div draws)"
    offset = f"pmod(xxhash64({hash_args}, -1), lower_count)"
    position = f"({offset} + {start} + pmod(xxhash64({hash_args}, draw), {end} - {start})) % lower_count + 1"
    sampled = (
        join_summary(indexed.drop("seat"), lower_counts, [group_col, label_col])
        .withColumn("draws", F.least("lower_count", F.lit(num_negatives)))
        .withColumn("draw", F.expr("explode(sequence(0, draws - 1))"))
        .withColumn("seat", F.expr(position))
    )
    return (
        sampled.join(
            indexed.selectExpr(group_col, "seat", f"{item_col} AS partner"),
            [group_col, "seat"],
        )
        .groupBy(group_col, item_col, label_col, "lower_count")
        .agg(
            F.expr("sort_array(collect_list(partner)) AS partners"),
            F.expr("lower_count / count(*) AS pair_weight"),
        )
    )


def add_ideal_dcg(
    items: DataFrame, keys: Sequence[str], item_col: str, k: int = TOP_N
) -> DataFrame:
    """Add the group's ideal DCG@k (gain 2^label - 1) as ``best_gain``, dropping groups with only one distinct label.

    Large groups are salted: ``lanes`` is the group's number of salt buckets, and ``lane`` is the item's salt.
    """
    label_counts = items.groupBy(*keys, "label").agg(F.count("*").alias("n"))
    ideal_dcg = (
        label_counts.withColumn(
            "through",
            F.sum("n").over(Window.partitionBy(*keys).orderBy(F.desc("label"))),
        )
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS levels"),
            F.expr(f"ceil(sum(n) / {LANE_ITEMS}) AS lanes"),
            F.expr(
                f"sum((pow(2, label) - 1) * {discount_sum_sql('through - n', 'through', k)}) AS best_gain"
            ),
        )
    )
    valid_items = join_summary(
        items, ideal_dcg.filter("levels > 1").drop("levels"), keys
    )
    return valid_items.withColumn(LANE, F.pmod(F.xxhash64(item_col), "lanes"))


def compute_lambdarank_gradients(
    items: DataFrame, keys: Sequence[str], item_col: str, k: int = TOP_N
) -> DataFrame:
    """Compute each item's LambdaRank ``push_up``, ``push_down`` and ``hessian`` for NDCG@k (Burges, 2010).

    ``items`` must come from ``add_ideal_dcg``; score ties are broken by ascending ``item_col``. Swapping two items
    outside the top k leaves NDCG@k unchanged, so pairing each item with only its group's top k is exact. The top k
    are replicated to every salt bucket.
    """
    top_items = (
        top_n(items, keys, [F.desc("score"), item_col], k)
        .groupBy(*keys, "lanes")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(rank, {item_col} AS item, label, score))) AS leaders"
            )
        )
        .selectExpr(*keys, "leaders", f"explode(sequence(0, lanes - 1)) AS {LANE}")
    )
    # A pair of two top-k items appears twice, and only contributes from the lower-ranked item's side.
    pairs = (
        items.join(top_items.hint("shuffle_hash"), [*keys, LANE])
        .selectExpr(
            "*",
            f"nullif(array_position(leaders.item, {item_col}), 0) AS place",
            "explode(leaders) AS leader",
        )
        .selectExpr(
            *keys,
            f"IF(label > leader.label, {item_col}, leader.item) AS better",
            f"IF(label > leader.label, leader.item, {item_col}) AS worse",
            "1 / (1 + exp(IF(label > leader.label, score - leader.score, leader.score - score))) AS rho",
            """abs(pow(2, label) - pow(2, leader.label)) / best_gain
               * greatest(1 / log2(leader.rank + 1) - coalesce(1 / log2(place + 1), 0), 0) AS delta""",
        )
    )
    return (
        pairs.selectExpr(
            "*", f"stack(2, better, true, worse, false) AS ({item_col}, is_better)"
        )
        .groupBy(*keys, item_col)
        .agg(
            F.expr("sum(IF(is_better, rho * delta, 0)) AS push_up"),
            F.expr("sum(IF(is_better, 0, rho * delta)) AS push_down"),
            F.expr("sum(rho * (1 - rho) * delta) AS hessian"),
        )
    )
