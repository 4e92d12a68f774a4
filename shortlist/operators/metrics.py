"""Per-group and aggregate ranking metrics.

Every function takes items with an integer ``label`` and a finite ``score``, and the ``keys`` that form a group. A group
is valid if it has more than one distinct label. Items with tied scores are aggregated into one block before sorting, so
the result never depends on row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.domain import RELEVANCE_THRESHOLD, TOP_N
from shortlist.operators.ordering import add_row_numbers, add_running_totals, top_n
from shortlist.session import materialize

# A model generalises well if the gap between its validation and test NDCG is below this threshold.
OVERFITTING_THRESHOLD = 0.02
POOR_NDCG_THRESHOLD = 0.5


def discount_sum_sql(start: str, end: str, k: int) -> str:
    """Return SQL that sums 1 / log2(position + 1) over the positions in (``start``, ``end``], truncated at k."""
    prefix_sums = accumulate(
        (1 / math.log2(position + 1) for position in range(1, k + 1)), initial=0.0
    )
    lookup_sql = f"array({', '.join(f'{value}D' for value in prefix_sums)})"
    return f"({lookup_sql}[int(least({end}, {k}))] - {lookup_sql}[int(least({start}, {k}))])"


def ndcg(
    items: DataFrame, keys: Sequence[str], cutoffs: Sequence[int] = (TOP_N,)
) -> DataFrame:
    """Return one row per group with ``valid`` and, for each cutoff, ``dcg_<k>``, ``ideal_dcg_<k>`` and ``ndcg_<k>``.

    The gain is the label, and tied items share their mean label. ``ndcg_<k>`` is null for invalid groups.
    The ideal order is treated as a second ranking, by label, so both are computed in one pass. Only the top tie blocks
    of each ranking reach the window function.
    """
    ranking_keys = [*keys, "ideal"]
    tie_blocks = (
        items.selectExpr(
            *keys,
            "label",
            "stack(2, false, double(score), true, double(label)) AS (ideal, level)",
        )
        .groupBy(*ranking_keys, "level")
        .agg(F.count("*").alias("n"), F.avg("label").alias("gain"))
    )
    top_blocks = top_n(
        tie_blocks, ranking_keys, [F.desc("level")], max(*cutoffs, 2)
    ).withColumn(
        "through",
        F.sum("n").over(Window.partitionBy(*ranking_keys).orderBy(F.desc("level"))),
    )
    dcg_aggs = [
        F.expr(
            f"sum(gain * {discount_sum_sql('through - n', 'through', k)}) FILTER (WHERE {predicate}) AS {name}_{k}"
        )
        for k in cutoffs
        for name, predicate in (("dcg", "NOT ideal"), ("ideal_dcg", "ideal"))
    ]
    ndcg_exprs = [
        f"IF(valid, least(coalesce(try_divide(dcg_{k}, ideal_dcg_{k}), 0), 1D), NULL) AS ndcg_{k}"
        for k in cutoffs
    ]
    return (
        top_blocks.groupBy(*keys)
        .agg(F.expr("count_if(ideal) > 1 AS valid"), *dcg_aggs)
        .selectExpr("*", *ndcg_exprs)
    )


def precision_recall_curve(
    items: DataFrame, keys: Sequence[str], threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Return precision and recall at each distinct score, for every group with a relevant item.

    ``retrieved`` counts the items at or above that score, and ``hits`` the relevant ones among them. ``new_hits``
    counts the relevant items with exactly that score.
    """
    tie_blocks = items.groupBy(*keys, "score").agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if(label > {threshold}) AS new_hits"),
        F.expr("min(label) AS min_label"),
        F.expr("max(label) AS max_label"),
    )
    curve = add_running_totals(
        tie_blocks, keys, [F.desc("score")], {"retrieved": "n", "hits": "new_hits"}
    )
    return curve.filter("hits_total > 0").selectExpr(
        "*", "hits / retrieved AS precision", "hits / hits_total AS recall"
    )


def average_precision(
    items: DataFrame, keys: Sequence[str], threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """For each group with relevant items, return their count, the average precision, and whether labels differ."""
    return (
        precision_recall_curve(items, keys, threshold)
        .groupBy(*keys)
        .agg(
            F.expr("sum(new_hits) AS relevant_items"),
            F.expr("sum(new_hits * precision) / sum(new_hits) AS average_precision"),
            F.expr("min(min_label) < max(max_label) AS labels_differ"),
        )
    )


def compute_group_stats(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the size and the label and score statistics of each valid group."""
    stats = items.groupBy(*keys).agg(
        F.expr("min(label) < max(label) AS valid"),
        F.expr("count(*) AS group_size"),
        F.expr("count_if(label > 0) AS positives"),
        F.expr("size(collect_set(label)) AS relevance_levels"),
        F.expr("max(label) AS max_relevance"),
        F.expr("avg(score) AS mean_prediction"),
        F.expr("stddev_pop(score) AS std_prediction"),
    )
    return stats.filter("valid").drop("valid")


def average_precision_at_k(
    items: DataFrame, keys: Sequence[str], tiebreak: str, cutoffs: Sequence[int]
) -> DataFrame:
    """Return AP@k per valid group as ``map_<k>``: the summed precision at top-k hits, divided by min(positives, k)."""
    order = [F.desc("score"), tiebreak]
    top_items = top_n(items, keys, order, max(cutoffs)).withColumn(
        "hits",
        F.count_if(F.col("label") > 0).over(Window.partitionBy(*keys).orderBy(*order)),
    )
    precision_sums = top_items.groupBy(*keys).agg(
        *[
            F.expr(f"sum(IF(label > 0 AND rank <= {k}, hits / rank, 0)) AS sum_{k}")
            for k in cutoffs
        ]
    )
    return precision_sums.join(compute_group_stats(items, keys), list(keys)).selectExpr(
        *keys,
        *[f"sum_{k} / greatest(least(positives, {k}), 1) AS map_{k}" for k in cutoffs],
    )


def evaluate(
    items: DataFrame,
    by: Sequence[str],
    group_col: str,
    k: int = TOP_N,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return mean NDCG@k and MAP over valid groups for each value of ``by``, or 0 if there are none."""
    keys = [*by, group_col]
    items = materialize(items.select(*keys, "label", "score"))
    per_group = ndcg(items, keys, [k]).join(
        average_precision(items, keys, threshold), keys, "left"
    )
    return per_group.groupBy(*by).agg(
        F.expr(f"coalesce(avg(ndcg_{k}), 0) AS ndcg"),
        F.expr("coalesce(avg(average_precision) FILTER (WHERE valid), 0) AS map_score"),
        F.expr("count(*) AS total_groups"),
        F.expr("count_if(valid) AS valid_groups"),
        F.lit(k).alias("k"),
        F.lit(float(threshold)).alias("relevance_threshold"),
    )


def metrics_at_cutoffs(
    items: DataFrame,
    by: Sequence[str],
    group_col: str,
    tiebreak: str,
    cutoffs: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Return mean NDCG and MAP at each cutoff, for each value of ``by`` that has a valid group."""
    keys = [*by, group_col]
    items = materialize(items)
    per_group = ndcg(items, keys, cutoffs).join(
        average_precision_at_k(items, keys, tiebreak, cutoffs), keys
    )
    structs_sql = ", ".join(
        f"struct({k} AS k, count(*) AS valid_groups, avg(ndcg_{k}) AS ndcg, avg(map_{k}) AS map_score)"
        for k in cutoffs
    )
    return (
        per_group.groupBy(*by)
        .agg(F.expr(f"array({structs_sql}) AS lines"))
        .select(*by, F.inline("lines"))
    )


def mean_ndcg(
    items: DataFrame, by: Sequence[str], group_col: str, k: int = TOP_N
) -> DataFrame:
    """Return total and valid group counts and mean NDCG@k (0 if no group is valid) for each value of ``by``."""
    return (
        ndcg(items, [*by, group_col], [k])
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS total_groups"),
            F.expr("count_if(valid) AS valid_groups"),
            F.expr(f"coalesce(avg(ndcg_{k}), 0) AS ndcg"),
        )
    )


def build_group_report(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ranking metrics and the label and score statistics of each valid group."""
    keys = list(keys)
    items = materialize(items.select(*keys, "label", "score"))
    return (
        compute_group_stats(items, keys)
        .join(ndcg(items, keys, (5, 10)), keys)
        .join(average_precision(items, keys), keys, "left")
        .selectExpr(
            *keys,
            "group_size",
            "ndcg_5",
            "ndcg_10",
            "coalesce(average_precision, 0) AS map_score",
            "relevance_levels",
            "max_relevance",
            "mean_prediction",
            "std_prediction",
        )
    )


def summarize_report(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the mean, standard deviation and correlation of a report's metrics, and the share of low-NDCG groups."""
    has_variance = " AND ".join(
        f"max({metric}) - min({metric}) > 1e-12" for metric in ("ndcg_5", "map_score")
    )
    # Spark's corr would raise on a constant metric before the variance check is evaluated.
    pearson = "covar_samp(ndcg_5, map_score) / stddev(ndcg_5) / stddev(map_score)"
    poor_count = f"count_if(round(ndcg_5, 9) < {POOR_NDCG_THRESHOLD})"
    return report.groupBy(*by).agg(
        F.expr("count(*) AS jobs"),
        F.expr("avg(ndcg_5) AS mean_ndcg_5"),
        F.expr("stddev(ndcg_5) AS std_ndcg_5"),
        F.expr("avg(map_score) AS mean_map"),
        F.expr("stddev(map_score) AS std_map"),
        F.expr(f"{poor_count} AS poor_jobs"),
        F.expr(f"{poor_count} / count(*) AS poor_share"),
        F.expr("avg(group_size) AS mean_group_size"),
        F.expr(f"IF({has_variance}, {pearson}, NULL) AS correlation"),
    )


def classify_generalisation(ndcg_gap: Column) -> Column:
    """Classify validation NDCG minus test NDCG as ``good``, ``overfit`` or ``test_better``."""
    return (
        F.when(F.abs(ndcg_gap) < OVERFITTING_THRESHOLD, "good")
        .when(ndcg_gap > OVERFITTING_THRESHOLD, "overfit")
        .otherwise("test_better")
    )


def add_score_and_ideal_ranks(
    items: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Add ``group_size`` and each item's rank by score (``score_rank``) and by label (``ideal_rank``)."""
    by_score = add_row_numbers(
        items, keys, [F.desc("score"), item_col], "score_rank"
    ).drop("score_rank_total")
    by_label = add_row_numbers(
        by_score, keys, [F.desc("label"), F.desc("score"), item_col], "ideal_rank"
    )
    return by_label.withColumnRenamed("ideal_rank_total", "group_size")
