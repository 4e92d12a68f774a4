"""DuckDB reference SQL for the ``evaluation`` queries, run against views named after the input tables.

These are naive per-item and pairwise implementations of the metric definitions, suitable only for small test tables.
"""

_RUN_KEYS = "model_type, dataset"
_GROUP_KEYS = f"{_RUN_KEYS}, codigo_vaga"

ITEMS = f"""
SELECT DISTINCT score_id, {_GROUP_KEYS}, coalesce(relevance, 0) AS label, score
FROM model_scores LEFT JOIN status_scores USING (situacao) WHERE isfinite(score)
"""

VALID_ITEMS = f"SELECT * FROM ({ITEMS}) QUALIFY count(DISTINCT label) OVER (PARTITION BY {_GROUP_KEYS}) > 1"


def build_ndcg_sql(items_sql: str, group_keys: str, k: int) -> str:
    """Return SQL for tie-aware NDCG@k per group, excluding groups with only one distinct label."""
    return f"""
SELECT {group_keys}, sum(if(place <= {k}, gain / log2(place + 1), 0)) AS dcg,
       sum(if(best_place <= {k}, label / log2(best_place + 1), 0)) AS ideal_dcg, dcg / ideal_dcg AS ndcg
FROM (SELECT *, avg(label) OVER (PARTITION BY {group_keys}, score) AS gain,
             row_number() OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS place,
             row_number() OVER (PARTITION BY {group_keys} ORDER BY label DESC) AS best_place
      FROM ({items_sql}))
GROUP BY {group_keys} HAVING min(label) < max(label)
"""


def _box_plot_sql(values_sql: str, group_keys: str) -> str:
    return f"""
WITH sample AS ({values_sql}),
quartiles AS (
    SELECT {group_keys}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM sample GROUP BY ALL),
whiskers AS (
    SELECT {group_keys}, n, q1, median, q3, least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM quartiles JOIN sample USING ({group_keys}) GROUP BY {group_keys}, n, q1, median, q3)
SELECT whiskers.*, count(*) FILTER (x NOT BETWEEN whisker_low AND whisker_high) AS outliers
FROM whiskers JOIN sample USING ({group_keys}) GROUP BY ALL
"""


def _histogram_sql(
    values_sql: str, group_keys: str, bins: int, division_op: str
) -> str:
    return f"""
WITH spanned AS (
    SELECT *, min(x) OVER part AS lo, max(x) OVER part AS hi FROM ({values_sql}) WINDOW part AS (PARTITION BY {group_keys})),
binned AS (
    SELECT {group_keys}, x, if(lo = hi, 0, least({bins - 1}, floor({bins} * (x - lo) {division_op} (hi - lo))))::INT AS bin
    FROM spanned),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, {bins})))::INT AS bin FROM (SELECT DISTINCT {group_keys}, lo, hi FROM spanned))
SELECT {group_keys}, bin, lo + (hi - lo) * bin / {bins} AS bin_low, lo + (hi - lo) * (bin + 1) / {bins} AS bin_high,
       count(x) AS n
FROM bins LEFT JOIN binned USING ({group_keys}, bin) GROUP BY ALL
"""


JOB_NDCG = build_ndcg_sql(ITEMS, _GROUP_KEYS, 5)

JOB_AVERAGE_PRECISION = f"""
SELECT {_GROUP_KEYS}, count(*) AS relevant_items, avg(share) AS average_precision
FROM (SELECT *, avg((label > 0.2)::INT) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY score DESC) AS share FROM ({VALID_ITEMS}))
WHERE label > 0.2 GROUP BY ALL
"""

JOB_REPORT = f"""
SELECT {_GROUP_KEYS}, count(*) AS group_size, five.ndcg AS ndcg_5, ten.ndcg AS ndcg_10,
       coalesce(average_precision, 0) AS map_score, count(DISTINCT label)::INT AS relevance_levels,
       max(label) AS max_relevance, avg(score) AS mean_prediction, stddev_pop(score) AS std_prediction
FROM ({ITEMS})
JOIN ({JOB_NDCG}) five USING ({_GROUP_KEYS})
JOIN ({build_ndcg_sql(ITEMS, _GROUP_KEYS, 10)}) ten USING ({_GROUP_KEYS})
LEFT JOIN ({JOB_AVERAGE_PRECISION}) USING ({_GROUP_KEYS})
GROUP BY ALL
"""

EVALUATION = f"""
SELECT {_RUN_KEYS}, coalesce(avg(ndcg_5), 0) AS ndcg, coalesce(avg(map_score), 0) AS map_score, count(*) AS total_groups,
       count(ndcg_5) AS valid_groups, 5 AS k, 0.2::DOUBLE AS relevance_threshold
FROM (SELECT DISTINCT {_GROUP_KEYS} FROM ({ITEMS})) LEFT JOIN ({JOB_REPORT}) USING ({_GROUP_KEYS})
GROUP BY {_RUN_KEYS}
"""

GENERALISATION = f"""
WITH results AS ({EVALUATION})
SELECT model_type, v.ndcg AS val_ndcg, t.ndcg AS test_ndcg, val_ndcg - test_ndcg AS diff,
       CASE WHEN abs(diff) < 0.02 THEN 'good' WHEN diff > 0.02 THEN 'overfit' ELSE 'test_better' END AS verdict
FROM results v JOIN results t USING (model_type) WHERE v.dataset = 'validation' AND t.dataset = 'test'
"""

PRECISION_RECALL = f"""
SELECT DISTINCT {_GROUP_KEYS}, score, count(*) OVER so_far AS retrieved, count(*) FILTER (label > 0.2) OVER so_far AS hits,
       hits / retrieved AS "precision", hits / count(*) FILTER (label > 0.2) OVER job AS recall
FROM ({ITEMS})
WINDOW job AS (PARTITION BY {_GROUP_KEYS}), so_far AS (PARTITION BY {_GROUP_KEYS} ORDER BY score DESC)
QUALIFY max(label) OVER job > 0.2
"""

RANKS_IN_JOB = f"""
SELECT score_id, {_GROUP_KEYS}, label,
       row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY score DESC, score_id) AS score_rank,
       row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY label DESC, score DESC, score_id) AS ideal_rank,
       count(*) OVER (PARTITION BY {_GROUP_KEYS}) AS group_size
FROM ({ITEMS})
"""

METRICS_AT_CUTOFFS = " UNION ALL ".join(f"""
SELECT {_RUN_KEYS}, {k} AS k, count(*) AS valid_groups, avg(ndcg) AS ndcg, avg(cut_precision) AS map_score
FROM ({build_ndcg_sql(ITEMS, _GROUP_KEYS, k)})
JOIN (SELECT {_GROUP_KEYS}, sum(if(score_rank <= {k}, share, 0)) / least({k}, count(*)) AS cut_precision
      FROM (SELECT *, avg((label > 0)::INT) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY score_rank) AS share
            FROM ({RANKS_IN_JOB}))
      WHERE label > 0 GROUP BY ALL) USING ({_GROUP_KEYS})
GROUP BY {_RUN_KEYS}
""" for k in (3, 5, 10))

PAIR_COUNTS = f"""
WITH items AS ({ITEMS})
SELECT {_GROUP_KEYS}, count(*) AS pair_count, count(*) FILTER (a.score > b.score) AS concordant,
       count(*) FILTER (a.score < b.score) AS discordant, count(*) FILTER (a.score = b.score) AS tied,
       (concordant + tied / 2) / pair_count AS pair_accuracy
FROM items a JOIN items b USING ({_GROUP_KEYS}) WHERE a.label > b.label GROUP BY {_GROUP_KEYS}
"""

LAMBDA_GRADIENTS = f"""
WITH placed AS (
    SELECT *, pow(2, label) - 1 AS gain, if(score_rank <= 5, 1 / log2(score_rank + 1), 0) AS discount,
           sum(if(ideal_rank <= 5, gain / log2(ideal_rank + 1), 0)) OVER (PARTITION BY {_GROUP_KEYS}) AS best
    FROM ({RANKS_IN_JOB}) NATURAL JOIN ({VALID_ITEMS})),
pairs AS (
    SELECT a.*, sign(a.label - b.label) AS side, 1 / (1 + exp(side * (a.score - b.score))) AS rho,
           abs((a.gain - b.gain) * (a.discount - b.discount)) / a.best AS delta
    FROM placed a JOIN placed b USING ({_GROUP_KEYS}) WHERE a.label <> b.label)
SELECT score_id, {_GROUP_KEYS}, score_rank::INT AS rank, sum(if(side > 0, rho * delta, 0)) AS push_up,
       sum(if(side < 0, rho * delta, 0)) AS push_down, sum(rho * (1 - rho) * delta) AS hessian
FROM pairs GROUP BY ALL
"""

REPORT_SUMMARY = f"""
SELECT {_RUN_KEYS}, count(*) AS jobs, avg(ndcg_5) AS mean_ndcg_5, stddev(ndcg_5) AS std_ndcg_5, avg(map_score) AS mean_map,
       stddev(map_score) AS std_map, count(*) FILTER (round(ndcg_5, 9) < 0.5) AS poor_jobs,
       poor_jobs / jobs AS poor_share, avg(group_size) AS mean_group_size,
       if(least(std_ndcg_5, std_map) > 1e-12, corr(ndcg_5, map_score), NULL) AS correlation
FROM ({JOB_REPORT}) GROUP BY {_RUN_KEYS}
"""

WORST_JOBS = f"""
SELECT {_RUN_KEYS}, (row_number() OVER (PARTITION BY {_RUN_KEYS} ORDER BY round(ndcg_5, 9), codigo_vaga))::INT AS rank,
       codigo_vaga, round(ndcg_5, 9) AS ndcg_5, group_size
FROM ({JOB_REPORT}) QUALIFY rank <= 10
"""

_SCALED_METRICS = f"""
SELECT {_RUN_KEYS}, unnest(['ndcg_5', 'map_score']) AS metric, round(unnest([ndcg_5, map_score]) * 1e9)::BIGINT AS x
FROM ({JOB_REPORT})
"""

METRIC_HISTOGRAMS = f"""
SELECT {_RUN_KEYS}, metric, bin, bin_low / 1e9 AS bin_low, bin_high / 1e9 AS bin_high, n AS jobs
FROM ({_histogram_sql(_SCALED_METRICS, f"{_RUN_KEYS}, metric", 30, "//")})
"""

SCORE_HISTOGRAM = f"""
SELECT {_RUN_KEYS}, bin, round(bin_low, 9) AS bin_low, round(bin_high, 9) AS bin_high, n
FROM ({_histogram_sql(f"SELECT {_RUN_KEYS}, score AS x FROM ({ITEMS})", _RUN_KEYS, 50, "/")})
"""

NDCG_BOX_PLOTS = _box_plot_sql(
    f"SELECT {_RUN_KEYS}, max_relevance, round(ndcg_5, 9) AS x FROM ({JOB_REPORT})",
    f"{_RUN_KEYS}, max_relevance",
)

SCORE_BOX_PLOTS = _box_plot_sql(
    f"SELECT {_RUN_KEYS}, label, score AS x FROM ({ITEMS})", f"{_RUN_KEYS}, label"
)

SCORE_STATS = f"""
SELECT {_RUN_KEYS}, label, count(*) AS n, round_even(avg(score), 4) AS mean_score, round_even(stddev(score), 4) AS std_score,
       round_even(min(score), 4) AS min_score, round_even(max(score), 4) AS max_score
FROM ({ITEMS}) GROUP BY ALL
"""
