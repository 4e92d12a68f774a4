"""DuckDB reference SQL for the ``drift`` queries, run against views named after the input tables.

P-values are computed from series expansions rather than the approximations used by the Spark expressions.
"""

from shortlist.sources.schemas import LOGGED_FEATURES

_STATUS = "CASE WHEN p_value < 0.01 THEN 'severe' WHEN p_value < 0.05 THEN 'drift' ELSE 'ok' END AS status"

FEATURE_LOG = "SELECT DISTINCT *, make_timestamp(epoch_us(logged_at))::DATE AS log_date, 0 AS everything FROM feature_log"

OBSERVATIONS = rf"""
SELECT *, CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN value::DOUBLE END AS number,
       regexp_replace(value, '\.0$', '') AS category
FROM (SELECT origin, codigo_vaga, log_date, everything, unnest({list(LOGGED_FEATURES)}) AS feature,
             unnest([{", ".join(LOGGED_FEATURES)}]) AS value
      FROM ({FEATURE_LOG}))
"""


def _lower_gamma_sql(shape: str, x: str) -> str:
    term = f"exp(({shape} + j) * ln({x}) - {x} - lgamma({shape} + j + 1))"
    series = f"list_sum(list_transform(range(400), lambda j: {term}))"
    return f"CASE WHEN {x} = 0 THEN 0 WHEN {x} > {shape} + 100 THEN 1 ELSE {series} END"


def _kolmogorov_sql(x: str) -> str:
    series = f"list_sum(list_transform(range(1, 200), lambda j: 2 * pow(-1, j - 1) * exp(-2 * pow(j * {x}, 2))))"
    return f"greatest(1e-9, CASE WHEN {x} < 0.1 THEN 1 ELSE {series} END)"


def _ks_tests_sql(group_col: str) -> str:
    return f"""
WITH placed AS (
    SELECT {group_col}, feature, (number - mean) / std AS z, count(*) OVER (PARTITION BY {group_col}, feature) AS n,
           row_number() OVER (PARTITION BY {group_col}, feature ORDER BY number) AS place
    FROM ({OBSERVATIONS}) JOIN baseline_profile USING (feature)
    WHERE origin = 'production' AND number IS NOT NULL
      AND kind = 'numerical' AND isfinite(mean) AND isfinite(std) AND std > 0),
gaps AS (
    SELECT {group_col}, feature, n, max(greatest(place / n - due, due - (place - 1) / n)) AS statistic
    FROM (SELECT *, (1 + sign(z) * {_lower_gamma_sql("0.5::DOUBLE", "(z * z / 2)")}) / 2 AS due FROM placed) GROUP BY ALL),
tests AS (SELECT *, 'ks' AS test_type, {_kolmogorov_sql("statistic * sqrt(n)")} AS p_value FROM gaps)
SELECT *, {_STATUS} FROM tests
"""


def _chi_square_tests_sql(group_col: str) -> str:
    return f"""
WITH listed AS (
    SELECT feature, share.category AS listed, share.proportion
    FROM (SELECT feature, unnest(shares) AS share FROM baseline_profile WHERE kind = 'categorical')
    WHERE share.proportion > 0),
lines AS (
    SELECT {group_col}, feature, listed, count(*) FILTER (category = listed) AS seen, proportion * count(*) AS due
    FROM ({OBSERVATIONS}) JOIN listed USING (feature) WHERE origin = 'production'
    GROUP BY {group_col}, feature, listed, proportion),
margins AS (
    SELECT *, (sum(seen) OVER test)::BIGINT AS n, sum(due) OVER test AS all_due, (count(*) OVER test - 1)::INT AS dof
    FROM lines WINDOW test AS (PARTITION BY {group_col}, feature) QUALIFY n > 0 AND dof > 0),
cells AS (
    SELECT *, unnest([seen, due]) AS cell, (seen + due) * unnest([n, all_due]) / (n + all_due) AS expected
    FROM margins),
sums AS (
    SELECT {group_col}, feature, n, dof,
           sum(pow(greatest(abs(cell - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected) AS statistic
    FROM cells GROUP BY ALL),
tests AS (
    SELECT *, 'chi2' AS test_type, greatest(1e-9, 1 - {_lower_gamma_sql("(dof / 2)", "(statistic / 2)")}) AS p_value
    FROM sums)
SELECT *, {_STATUS} FROM tests
"""


def build_drift_tests_sql(group_col: str) -> str:
    """Return SQL for the KS and chi-square tests against the baseline profile, grouped by a feature log column."""
    return f"SELECT * FROM ({_ks_tests_sql(group_col)}) UNION ALL BY NAME SELECT * FROM ({_chi_square_tests_sql(group_col)})"


TRAINING_PROFILE = f"""
WITH seen AS (SELECT * FROM ({OBSERVATIONS}) WHERE origin = 'train' AND value IS NOT NULL),
numerical AS (
    SELECT feature, 'numerical' AS kind, avg(number) AS mean, stddev(number) AS std
    FROM seen GROUP BY feature HAVING count(DISTINCT number) > 2),
shares AS (
    SELECT feature, category, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS proportion
    FROM seen ANTI JOIN numerical USING (feature) GROUP BY feature, category)
SELECT * FROM numerical
UNION ALL BY NAME
SELECT feature, 'categorical' AS kind, list(struct_pack(category, proportion) ORDER BY category) AS shares
FROM shares GROUP BY feature
"""

NUMERICAL_DRIFT = f"SELECT feature, n, statistic AS ks_statistic, p_value, status FROM ({_ks_tests_sql('everything')})"

CATEGORICAL_DRIFT = f"""
SELECT feature, n AS n_matched, dof, statistic AS chi_square, p_value, status FROM ({_chi_square_tests_sql("everything")})
"""

DRIFT_PER_JOB = f"""
SELECT codigo_vaga, row_count, count(feature)::INT AS tests,
       coalesce(list(feature ORDER BY feature) FILTER (p_value < 0.05), []) AS drifted_features,
       min(p_value) AS min_p_value
FROM (SELECT codigo_vaga, count(*) AS row_count FROM ({FEATURE_LOG}) WHERE origin = 'production' GROUP BY ALL)
LEFT JOIN ({build_drift_tests_sql("codigo_vaga")}) USING (codigo_vaga)
GROUP BY codigo_vaga, row_count
"""

DAILY_DRIFT = f"""
SELECT log_date, feature, test_type, p_value, min(p_value) OVER (PARTITION BY log_date) AS day_min_p_value, status
FROM ({build_drift_tests_sql("log_date")})
"""

TWO_SAMPLE_DRIFT = f"""
WITH steps AS (
    SELECT feature, count(*) FILTER (origin = 'train') OVER whole AS n_train,
           count(*) FILTER (origin = 'production') OVER whole AS n_production,
           count(*) FILTER (origin = 'train') OVER so_far / n_train
           - count(*) FILTER (origin = 'production') OVER so_far / n_production AS gap
    FROM ({OBSERVATIONS}) WHERE number IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY number)),
gaps AS (
    SELECT feature, n_train, n_production, max(abs(gap)) AS ks_statistic
    FROM steps WHERE n_train > 0 AND n_production > 0 GROUP BY ALL),
tests AS (
    SELECT *, {_kolmogorov_sql("ks_statistic * sqrt(n_train * n_production / (n_train + n_production))")} AS p_value
    FROM gaps)
SELECT *, {_STATUS} FROM tests
"""

COERCED_VALUES = f"""
SELECT origin, feature, count(number) AS numeric_values, count(*) - count(value) AS null_values,
       count(value) - count(number) AS failed_values, min(number) AS min_value, max(number) AS max_value
FROM ({OBSERVATIONS}) GROUP BY ALL
"""

DAILY_SNAPSHOT_STATS = f"""
SELECT log_date, count(*) AS row_count, count(DISTINCT codigo_vaga) AS jobs,
       min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM ({FEATURE_LOG}) WHERE origin = 'production' GROUP BY ALL
"""
