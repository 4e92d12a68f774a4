"""DuckDB reference SQL for the ``telemetry`` queries, run against views named after the input tables."""

from shortlist.operators.telemetry import LATENCY_BUCKET_BOUNDS

_BUCKET_BOUNDS = f"({list(LATENCY_BUCKET_BOUNDS)}::DOUBLE[] || ['inf'::DOUBLE])"
_CUMULATIVE_COUNTS = f"list_transform({_BUCKET_BOUNDS}, lambda bound: len(list_filter(durations, lambda x: x <= bound)))"


def window_start_sql(timestamp_col: str, window_seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned tumbling window that contains a timestamp."""
    return f"to_timestamp(floor(epoch_us({timestamp_col}) / {window_seconds}e6) * {window_seconds})"


def _bucket_quantile_sql(percentile: int) -> str:
    bucket_index = f"(len(list_filter(cumulative_counts, lambda x: 100 * x < {percentile} * n)) + 1)"
    lower_bound = f"coalesce({_BUCKET_BOUNDS}[{bucket_index} - 1], 0)"
    count_below = f"coalesce(cumulative_counts[{bucket_index} - 1], 0)"
    bucket_fraction = f"({percentile} * n - 100 * {count_below}) / (100 * (cumulative_counts[{bucket_index}] - {count_below}))"
    return f"CASE WHEN {bucket_index} = 15 THEN 10 ELSE {lower_bound} + ({_BUCKET_BOUNDS}[{bucket_index}] - {lower_bound}) * {bucket_fraction} END"


REQUESTS = """
SELECT DISTINCT *, CASE WHEN isfinite(duration_seconds) AND duration_seconds >= 0 THEN duration_seconds END AS duration
FROM api_requests
"""

TIMED_REQUESTS = (
    f"SELECT * FROM ({REQUESTS}) WHERE endpoint <> '/metrics' AND duration IS NOT NULL"
)

LATENCY_QUANTILES = f"""
SELECT http_method, endpoint, count(*) AS n, quantile_cont(duration, 0.5) AS p50, quantile_cont(duration, 0.95) AS p95,
       quantile_cont(duration, 0.99) AS p99
FROM ({TIMED_REQUESTS}) GROUP BY ALL
"""

BUCKET_QUANTILES = f"""
WITH windows AS (
    SELECT {window_start_sql("requested_at", 300)} AS window_start, http_method, endpoint, count(*) AS n,
           list(duration) AS durations
    FROM ({TIMED_REQUESTS}) GROUP BY ALL)
SELECT *, {_bucket_quantile_sql(50)} AS p50, {_bucket_quantile_sql(95)} AS p95, {_bucket_quantile_sql(99)} AS p99
FROM (SELECT * EXCLUDE (durations), {_CUMULATIVE_COUNTS} AS cumulative_counts FROM windows)
"""

SERVICE_OVERVIEW = f"""
WITH busy AS (
    SELECT floor(epoch_us(requested_at) / 300e6)::BIGINT AS slot, count(*) AS seen, count(duration) AS n,
           list(duration) AS durations
    FROM ({REQUESTS}) WHERE endpoint NOT IN ('/metrics', '/favicon.ico') GROUP BY ALL),
windows AS (
    SELECT slot, coalesce(seen, 0) AS requests, CASE WHEN n > 0 THEN 1000 * {_bucket_quantile_sql(95)} END AS p95_ms
    FROM (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM busy)
    LEFT JOIN (SELECT *, {_CUMULATIVE_COUNTS} AS cumulative_counts FROM busy) USING (slot))
SELECT to_timestamp(slot * 300) AS window_start, requests, requests / 300 AS requests_per_second,
       (sum(requests) OVER (ORDER BY slot))::BIGINT AS total_requests, p95_ms,
       CASE WHEN p95_ms < 1000 THEN 'ok' WHEN p95_ms < 2000 THEN 'slow' WHEN p95_ms >= 2000 THEN 'critical' END
           AS latency_level
FROM windows
"""
