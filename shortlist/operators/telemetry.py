"""Traffic and latency metrics for the ranking service, computed from its request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.parsing import is_finite
from shortlist.operators.ordering import add_running_totals
from shortlist.session import materialize

ROUTE_KEYS = ("http_method", "endpoint")
METRICS_ENDPOINT = "/metrics"
DASHBOARD_EXCLUDED_ENDPOINTS = (METRICS_ENDPOINT, "/favicon.ico")

# Inclusive upper bounds of the latency histogram in seconds. A final +Inf bucket covers longer durations.
LATENCY_BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)
PERCENTILES = (50, 95, 99)
LATENCY_QUANTILES = {f"p{percent}": percent / 100 for percent in PERCENTILES}

# p95 latency thresholds, in milliseconds, at or above which the service is reported as slow or critical.
SLOW_MS, CRITICAL_MS = 1000, 2000

FIVE_MINUTES = 300


def on_dashboard() -> Column:
    return ~F.col("endpoint").isin(*DASHBOARD_EXCLUDED_ENDPOINTS)


def has_valid_duration() -> Column:
    return is_finite("duration_seconds") & (F.col("duration_seconds") >= 0)


def filter_timed_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a valid duration, excluding those to the metrics endpoint."""
    return requests.filter(
        (F.col("endpoint") != METRICS_ENDPOINT) & has_valid_duration()
    )


def time_window(
    time_col: str, window_seconds: int, slide_seconds: int | None = None
) -> Column:
    return F.window(
        time_col,
        f"{window_seconds} seconds",
        f"{slide_seconds or window_seconds} seconds",
    )


def compute_window_rates(
    events: DataFrame,
    time_col: str,
    window_seconds: int,
    slide_seconds: int | None = None,
    keys: Sequence[str] = (),
    name: str = "requests",
) -> DataFrame:
    """Compute event counts and per-second rates in clock-aligned windows. Supports batch and streaming input."""
    counts = events.groupBy(
        time_window(time_col, window_seconds, slide_seconds), *keys
    ).agg(F.count("*").alias(name))
    return counts.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        *keys,
        name,
        f"{name} / {window_seconds} AS per_second",
    )


def _cumulative_bucket_counts() -> Column:
    """Return an aggregate expression that counts the valid durations at or below each bucket bound."""
    counts = [
        f"count_if(duration_seconds BETWEEN 0 AND {bound}D)"
        for bound in LATENCY_BUCKET_BOUNDS
    ]
    return F.array(*map(F.expr, counts), F.count_if(has_valid_duration())).alias(
        "cumulative_counts"
    )


def _bucket_quantile_sql(percent: int) -> str:
    """Return SQL that interpolates a percentile from ``cumulative_counts``, using integer math to find the bucket."""
    rank = f"({percent} * cumulative_counts[{len(LATENCY_BUCKET_BOUNDS)}])"
    cases, lower, prev_count = [], 0.0, "0"
    for i, upper in enumerate(LATENCY_BUCKET_BOUNDS):
        cum_count = f"(100 * cumulative_counts[{i}])"
        offset = f"({upper}D - {lower}D) * ({rank} - {prev_count}) / ({cum_count} - {prev_count})"
        cases.append(f"WHEN {cum_count} >= {rank} THEN {lower}D + {offset}")
        lower, prev_count = upper, cum_count
    return f"CASE WHEN {rank} = 0 THEN NULL {' '.join(cases)} ELSE {lower}D END"


def build_latency_histograms(
    requests: DataFrame, keys: Sequence[str], window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Return each window's latency histogram and the percentiles a dashboard would estimate from it."""
    window = time_window("requested_at", window_seconds)
    histograms = (
        filter_timed_requests(requests)
        .groupBy(window, *keys)
        .agg(_cumulative_bucket_counts())
    )
    return histograms.selectExpr(
        "window.start AS window_start",
        *keys,
        f"cumulative_counts[{len(LATENCY_BUCKET_BOUNDS)}] AS n",
        "cumulative_counts",
        *[f"{_bucket_quantile_sql(percent)} AS p{percent}" for percent in PERCENTILES],
    )


def _generate_slot_range(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Generate every ``slot`` from the minimum to the maximum in ``df``, in chunks to limit array size."""
    chunks = df.selectExpr("min(slot) AS first", "max(slot) AS last").selectExpr(
        f"explode(sequence(first, last, {chunk_size})) AS start", "last"
    )
    return chunks.selectExpr(
        f"explode(sequence(start, least(start + {chunk_size - 1}, last))) AS slot"
    )


def build_traffic_overview(
    requests: DataFrame, window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Return traffic, running total and latency level per window, including empty ones between the first and last."""
    active_windows = materialize(
        requests.filter(on_dashboard())
        .groupBy(
            F.expr(f"floor(unix_seconds(requested_at) / {window_seconds}) AS slot")
        )
        .agg(F.count("*").alias("requests"), _cumulative_bucket_counts())
        .selectExpr("slot", "requests", f"1000 * {_bucket_quantile_sql(95)} AS p95_ms")
    )
    all_windows = (
        _generate_slot_range(active_windows)
        .join(active_windows, "slot", "left")
        .fillna(0, ["requests"])
    )
    return add_running_totals(
        all_windows, [], ["slot"], {"total_requests": "requests"}
    ).selectExpr(
        f"timestamp_seconds(slot * {window_seconds}) AS window_start",
        "requests",
        f"requests / {window_seconds} AS requests_per_second",
        "total_requests",
        "p95_ms",
        f"""CASE WHEN p95_ms < {SLOW_MS} THEN 'ok' WHEN p95_ms < {CRITICAL_MS} THEN 'slow'
                 WHEN p95_ms IS NOT NULL THEN 'critical' END AS latency_level""",
    )
