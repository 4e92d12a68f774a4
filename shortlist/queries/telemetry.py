"""Traffic and latency metrics for the ranking service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortlist.operators.summaries import exact_quantiles
from shortlist.operators.telemetry import (
    LATENCY_QUANTILES,
    ROUTE_KEYS,
    build_latency_histograms,
    build_traffic_overview,
    filter_timed_requests,
)
from shortlist.sources.inputs import Inputs


def _load_distinct_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .read("api_requests")
        .select("request_id", "duration_seconds", *columns)
        .distinct()
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95 and p99 latency per HTTP method and endpoint."""
    timed_requests_df = filter_timed_requests(
        _load_distinct_requests(spark, data_dir, *ROUTE_KEYS)
    )
    return exact_quantiles(
        timed_requests_df, ROUTE_KEYS, "duration_seconds", LATENCY_QUANTILES
    )


def latency_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the dashboard's latency percentiles from fixed histogram buckets over five-minute windows."""
    return build_latency_histograms(
        _load_distinct_requests(spark, data_dir, "requested_at", *ROUTE_KEYS),
        ROUTE_KEYS,
    )


def service_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request count, running total and latency level per five-minute window, including empty windows."""
    return build_traffic_overview(
        _load_distinct_requests(spark, data_dir, "requested_at", "endpoint")
    )
