"""Streaming aggregates for the service dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.functions.parsing import is_finite
from shortlist.operators.summaries import approximate_quantiles
from shortlist.operators.telemetry import (
    FIVE_MINUTES,
    LATENCY_QUANTILES,
    ROUTE_KEYS,
    time_window,
    on_dashboard,
    filter_timed_requests,
    compute_window_rates,
)
from shortlist.sources.workspace import Workspace
from shortlist.streaming.runner import keep_table_current, once_per_id


@dataclass(frozen=True)
class StreamingAggregate:
    """A streaming aggregate with its key columns and the name of its sink table."""

    name: str
    keys: Sequence[str]
    aggregate: DataFrame

    def start(
        self, workspace: Workspace, interval: str | None = None
    ) -> StreamingQuery:
        return keep_table_current(
            workspace, self.name, self.aggregate, self.keys, interval
        )

    def read(self, workspace: Workspace) -> DataFrame:
        return workspace.table(self.name).read_or_empty(self.aggregate.schema)


def _deduplicate_requests(requests_df: DataFrame, max_delay: str | None) -> DataFrame:
    return once_per_id(requests_df, "request_id", "requested_at", max_delay)


def request_totals(
    requests_df: DataFrame, max_delay: str | None = None
) -> StreamingAggregate:
    totals_df = (
        _deduplicate_requests(requests_df, max_delay)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("requests"))
    )
    return StreamingAggregate(
        "request_totals",
        ROUTE_KEYS,
        totals_df.withColumn("on_dashboard", on_dashboard()),
    )


def requests_per_minute(
    requests_df: DataFrame, max_delay: str | None = None
) -> StreamingAggregate:
    rates_df = compute_window_rates(
        _deduplicate_requests(requests_df, max_delay),
        "requested_at",
        60,
        keys=ROUTE_KEYS,
    )
    return StreamingAggregate(
        "requests_per_minute",
        ["window_start", *ROUTE_KEYS],
        rates_df.drop("window_end"),
    )


def sliding_request_rate(
    requests_df: DataFrame, max_delay: str | None = None, slide: int = 15
) -> StreamingAggregate:
    rates_df = compute_window_rates(
        _deduplicate_requests(requests_df, max_delay),
        "requested_at",
        FIVE_MINUTES,
        slide,
    )
    return StreamingAggregate("sliding_request_rate", ["window_start"], rates_df)


def latency_percentiles(
    requests_df: DataFrame, max_delay: str | None = None
) -> StreamingAggregate:
    """Estimate latency percentiles per endpoint and five-minute window.

    Each window's state is a quantile sketch, so state size barely grows with request volume.
    """
    timed_df = _deduplicate_requests(filter_timed_requests(requests_df), max_delay)
    windowed_df = timed_df.select(
        time_window("requested_at", FIVE_MINUTES), "endpoint", "duration_seconds"
    )
    quantiles_df = approximate_quantiles(
        windowed_df,
        ["window", "endpoint"],
        "duration_seconds",
        LATENCY_QUANTILES,
        accuracy=2000,
    )
    result_df = quantiles_df.selectExpr(
        "window.start AS window_start", "endpoint", "n", *LATENCY_QUANTILES
    )
    return StreamingAggregate(
        "latency_percentiles", ["window_start", "endpoint"], result_df
    )


def prediction_rate(
    scores_df: DataFrame, max_delay: str | None = None
) -> StreamingAggregate:
    predictions_df = once_per_id(
        scores_df.filter(is_finite("score")), "score_id", "scored_at", max_delay
    )
    rates_df = compute_window_rates(
        predictions_df,
        "scored_at",
        FIVE_MINUTES,
        keys=["model_type"],
        name="predictions",
    )
    return StreamingAggregate(
        "prediction_rate", ["window_start", "model_type"], rates_df.drop("window_end")
    )
