"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import pytest
from shortlist.sources.inputs import Inputs
from shortlist.sources.outputs import Table
from shortlist.streaming import telemetry
from tests.support import at, append_tables, to_sorted_tuples


def test_watermark_drops_only_events_later_than_max_delay(spark, tmp_path, workspace):
    for event_times in ([0, 10_000], [10_000, 9_990, 1]):
        route = {"http_method": "GET", "endpoint": "/"}
        rows = [
            {"request_id": event_time, "requested_at": at(event_time), **route}
            for event_time in event_times
        ]
        requests_df = Inputs(spark, append_tables(tmp_path, api_requests=rows)).stream(
            "api_requests"
        )
        aggregation = telemetry.requests_per_minute(requests_df, max_delay="1 hour")
        aggregation.start(workspace).awaitTermination()
    assert to_sorted_tuples(aggregation.read(workspace), "requests") == [(1,), (2,)]
