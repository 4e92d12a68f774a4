"""Streaming ingestion of export files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shortlist.plans.loading import apply_exports
from shortlist.sources.workspace import Workspace
from shortlist.streaming.runner import start


def start_export_loader(
    workspace: Workspace, files_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the three ``delivered_<kind>`` tables, their ledger and the quarantine table."""
    return start(
        workspace,
        "export_loader",
        files_df,
        partial(apply_exports, workspace),
        interval,
    )
