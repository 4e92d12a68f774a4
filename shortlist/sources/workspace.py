"""The workspace directory where jobs store their tables, models and reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shortlist.session import apply_defaults, get_checkpoint_dir
from shortlist.sources.inputs import compute_fingerprint
from shortlist.sources.outputs import BucketedTable, JsonDocument, Output, Table


class Workspace:
    """Named outputs under a root directory. Jobs that share a root reuse each other's completed stages.

    The root defaults to a new directory under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = apply_defaults(spark)
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/shortlist/{uuid.uuid4().hex}"
        ).rstrip("/")

    @classmethod
    def for_models(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> Workspace:
        """Return the model workspace.

        The default root is derived from the application id and ``data_dir``, so scoring can load what training saved.
        """
        fingerprint = compute_fingerprint(
            spark.sparkContext.applicationId, str(data_dir)
        )
        return cls(
            spark, root or f"{get_checkpoint_dir(spark)}/shortlist/models-{fingerprint}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def bucketed_table(self, name: str) -> BucketedTable:
        return BucketedTable(self.spark, self.path(name))

    def document(self, name: str) -> JsonDocument:
        return JsonDocument(self.spark, self.path(name))

    def output(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def stage(
        self,
        name: str,
        stamp: str | None,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table if its latest committed version matches ``stamp``; otherwise build and write it first."""
        table = self.table(name)
        return (
            table.read()
            if table.has_stamp(stamp)
            else table.write(build_fn(), partition_by, stamp)
        )
