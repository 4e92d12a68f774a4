"""Spark session configuration and helpers that truncate lineage through the checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shortlist.sources.files import HadoopFileSystem, TempDir

Item, Result = TypeVar("Item"), TypeVar("Result")

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value of a duplicate key in an exported record. By default Spark rejects the whole file.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming deduplication keeps every id in state, which would not fit on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Boosting iterations and micro-batches reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shortlist").config(
        map={**STARTUP_SETTINGS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults that the jobs rely on, without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully use the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def fits_a_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` is within the auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shortlist-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that all consumers see the same data, even after executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_temp_dir(spark: SparkSession) -> TempDir:
    """Create a temporary directory that is shared by all executors and deleted when the application exits."""
    parent = f"{get_checkpoint_dir(spark)}/shortlist"
    return HadoopFileSystem(spark, parent).scratch(parent)


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back, using the ``reader`` session if given.

    Like a checkpoint, the result survives executor loss. Unlike a checkpoint, it is compressed, supports column
    pruning, and gives the optimizer size statistics.
    """
    return _read_materialized(rows, create_temp_dir(rows.sparkSession), reader)


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files on exit. Use for large tables that are only read inside the block."""
    temp_dir = create_temp_dir(rows.sparkSession)
    try:
        yield _read_materialized(rows, temp_dir, reader)
    finally:
        temp_dir.remove()


def _read_materialized(
    rows: DataFrame, temp_dir: TempDir, reader: SparkSession | None
) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.parquet(f"{temp_dir.path}/rows", compression="zstd")
    return (
        (reader or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(f"{temp_dir.path}/rows")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, so that Spark deletes a write's shuffle files as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Map ``func`` over ``items`` in threads. Jobs inherit the caller's job group and can be cancelled together."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
