"""Versioned outputs with atomic overwrites and incremental updates.

Each write goes to a new version directory and is committed by creating a small ``.json`` manifest next to it. A failed
job therefore leaves the previous version intact, and a job can safely read the table it is about to overwrite. Nothing
is deleted here; ``Output.obsolete`` lists the paths a retention job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from shortlist.operators.bitmaps import add_membership_flag
from shortlist.operators.joins import KEYS_PER_TASK, skew_aware_join
from shortlist.session import fits_a_broadcast, get_parallelism
from shortlist.sources.files import HadoopFileSystem
from shortlist.sources.inputs import create_small_df, compute_fingerprint

_FULL, _CHANGE = "full", "change"
_MANIFEST_SUFFIX = ".json"

# Delta operations: insert the row, delete earlier rows with the same key (a tombstone), or do both.
_INSERT = "insert"
_CLEAR = "clear"
_UPSERT = "upsert"

# Job and candidate texts and vectors repeat across many rows, at distances beyond the default codec's window.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}


class Output:
    """A versioned output stored as a directory, such as a saved model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        return bool(self._versions())

    def folder(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"Nothing complete has been written to {self.path}")
        return f"{self.path}/{versions[-1]}"

    def stamp(self) -> str | None:
        """Return the latest version's stamp, a fingerprint of the input it was built from."""
        return self._receipt()["stamp"]

    def has_stamp(self, stamp: str | None) -> bool:
        return stamp is not None and self.exists() and self.stamp() == stamp

    def obsolete(self) -> list[str]:
        """Return the paths of superseded and uncommitted versions, which new readers don't need."""
        live_versions = set(self._live())
        names = self.files.names(self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.removesuffix(_MANIFEST_SUFFIX) not in live_versions
        ]

    @contextmanager
    def replacing(self, stamp: str | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block exits without an error."""
        with self._publishing(_FULL, {"stamp": stamp}) as (version_dir, _):
            yield version_dir

    @contextmanager
    def _publishing(
        self, kind: str, manifest: dict[str, Any]
    ) -> Iterator[tuple[str, int]]:
        versions = self._versions()
        version = int(versions[-1].partition("-")[0]) + 1 if versions else 1
        version_dir = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:8]}-{compute_fingerprint(manifest['stamp'])}"
        yield version_dir, version
        self.files.create(version_dir + _MANIFEST_SUFFIX, json.dumps(manifest).encode())

    def _receipt(self) -> dict[str, Any]:
        return json.loads(self.files.read(self.folder() + _MANIFEST_SUFFIX))

    def _versions(self) -> list[str]:
        return [
            name.removesuffix(_MANIFEST_SUFFIX)
            for name in self.files.names(self.path)
            if name.endswith(_MANIFEST_SUFFIX)
        ]

    def _live(self) -> list[str]:
        """Return the latest full snapshot and the deltas committed after it."""
        versions = self._versions()
        return versions[
            max((i for i, name in enumerate(versions) if _FULL in name), default=0) :
        ]


class JsonDocument(Output):
    """A small versioned JSON document, such as settings or metrics."""

    def write(self, content: Any, stamp: str | None = None) -> None:
        with self.replacing(stamp) as version_dir:
            write_json(self.spark, f"{version_dir}/content.json", content)

    def read(self) -> Any:
        return read_json(self.spark, f"{self.folder()}/content.json")


class Table(Output):
    """A merge-on-read table that supports full overwrites and incremental deltas.

    Stamped deltas are idempotent: one whose stamp matches a live version is treated as a replay and skipped.
    """

    # Reads merge every delta since the last snapshot, so compact into a new snapshot after this many.
    MAX_CHANGES = 20

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the new version."""
        manifest = {
            "stamp": stamp,
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "keys": [],
        }
        with self._publishing(_FULL, manifest) as (version_dir, _):
            df.write.format(file_format).partitionBy(*partition_by).save(
                version_dir, **_WRITE_OPTIONS.get(file_format, {})
            )
        return self.read()

    def append(self, df: DataFrame, stamp: str | None = None) -> None:
        self._change(df.withColumn("_op", F.lit(_INSERT)), [], stamp)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], stamp: str | None = None
    ) -> None:
        """Insert or replace rows by ``keys``, which must be non-null and unique in ``df``."""
        self._change(df.withColumn("_op", F.lit(_UPSERT)), keys, stamp)

    def replace_groups(
        self, keys_df: DataFrame, df: DataFrame, stamp: str | None = None
    ) -> None:
        """Atomically delete all rows matching the distinct keys in ``keys_df`` and insert ``df``."""
        tombstones_df = keys_df.withColumn("_op", F.lit(_CLEAR))
        delta_df = df.withColumn("_op", F.lit(_INSERT)).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        self._change(delta_df, keys_df.columns, stamp)

    def read(self) -> DataFrame:
        """Read the latest snapshot merged with its deltas, excluding deleted and superseded rows.

        If the changed keys are too large to broadcast, only keys and row positions are shuffled to find those rows.
        """
        manifest = self._receipt()
        schema = StructType.fromJson(manifest["schema"])
        snapshot_path, *delta_paths = [f"{self.path}/{name}" for name in self._live()]
        df = self.spark.read.load(snapshot_path, manifest["format"], schema)
        if delta_paths:
            delta_schema = (
                StructType([*schema.fields])
                .add("_op", "string")
                .add("_version", "long")
            )
            delta_df = self.spark.read.load(
                delta_paths, manifest["format"], delta_schema
            )
            # All-numeric rows are as cheap to shuffle as their row positions.
            has_wide_rows = not all(
                isinstance(field.dataType, NumericType) for field in schema
            )
            if (
                use_positions := has_wide_rows
                and manifest["keys"]
                and manifest["format"] == "parquet"
            ):
                position_cols = {
                    "_file": F.col("_metadata.file_path"),
                    "_index": F.col("_metadata.row_index"),
                }
                df = df.withColumns(position_cols)
                delta_df = delta_df.withColumns(position_cols)
            df = df.withColumn("_version", F.lit(0)).unionByName(
                delta_df.filter(F.col("_op") != _CLEAR).drop("_op")
            )
            if keys := manifest["keys"]:
                deletes_df = (
                    delta_df.filter(F.col("_op") != _INSERT)
                    .groupBy(*keys)
                    .agg(F.max("_version").alias("_since"))
                )
                if use_positions and not fits_a_broadcast(deletes_df):
                    matched_df = skew_aware_join(
                        df.select(*keys, "_version", *position_cols), deletes_df, keys
                    )
                    df = add_membership_flag(
                        df,
                        matched_df.filter("_version < _since"),
                        "_index",
                        "_hidden",
                        ["_file"],
                    )
                    df = df.filter("NOT _hidden")
                else:
                    df = skew_aware_join(df, deletes_df, keys, "left").filter(
                        "_since IS NULL OR _version >= _since"
                    )
        return df.select(*schema.names)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        return self.read() if self.exists() else create_small_df(self.spark, [], schema)

    def pending_changes(self) -> int:
        """Return the number of deltas committed since the last snapshot."""
        return sum(_CHANGE in name for name in self._live())

    def _change(
        self, delta_df: DataFrame, keys: Sequence[str], stamp: str | None
    ) -> None:
        if not self.exists():
            self.write(delta_df.filter(F.col("_op") != _CLEAR).drop("_op"), stamp=stamp)
        elif stamp is None or not any(
            name.endswith(compute_fingerprint(stamp)) for name in self._live()
        ):
            manifest = self._receipt()
            if manifest["keys"] not in ([], list(keys)):
                raise ValueError(
                    f"{self.path} has changes by {manifest['keys']}; it cannot take one by {list(keys)}."
                )
            with self._publishing(
                _CHANGE, {**manifest, "stamp": stamp, "keys": list(keys)}
            ) as (version_dir, version):
                versioned_df = delta_df.withColumn(
                    "_version", F.lit(version).cast("long")
                )
                versioned_df.write.save(
                    version_dir,
                    manifest["format"],
                    **_WRITE_OPTIONS.get(manifest["format"], {}),
                )
            if keys and self.pending_changes() >= self.MAX_CHANGES:
                self.write(self.read(), stamp=stamp, file_format=manifest["format"])


class BucketedTable(Output):
    """A table hash-bucketed by one column. An update reads and rewrites only the affected buckets.

    The manifest maps each bucket to the version that last wrote it. The first update fixes the number of buckets.
    """

    def update(
        self,
        column: str,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        stamp: str | None = None,
    ) -> DataFrame:
        """Rewrite the buckets affected by ``batch_df`` by applying ``merge_fn`` to their rows, and read them back."""
        initial_manifest = {
            "buckets": KEYS_PER_TASK * get_parallelism(self.spark),
            "versions": {},
        }
        manifest = {
            **(self._receipt() if self.exists() else initial_manifest),
            "stamp": stamp,
        }
        bucket_col = F.pmod(F.xxhash64(column), F.lit(manifest["buckets"])).cast(
            "string"
        )
        affected_buckets = batch_df.agg(F.collect_set(bucket_col)).first()[0]
        if not self.has_stamp(stamp):
            merged_df = merge_fn(
                self.read_or_empty(batch_df.schema, affected_buckets)
            ).withColumn("bucket", bucket_col)
            with self._publishing(_FULL, manifest) as (version_dir, _):
                merged_df.hint("rebalance", "bucket").write.partitionBy(
                    "bucket"
                ).parquet(version_dir)
                manifest["versions"] |= dict.fromkeys(
                    affected_buckets, version_dir.rpartition("/")[2]
                )
        return self.read_or_empty(batch_df.schema, affected_buckets)

    def read_or_empty(
        self, schema: StructType | str, buckets: Iterable[str] | None = None
    ) -> DataFrame:
        versions = self._receipt()["versions"] if self.exists() else {}
        selected_buckets = (
            versions.keys() if buckets is None else versions.keys() & buckets
        )
        paths = [
            f"{self.path}/{versions[bucket]}/bucket={bucket}"
            for bucket in selected_buckets
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _live(self) -> list[str]:
        return (
            [*self._receipt()["versions"].values(), self._versions()[-1]]
            if self.exists()
            else []
        )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    HadoopFileSystem(spark, path).create(
        path, json.dumps(content, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(HadoopFileSystem(spark, path).read(path))
