"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist.session import apply_defaults, get_parallelism
from shortlist.sources.files import HadoopFileSystem
from shortlist.sources.schemas import SCHEMAS

# Streams process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
BATCH_BYTES = 64 * 2**30

# Parquet files are split at row group boundaries, and row groups are usually no larger than this.
_ROW_GROUP_BYTES = 128 * 2**20

# Maps each embedding column to the table that stores it.
VECTOR_TABLES = {"emb_cv": "cv_vectors", "emb_vaga": "vaga_vectors"}


def compute_fingerprint(*parts: object) -> str:
    """Return a short hash of a stage's inputs and settings, used to detect changes to either."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


class FlatTables(NamedTuple):
    """Jobs, applications and candidates. Job ids and candidate ids are unique in their own tables."""

    vagas: DataFrame
    prospects: DataFrame
    applicants: DataFrame


class Inputs:
    """Reader for a data directory that stores each table as a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return HadoopFileSystem(self.spark, self.folder).exists(self.path(name))

    def stamp(self, *names: str) -> str:
        """Fingerprint tables by their file paths, sizes and modification times, without reading any data."""
        return self.stamp_of_paths(*map(self.path, names))

    def stamp_of_paths(self, *paths: str) -> str:
        fs = HadoopFileSystem(self.spark, self.folder)
        return compute_fingerprint(*map(fs.listing, paths))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist yet."""
        return (
            self.read(name)
            if self.has(name)
            else create_small_df(self.spark, [], SCHEMAS[name])
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        path = self.path(name)
        fs = HadoopFileSystem(self.spark, path)
        if fs.is_file(path) or not fs.exists(path):
            # The file source requires an existing directory or a glob, so express the path as a glob.
            path = f"{self.folder}/{{{name}}}.parquet"
        return reader.parquet(path)

    def flat(self) -> FlatTables:
        return FlatTables(*(self.read(name) for name in FlatTables._fields))

    def vectors(self) -> dict[str, DataFrame]:
        return {column: self.read(name) for column, name in VECTOR_TABLES.items()}


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark their size and avoids Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too few and too small to use all cores."""
    spark = df.sparkSession
    paths = df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    sizes = (
        size
        for path in paths
        for _, size, _ in HadoopFileSystem(spark, unquote(path)).listing(unquote(path))
    )
    if len(paths) >= num_cores or sum(sizes) >= num_cores * _ROW_GROUP_BYTES:
        return df
    return df.repartition(get_parallelism(spark))
