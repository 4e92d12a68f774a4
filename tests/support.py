"""Shared test helpers for building small tables, running DuckDB queries, and comparing rows."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist.sources.files import HadoopFileSystem
from shortlist.sources.schemas import SCHEMAS

# Force small tables through the same code paths as large ones: shuffle joins and groups split across partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on a fixed reference date."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def append_tables(data_dir: Path, **tables: list[Mapping[str, Any]] | pa.Table) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Columns missing from a row are null."""
    for name, rows in tables.items():
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            )
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        # Write to a temporary path and rename, so a running streaming query never sees a partial file.
        pq.write_table(rows, data_dir / "draft")
        (data_dir / "draft").rename(
            data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def stored(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, "documents", "pages", "benchmark"):
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at_write(name: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a failure after output ``name`` writes its data files but before it writes its commit marker."""
    original_create = HadoopFileSystem.create
    write_counter = count()

    def create_or_fail(fs: HadoopFileSystem, path: str, content: bytes) -> None:
        if Path(path).parent.name == name and next(write_counter) >= after:
            raise RuntimeError("stopped for the test")
        original_create(fs, path, content)

    with patch.object(HadoopFileSystem, "create", create_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def _sort_key(value: Any) -> tuple:
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return 3, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value + math.pi * 1e-8, 7))
    return (0,) if value is None else (2, value)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, differences
