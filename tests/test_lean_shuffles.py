"""Tests that shuffle volume, storage size and memory use stay low for wide rows."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from shortlist.functions.vectors import cosine, compress_vector
from shortlist.models import pca
from shortlist.queries import vectors
from tests.support import to_sorted_tuples


def get_shuffled_columns(df):
    """Return the names of the columns shuffled by the physical plan, once per Exchange node."""

    def collect_exchange_columns(plan):
        names = (
            list(plan.schema().fieldNames()) if plan.nodeName() == "Exchange" else []
        )
        return names + [
            name
            for i in range(plan.children().size())
            for name in collect_exchange_columns(plan.children().apply(i))
        ]

    return collect_exchange_columns(
        df._jdf.queryExecution().executedPlan().initialPlan()
    )


def test_reading_updated_table_does_not_shuffle_text_column(
    spark, workspace, as_on_a_cluster
):
    def make_df(step, text):
        return spark.range(0, 70_000, step, 2).withColumn("text", F.lit(text))

    table = workspace.table("t")
    table.write(make_df(1, "stored"))
    table.replace_groups(make_df(3, "").select("id"), make_df(6, "replaced"))
    table.upsert(make_df(10, "upserted"), ["id"])
    expected = {
        key: "stored" if key % 3 else "replaced"
        for key in range(70_000)
        if key % 6 != 3
    }
    expected |= dict.fromkeys(range(0, 70_000, 10), "upserted")
    assert "text" not in get_shuffled_columns(table.read()) and to_sorted_tuples(
        table.read()
    ) == sorted(expected.items())


def test_compressed_vectors_are_smaller_and_preserve_cosine_similarity(spark):
    vec_a, vec_b = np.random.default_rng(2).normal(size=(2, 384)).tolist()
    cases = [
        vec_a,
        vec_b,
        [0.0] * 384,
        None,
        vec_a[1:],
        [None, *vec_a[1:]],
        [np.inf, *vec_a[1:]],
        [np.nan, *vec_a[1:]],
    ]
    rows = [(row_id, vector, vec_b) for row_id, vector in enumerate(cases)]
    df = spark.createDataFrame(rows, "id int, a array<float>, b array<float>")
    compressed_df = df.withColumns(
        {col_name: compress_vector(col_name) for col_name in "ab"}
    )
    expected = to_sorted_tuples(df.select("id", cosine("a", "b")))
    assert (
        to_sorted_tuples(compressed_df.select("id", cosine("a", "b", are_packed=True)))
        == expected
    )
    assert [value is None for _, value in expected] == [False] * 2 + [True] * 6 and len(
        compressed_df.first().a
    ) < 4 * 384


def test_tables_are_written_with_zstd_compression(spark, workspace):
    table = workspace.table("t")
    table.write(spark.range(0, 10, 1, 1))
    (parquet_file,) = Path(table.folder()).glob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"


def test_pca_summary_merge_peak_memory_is_below_batch_size():
    values = np.random.default_rng(1).random((20_000, 384), np.float32)
    means = pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, 384, np.int32), values.ravel()
    )
    scatter = pa.nulls(len(values), pa.list_(pa.float64()))
    batch = pa.record_batch(
        {"n": np.ones(len(values), int), "mean": means, "scatter": scatter}
    )
    tracemalloc.start()
    try:
        (merged,) = pca._make_summary_merger(384)([batch])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < values.nbytes
    covariance = merged["scatter"].flatten().to_numpy().reshape(384, 384) / (
        len(values) - 1
    )
    np.testing.assert_allclose(covariance, np.cov(values.T), atol=1e-12)
