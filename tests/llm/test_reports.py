"""Tests for the reports' digest columns and the physical plans of operators that must run entirely in the JVM."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.readwriter import DataFrameWriter
from tokenizers import Tokenizer

from shortlist.cli import main
from shortlist.llm import queries
from shortlist.sources.inputs import create_small_df
from tests.llm.corpus import documents, sort_rows, generate_text, get_tokenizer_path

SHARED_TEXT = generate_text(1, 60)
ROWS = [(1, f"{SHARED_TEXT} a"), (2, f"b\n{SHARED_TEXT}\tc  d"), (3, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    # Synthetic benchmark items.
    items = [(9, "C, d"), (10, SHARED_TEXT), (11, "absent")]
    create_small_df(spark, items, "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_lengths_and_checksums(tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encoded = (
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in ROWS
    )
    return [(len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for ids in encoded]


def test_deduplication_reports_hash_retained_text(spark, folder):
    shared_bytes = len(SHARED_TEXT.encode())
    assert sort_rows(queries.repeated_bytes_report(spark, folder).collect()) == [
        (1, shared_bytes + 2, shared_bytes, 1, sha256(" a")),
        (2, shared_bytes + 7, shared_bytes, 1, sha256("b\n\tc  d")),
        (3, 0, 0, 0, sha256("")),
    ]
    assert sort_rows(queries.copied_passages_report(spark, folder).collect()) == [
        (1, 61, 0, sha256(ROWS[0][1])),
        (2, 63, 60, sha256("b c d")),
        (3, 0, 0, sha256("")),
    ]


def test_contamination_report_sorts_item_ids_as_strings(spark, folder, tmp_path):
    main(
        [
            "contamination_report",
            "--data-dir",
            folder,
            "--output",
            f"{tmp_path}/report",
        ],
        modules=[queries],
    )
    assert sort_rows(spark.read.parquet(f"{tmp_path}/report").collect()) == [
        (1, 61, 60, 1, sha256("10"), True),
        (2, 63, 62, 2, sha256("10,9"), True),
        (3, 0, 0, 0, sha256(""), False),
    ]


def test_token_reports_checksum_token_ids(spark, folder):
    packing_rows = sorted(queries.packing_report(spark, folder).collect())
    token_file_rows = sorted(queries.token_file_report(spark, folder).collect())
    assert [
        (row.length, row.ids_crc32) for row in packing_rows
    ] == compute_lengths_and_checksums("byte_bpe_50k")
    assert [
        (row.n_tokens, row.ids_crc32) for row in token_file_rows
    ] == compute_lengths_and_checksums("word_bpe_49k")


@pytest.mark.parametrize(
    "report", [queries.quality_report, queries.secret_report, queries.license_report]
)
def test_rule_based_scans_run_entirely_in_jvm(spark, folder, monkeypatch, report):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    captured_dfs.append(report(spark, folder))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        node in plans
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
