"""Queries that ingest and audit the raw JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import CANDIDATE_ID
from shortlist.operators.export_audit import field_audit
from shortlist.operators.flatten import heading
from shortlist.operators.merge import MERGED_COLUMNS
from shortlist.plans import loading
from shortlist.sources.exports import (
    APPLICANTS,
    PROSPECTS,
    VAGAS,
    export_members,
    latest_records,
    of_kind,
    read_exports,
)
from shortlist.sources.inputs import FlatTables, Inputs
from shortlist.sources.workspace import Workspace


def _ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    kind: str,
    from_json_lines: bool,
) -> DataFrame:
    workspace = Workspace(spark, work_dir)
    if from_json_lines:
        return loading.load_from_json_lines(workspace, kind)
    return loading.load_flat_table(
        workspace, read_exports(Inputs(spark, data_dir)), kind
    )


def ingest_applicants(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    from_json_lines: bool = False,
) -> DataFrame:
    """Write the flattened, cleaned candidate table from each candidate's latest exported record."""
    return _ingest(spark, data_dir, work_dir, APPLICANTS, from_json_lines)


def ingest_vagas(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    from_json_lines: bool = False,
) -> DataFrame:
    """Write the flattened, cleaned job table from each job's latest exported record."""
    return _ingest(spark, data_dir, work_dir, VAGAS, from_json_lines)


def ingest_prospects(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    from_json_lines: bool = False,
) -> DataFrame:
    """Write the flattened application table, with one row per entry in each job's latest prospect list."""
    return _ingest(spark, data_dir, work_dir, PROSPECTS, from_json_lines)


def export_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report load statistics for each export file and quarantine invalid files and records."""
    return loading.quarantine_exports(
        Workspace(spark, work_dir), read_exports(Inputs(spark, data_dir))
    )


def export_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields found in candidate and job records, counting blank, wrongly typed and missing values."""
    files_df = of_kind(read_exports(Inputs(spark, data_dir)), APPLICANTS, VAGAS)
    return field_audit(latest_records(export_members(files_df, with_text=True)))


def exports_to_json_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the exports to JSON Lines, a splittable format that later loads can read in parallel.

    Lists of many megabytes are chunked across multiple lines, each repeating the record's other fields.
    """
    lines_df = loading.write_json_lines(
        Workspace(spark, work_dir), read_exports(Inputs(spark, data_dir))
    )
    return lines_df.filter("part = 0").select(
        "kind", "record_id", "file_id", heading().alias("heading")
    )


def upsert_applicants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert exported candidates into the workspace copy of the applicants table and report each row's outcome."""
    inputs = Inputs(spark, data_dir)
    table = Workspace(spark, work_dir).table("current_applicants")
    outcomes_df = loading.upsert_applicants(
        table, inputs.read("applicants"), read_exports(inputs)
    )
    return (
        table.read().join(outcomes_df, CANDIDATE_ID, "left").fillna("kept", ["outcome"])
    )


def replace_prospect_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the applications of each re-exported job in the workspace copy of the prospects table."""
    inputs = Inputs(spark, data_dir)
    table = Workspace(spark, work_dir).table("current_prospects")
    if not table.exists():
        table.write(inputs.read("prospects").withColumn("from_export", F.lit(False)))
    loading.replace_prospect_lists(table, read_exports(inputs))
    return table.read()


def refresh_merged_applications(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the merged table, recomputing only the rows affected by the exports."""
    inputs = Inputs(spark, data_dir)
    input_fingerprint = inputs.stamp(*FlatTables._fields)
    merged_df = loading.refresh_merged(
        Workspace(spark, work_dir),
        inputs.flat(),
        read_exports(inputs),
        input_fingerprint,
    )
    return merged_df.select(MERGED_COLUMNS)
