"""Data quality checks that validate the stored tables before training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shortlist.domain import CANDIDATE_ID, JOB_ID, APPLICATION_KEY
from shortlist.operators import quality
from shortlist.operators.export_audit import raw_ids
from shortlist.operators.joins import union_all
from shortlist.operators.merge import merge_tables, reconcile, add_labels
from shortlist.plans.dataset import build_rank_ready
from shortlist.plans.monitoring import validate
from shortlist.sources.exports import export_members, read_exports
from shortlist.sources.inputs import Inputs
from shortlist.sources.workspace import Workspace

log = logging.getLogger(__name__)

DATE_COLUMNS = {
    "prospects": ("data_candidatura", "ultima_atualizacao"),
    "vagas": ("data_requicisao", "limite_contratacao"),
}
LONG_TEXT_COLUMNS = {
    "applicants": ("cv",),
    "vagas": ("principais_atividades", "competencias"),
}

# Lineage of the persisted stages: (input table, output table, key columns inherited from the input).
STAGE_INPUTS = (
    ("vagas", "merged", [JOB_ID]),
    ("applicants", "merged", [CANDIDATE_ID]),
    ("prospects", "merged", APPLICATION_KEY),
    ("merged", "embedded", APPLICATION_KEY),
    ("embedded", "rank_ready", APPLICATION_KEY),
)


def validate_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the validation suite and write its report. On failure, then raise if ``strict``, or else log a warning."""
    validation = validate(Workspace(spark, work_dir), Inputs(spark, data_dir))
    if strict:
        validation.raise_if_failed()
    elif validation.problems:
        log.warning("Validation found problems: %s", "; ".join(validation.problems))
    return validation.report


def export_id_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the exported IDs, which all arrive as strings, can be parsed as integers."""
    return quality.id_report(
        raw_ids(export_members(read_exports(Inputs(spark, data_dir)))),
        ["kind", "field"],
        "id",
    )


def stage_consistency(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each persisted stage up to the rank-ready table with its input, building the stages first if needed."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    if not workspace.table("rank_ready").exists():
        build_rank_ready(workspace, inputs)
    return union_all(
        quality.compare_stages(
            workspace.table(upstream).read(), workspace.table(downstream).read(), keys
        ).selectExpr(f"'{upstream}' AS input", f"'{downstream}' AS stage", "*")
        for upstream, downstream, keys in STAGE_INPUTS
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys in the applications, and job and candidate IDs that no application references."""
    return quality.orphans(Inputs(spark, data_dir).flat())


def repeated_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (job, candidate) pairs, distinguishing exact duplicates from label conflicts."""
    inputs = Inputs(spark, data_dir)
    labelled_df = add_labels(
        inputs.read("prospects"), inputs.read("status_scores"), "situacao", "label"
    )
    return quality.repeated_pairs(labelled_df, "label")


def pair_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the counts of candidates per job and jobs per candidate are within the expected bounds."""
    return quality.cardinality_report(Inputs(spark, data_dir).read("prospects"))


def date_quality(
    spark: SparkSession, data_dir: str, current_year: int = 2025
) -> DataFrame:
    """Report how many date strings parse as valid dates and check that they fall within the expected range."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        quality.date_report(inputs.read(name), name, columns, current_year)
        for name, columns in DATE_COLUMNS.items()
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the free-text columns passed to the encoder are sufficiently populated."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        quality.text_report(inputs.read(name), name, columns)
        for name, columns in LONG_TEXT_COLUMNS.items()
    )


def vector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the CV and job embeddings of all applications for nulls, wrong dimensions and invalid values."""
    inputs = Inputs(spark, data_dir)
    return quality.vector_report(merge_tables(inputs.flat()), inputs.vectors())


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three flat tables for completeness and approximate distinct counts."""
    tables = Inputs(spark, data_dir).flat()._asdict()
    return union_all(quality.column_profile(df, name) for name, df in tables.items())


def merge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per job, reporting how many applications the merge retains or drops."""
    return reconcile(Inputs(spark, data_dir).flat())
