"""Build and label the denormalised table of applications, jobs and candidates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import (
    CANDIDATE_ID,
    JOB_ID,
    LABEL,
    APPLICATION_KEY,
    ROW_HASH,
    EMBEDDING_JOIN_KEYS,
)
from shortlist.functions.text import word_flag
from shortlist.operators.joins import SkewJoiner, map_with_lookup
from shortlist.session import fits_a_broadcast
from shortlist.sources.inputs import FlatTables

# Number of CV vectors each task holds in memory (about 160 MB).
VECTORS_PER_BATCH = 100_000

# Mappings from merged column name to source column name in the flat tables.
JOB_COLUMN_MAP = {
    JOB_ID: JOB_ID,
    "titulo_vaga": "titulo_vaga",
    "cliente": "cliente",
    "vaga_sap": "vaga_sap",
    "nivel_profissional_vaga": "nivel_profissional",
    "nivel_ingles_vaga": "nivel_ingles",
    "vaga_areas_atuacao": "areas_atuacao",
    "principais_atividades": "principais_atividades",
    "competencias": "competencias",
}
PROSPECT_COLUMN_MAP = {
    "prospect_codigo_vaga": JOB_ID,
    "prospect_codigo_candidato": CANDIDATE_ID,
    "nome_candidato": "nome_candidato",
    "situacao_candidato": "situacao",
    "data_candidatura": "data_candidatura",
    "ultima_atualizacao": "ultima_atualizacao",
    "comentario": "comentario",
    "recrutador": "recrutador",
}
APPLICANT_COLUMN_MAP = {
    "applicants_codigo_candidato": CANDIDATE_ID,
    "nome_candidato_1": "nome",
    "email": "email",
    "candidato_area_atuacao": "area_atuacao",
    "nivel_profissional": "nivel_profissional",
    "nivel_academico": "nivel_academico",
    "nivel_ingles": "nivel_ingles",
    "conhecimentos_tecnicos": "conhecimentos_tecnicos",
    "cv": "cv",
}
MERGED_COLUMNS = [*JOB_COLUMN_MAP, *PROSPECT_COLUMN_MAP, *APPLICANT_COLUMN_MAP]


def _build_alias_exprs(column_map: Mapping[str, str]) -> list[str]:
    return [f"{source} AS {alias}" for alias, source in column_map.items()]


def _join_jobs_and_candidates(
    applications_df: DataFrame,
    flat_tables: FlatTables,
    joiner: SkewJoiner,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Join applications to their jobs and then to their candidates, so that no CV is shuffled more than once."""
    jobs_df = flat_tables.vagas.withColumn("vaga_sap", word_flag("vaga_sap", "sim"))
    jobs_df = jobs_df.selectExpr(
        *_build_alias_exprs(JOB_COLUMN_MAP),
        *[name for name in extra_cols if name in jobs_df.columns],
    )
    candidates_df = flat_tables.applicants.selectExpr(
        CANDIDATE_ID,
        *_build_alias_exprs(APPLICANT_COLUMN_MAP),
        *[name for name in extra_cols if name in flat_tables.applicants.columns],
    )
    return joiner.join(
        joiner.join(applications_df, jobs_df, JOB_ID), candidates_df, CANDIDATE_ID
    )


def merge_tables(
    flat_tables: FlatTables,
    joiner: SkewJoiner | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Inner join distinct applications to jobs and candidates, returning ``MERGED_COLUMNS``, candidate id and row hash.

    Jobs and candidates are unique, so only applications can have duplicates. They are deduplicated before the joins to
    keep the long text columns out of the aggregation. ``extra_cols`` lists additional job or candidate columns to
    include. Callers that run further joins can pass a shared ``joiner`` so that the ids are counted only once.
    """
    deduplicated_df = flat_tables.prospects.select(
        *PROSPECT_COLUMN_MAP.values()
    ).distinct()
    applications_df = deduplicated_df.selectExpr(
        *APPLICATION_KEY,
        *_build_alias_exprs(PROSPECT_COLUMN_MAP),
        f"xxhash64(*) AS {ROW_HASH}",
    )
    merged_df = _join_jobs_and_candidates(
        applications_df,
        flat_tables,
        joiner or SkewJoiner(flat_tables.prospects),
        extra_cols,
    )
    return merged_df.select(*MERGED_COLUMNS, CANDIDATE_ID, ROW_HASH, *extra_cols)


def get_matched_pairs(
    flat_tables: FlatTables, joiner: SkewJoiner | None = None
) -> DataFrame:
    """Return the distinct pairs of existing jobs and candidates linked by an application, with the merged columns of both."""
    return _join_jobs_and_candidates(
        flat_tables.prospects.select(*APPLICATION_KEY).distinct(),
        flat_tables,
        joiner or SkewJoiner(flat_tables.prospects),
    )


def get_merged_job_ids(
    flat_tables: FlatTables, joiner: SkewJoiner | None = None
) -> DataFrame:
    """Return the distinct job ids of the merged table, reading only the id columns."""
    return get_matched_pairs(flat_tables, joiner).select(JOB_ID).distinct()


def find_changed_jobs(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the ids of jobs whose sets of rows differ between two merged tables. Only a hash of each row is shuffled."""
    row_hash = F.sha2(F.to_json(F.struct(*MERGED_COLUMNS)), 256).alias("row")
    hashes_df = before_df.select(JOB_ID, row_hash, F.lit(0).alias("side")).union(
        after_df.select(JOB_ID, row_hash, F.lit(1))
    )
    comparison_df = hashes_df.groupBy(JOB_ID, "row").agg(
        (F.min("side") == F.max("side")).alias("one_sided")
    )
    return comparison_df.filter("one_sided").select(JOB_ID).distinct()


def add_labels(
    df: DataFrame,
    status_scores_df: DataFrame,
    status_col: str = "situacao_candidato",
    label_col: str = LABEL,
) -> DataFrame:
    """Add a relevance label by exact match on each row's status. Null or unknown statuses default to 0."""
    return map_with_lookup(
        df,
        status_col,
        status_scores_df.select("situacao", "relevance"),
        default=0,
        into=label_col,
    )


def join_vectors(
    df: DataFrame, vector_dfs: Mapping[str, DataFrame], joiner: SkewJoiner
) -> DataFrame:
    """Left join the per-candidate and per-job embedding tables in ``vector_dfs``. Unmatched rows get nulls.

    If neither table can be broadcast, one vector has to be shuffled with the rows. Job vectors are joined first
    because they repeat across more rows. The rows are then shuffled, sorted by job, into as few partitions as can hold
    the CV vectors in memory, so the repeated job vectors compress well.
    """
    if vector_dfs.keys() == EMBEDDING_JOIN_KEYS.keys() and not any(
        map(fits_a_broadcast, vector_dfs.values())
    ):
        cv_vectors_df = vector_dfs["emb_cv"]
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = num_cores * max(
            1, math.ceil(cv_vectors_df.count() / (num_cores * VECTORS_PER_BATCH))
        )
        joined_df = joiner.join(
            joiner.join(df, vector_dfs["emb_vaga"], JOB_ID, "left"),
            cv_vectors_df,
            CANDIDATE_ID,
            "left",
            num_partitions,
        )
        output_cols = [
            *APPLICATION_KEY,
            *df.columns,
            *(name for vector_df in vector_dfs.values() for name in vector_df.columns),
        ]
        return joined_df.select(*dict.fromkeys(output_cols))
    for name, vector_df in vector_dfs.items():
        df = joiner.join(df, vector_df, EMBEDDING_JOIN_KEYS[name], "left")
    return df


def reconcile(flat_tables: FlatTables) -> DataFrame:
    """For each job with applications, count the rows retained by the merge and the rows dropped, by reason."""
    duplicate_counts_df = (
        flat_tables.prospects.groupBy(*PROSPECT_COLUMN_MAP.values())
        .agg(F.count("*").alias("copies"))
        .select(*APPLICATION_KEY, "copies")
    )
    job_counts_df = (
        duplicate_counts_df.join(
            flat_tables.applicants.selectExpr(CANDIDATE_ID, "true AS stored"),
            CANDIDATE_ID,
            "left",
        )
        .groupBy(JOB_ID)
        .agg(
            F.expr("sum(copies) AS prospect_rows"),
            F.expr(f"sum(IF({CANDIDATE_ID} IS NULL, copies, 0)) AS without_id"),
            F.expr("sum(IF(stored, copies, 0)) AS matched"),
            F.expr("count(stored) AS kept"),
        )
    )
    return job_counts_df.join(
        flat_tables.vagas.selectExpr(JOB_ID, "true AS known"), JOB_ID, "left"
    ).selectExpr(
        JOB_ID,
        "known IS TRUE AS job_known",
        "prospect_rows",
        "IF(known, 0, prospect_rows) AS no_job",
        "IF(known, without_id, 0) AS no_candidate_id",
        "IF(known, prospect_rows - without_id - matched, 0) AS no_candidate",
        "IF(known, matched - kept, 0) AS repeats",
        "IF(known, kept, 0) AS merged_rows",
    )
