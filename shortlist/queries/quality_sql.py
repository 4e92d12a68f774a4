"""DuckDB reference SQL for the ``quality`` queries, run against views named after the input tables."""

from shortlist.queries.applications_sql import JOB_SPLITS
from shortlist.queries.exports_sql import EXPORT_RECORDS, extract_text_sql
from shortlist.queries.vectors_sql import EMBEDDED_APPLICATIONS, vector_status_sql

VALIDATION_CHECKS = f"""
WITH merged AS MATERIALIZED ({EMBEDDED_APPLICATIONS}),
cvs AS (SELECT length(coalesce(cv, '')) AS size FROM applicants),
checks(check_name, observed, passed) AS (
    SELECT 'applicant_rows', count(*)::DOUBLE AS x, x > 1000 FROM applicants
    UNION ALL SELECT 'vaga_rows', count(*) AS x, x > 100 FROM vagas
    UNION ALL SELECT 'prospect_rows', count(*) AS x, x > 1000 FROM prospects
    UNION ALL SELECT 'merged_rows', count(*) AS x, x > 1000 FROM merged
    UNION ALL SELECT 'null_candidate_ids', count(*) - count(codigo_candidato) AS x, x = 0 FROM prospects
    UNION ALL SELECT 'repeated_pairs', count(*) - count(DISTINCT (codigo_vaga, codigo_candidato)) AS x,
                     x = 0 FROM merged
    UNION ALL SELECT 'missing_candidate_ratio', avg((id NOT IN (SELECT codigo_candidato FROM applicants))::INT) AS x,
                     x < 0.5 FROM (SELECT DISTINCT codigo_candidato AS id FROM prospects) WHERE id IS NOT NULL
    UNION ALL SELECT 'missing_job_ratio', avg((id NOT IN (SELECT codigo_vaga FROM vagas))::INT) AS x,
                     x < 0.5 FROM (SELECT DISTINCT codigo_vaga AS id FROM prospects)
    UNION ALL SELECT 'null_cv_vector_ratio', avg((emb_cv IS NULL)::INT) AS x, x < 0.5 FROM merged
    UNION ALL SELECT 'null_vaga_vector_ratio', avg((emb_vaga IS NULL)::INT) AS x, x < 0.5 FROM merged
    UNION ALL SELECT 'mean_rows_per_job', avg(applications) AS x, x > 1 AND x < 1000 FROM ({JOB_SPLITS})
    UNION ALL SELECT 'mean_cv_length', avg(size) AS x, x > 10 FROM cvs
    UNION ALL SELECT 'cv_content_ratio', avg((size > 10)::INT) AS x, x > 0.3 FROM cvs)
SELECT check_name, observed, coalesce(passed, false) AS passed FROM checks
"""

EXPORT_ID_QUALITY = f"""
WITH members AS ({EXPORT_RECORDS}),
entries AS (SELECT kind, unnest(json_extract(record, '$.prospects[*]')) AS entry FROM members WHERE kind = 'prospects'),
written AS (
    SELECT kind, 'key' AS field, key AS id FROM members
    UNION ALL SELECT kind, 'codigo', {extract_text_sql("entry", "codigo")} FROM entries WHERE json_type(entry) = 'OBJECT')
SELECT kind, field, count(*) AS ids, count(*) FILTER (id = '') AS empty,
       count(*) FILTER (NOT regexp_full_match(id, '[0-9]{{0,18}}')) AS not_numeric, empty + not_numeric = 0 AS passed
FROM written GROUP BY kind, field
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{entity}' AS entity, {key} AS entity_id, 'missing' AS problem, count(*) AS prospect_rows
FROM prospects ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
UNION ALL SELECT '{entity}', {key}, 'unused', 0 FROM {table} ANTI JOIN prospects USING ({key})
"""
    for entity, key, table in (
        ("job", "codigo_vaga", "vagas"),
        ("candidate", "codigo_candidato", "applicants"),
    )
)

DUPLICATE_APPLICATIONS = """
SELECT codigo_vaga, codigo_candidato, count(*) AS row_count, count(DISTINCT prospects) AS distinct_rows,
       min(coalesce(relevance, 0)) AS min_label, max(coalesce(relevance, 0)) AS max_label
FROM prospects LEFT JOIN status_scores ON prospects.situacao = status_scores.situacao
WHERE codigo_candidato IS NOT NULL GROUP BY codigo_vaga, codigo_candidato HAVING count(*) > 1
"""

PAIR_CARDINALITY = " UNION ALL ".join(
    f"""
SELECT '{measure}' AS measure, count(*) AS key_count, avg(n) AS mean_count, max(n) AS max_count,
       coalesce({pass_condition}, false) AS passed
FROM (SELECT count(DISTINCT {counted_key}) AS n FROM prospects WHERE codigo_candidato IS NOT NULL GROUP BY {group_key})
"""
    for measure, group_key, counted_key, pass_condition in (
        (
            "candidates_per_job",
            "codigo_vaga",
            "codigo_candidato",
            "mean_count > 1 AND max_count < 10000",
        ),
        (
            "jobs_per_candidate",
            "codigo_candidato",
            "codigo_vaga",
            "mean_count >= 1 AND max_count < 1000",
        ),
    )
)

DATE_QUALITY = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(day) AS valid_count,
       valid_count / nullif(row_count, 0) AS valid_ratio, min(day) AS min_date, max(day) AS max_date,
       NOT coalesce(valid_ratio > 0.5 AND (year(min_date) < 2015 OR year(max_date) > 2026), false) AS passed
FROM (SELECT CASE WHEN regexp_full_match({column}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AND {column}[7:] <> '0000'
                  THEN try_strptime({column}, '%d-%m-%Y')::DATE END AS day FROM {table})
"""
    for table, column in (
        ("prospects", "data_candidatura"),
        ("prospects", "ultima_atualizacao"),
        ("vagas", "data_requicisao"),
        ("vagas", "limite_contratacao"),
    )
)

TEXT_QUALITY = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER (size = 0) AS empty_count,
       avg(size) AS mean_length, max(size)::INT AS max_length, avg((size > 10)::INT) AS content_ratio,
       coalesce(mean_length > 10 AND content_ratio > 0.3, false) AS passed
FROM (SELECT length(coalesce({column}, '')) AS size FROM {table})
"""
    for table, column in (
        ("applicants", "cv"),
        ("vagas", "principais_atividades"),
        ("vagas", "competencias"),
    )
)

VECTOR_QUALITY = " UNION ALL ".join(f"""
SELECT '{vector_col}' AS vector_name, count(*) AS row_count, count(*) FILTER (fault = 'null') AS null_count,
       count(*) FILTER (fault = 'wrong_width') AS wrong_width, count(*) FILTER (fault = 'not_finite') AS not_finite,
       count(*) FILTER (fault = 'all_zero') AS all_zero, count(*) FILTER (fault = 'good') AS good,
       min(width) AS min_width, max(width) AS max_width, null_count < row_count / 2 AS passed
FROM (SELECT {vector_status_sql(vector_col)} AS fault, len({vector_col})::INT AS width FROM ({EMBEDDED_APPLICATIONS}))
""" for vector_col in ("emb_cv", "emb_vaga"))

MERGE_RECONCILIATION = f"""
WITH judged AS (
    SELECT codigo_vaga, vagas.codigo_vaga IS NOT NULL AS job_known,
           CASE WHEN NOT job_known THEN 'no_job' WHEN codigo_candidato IS NULL THEN 'no_candidate_id'
                WHEN applicants.codigo_candidato IS NULL THEN 'no_candidate' ELSE 'matched' END AS fate
    FROM prospects LEFT JOIN vagas USING (codigo_vaga) LEFT JOIN applicants USING (codigo_candidato))
SELECT codigo_vaga, job_known, count(*) AS prospect_rows, count(*) FILTER (fate = 'no_job') AS no_job,
       count(*) FILTER (fate = 'no_candidate_id') AS no_candidate_id,
       count(*) FILTER (fate = 'no_candidate') AS no_candidate,
       count(*) FILTER (fate = 'matched') - coalesce(applications, 0) AS repeats,
       coalesce(applications, 0) AS merged_rows
FROM judged LEFT JOIN ({JOB_SPLITS}) USING (codigo_vaga) GROUP BY codigo_vaga, job_known, applications
"""
