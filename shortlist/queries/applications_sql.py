"""DuckDB reference SQL for the ``applications`` queries, run against views named after the input tables."""


def build_merge_sql(vagas: str, prospects: str, applicants: str) -> str:
    """Return SQL that joins and deduplicates three relations with the same schemas as the flat tables."""
    return f"""
WITH job AS (
    SELECT codigo_vaga, titulo_vaga, cliente, coalesce(lower(vaga_sap) = 'sim', false)::INT AS vaga_sap,
           nivel_profissional AS nivel_profissional_vaga, nivel_ingles AS nivel_ingles_vaga,
           areas_atuacao AS vaga_areas_atuacao, principais_atividades, competencias
    FROM {vagas}),
application AS (
    SELECT codigo_vaga AS prospect_codigo_vaga, codigo_candidato AS prospect_codigo_candidato, nome_candidato,
           situacao AS situacao_candidato, data_candidatura, ultima_atualizacao, comentario, recrutador
    FROM {prospects}),
candidate AS (
    SELECT codigo_candidato AS applicants_codigo_candidato, nome AS nome_candidato_1, email,
           area_atuacao AS candidato_area_atuacao, nivel_profissional, nivel_academico, nivel_ingles,
           conhecimentos_tecnicos, cv
    FROM {applicants})
SELECT DISTINCT * FROM job
JOIN application ON codigo_vaga = prospect_codigo_vaga
JOIN candidate ON prospect_codigo_candidato = applicants_codigo_candidato
"""


MERGED_APPLICATIONS = build_merge_sql("vagas", "prospects", "applicants")

JOB_SPLITS = f"""
WITH jobs AS (SELECT codigo_vaga, count(*) AS applications FROM ({MERGED_APPLICATIONS}) GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (ORDER BY md5('1993:' || codigo_vaga), codigo_vaga) AS place,
           count(*) OVER () AS n, (n + 9) // 10 AS tested
    FROM jobs)
SELECT codigo_vaga,
       CASE WHEN place <= tested THEN 'test' WHEN place <= tested + (n - tested + 8) // 9 THEN 'val'
            ELSE 'train' END AS split,
       applications
FROM placed
"""

# Merged applications with their candidate ID, split and label.
APPLICATIONS = f"""
SELECT merged.*, prospect_codigo_candidato AS codigo_candidato, split, coalesce(relevance, 0) AS target_rank
FROM ({MERGED_APPLICATIONS}) merged
JOIN ({JOB_SPLITS}) USING (codigo_vaga)
LEFT JOIN status_scores ON situacao = situacao_candidato
"""

LABELLED_APPLICATIONS = f"SELECT codigo_vaga, codigo_candidato, situacao_candidato, target_rank FROM ({APPLICATIONS})"

STABLE_JOB_SPLITS = f"""
SELECT codigo_vaga, applications, CASE WHEN draw < 0.1 THEN 'test' WHEN draw < 0.2 THEN 'val' ELSE 'train' END AS split
FROM (SELECT *, ('0x' || md5('1993:' || codigo_vaga)[:12])::BIGINT / pow(16, 12) AS draw FROM ({JOB_SPLITS}))
"""

SPLIT_OVERLAP = f"""
WITH applications AS ({APPLICATIONS}),
seen AS (
    SELECT split, 'job' AS entity, codigo_vaga::VARCHAR AS value FROM applications
    UNION SELECT split, 'candidate', codigo_candidato::VARCHAR FROM applications
    UNION SELECT split, 'cliente', cliente FROM applications WHERE cliente IS NOT NULL),
lines AS (
    SELECT *, unnest(['job', 'candidate', 'cliente']) AS entity
    FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) pairs(split_a, split_b))
SELECT split_a, split_b, entity,
       count(*) FILTER (list_contains(splits, split_a) AND list_contains(splits, split_b)) AS in_both,
       count(*) FILTER (list_contains(splits, split_a) AND NOT list_contains(splits, split_b)) AS only_a,
       count(*) FILTER (NOT list_contains(splits, split_a) AND list_contains(splits, split_b)) AS only_b
FROM lines LEFT JOIN (SELECT entity, value, list(split) AS splits FROM seen GROUP BY ALL) USING (entity)
GROUP BY ALL
"""

LABEL_DISTRIBUTION = f"""
WITH applications AS ({APPLICATIONS}),
spans AS (
    SELECT split, min(target_rank) AS lo, max(target_rank) AS hi, count(*) AS total FROM applications GROUP BY ALL),
scale AS (SELECT split, total, unnest(generate_series(lo, hi))::INT AS target_rank FROM spans)
SELECT split, target_rank, count(codigo_vaga) AS n, n / total AS proportion
FROM scale LEFT JOIN applications USING (split, target_rank)
GROUP BY split, target_rank, total
"""

TRAINING_WEIGHTS = f"""
SELECT codigo_vaga, codigo_candidato, target_rank,
       count(*) OVER () / (count(DISTINCT codigo_vaga) OVER () * count(*) OVER (PARTITION BY codigo_vaga))
           AS group_weight,
       count(*) OVER () / (count(DISTINCT target_rank) OVER () * count(*) OVER (PARTITION BY target_rank))
           AS class_weight
FROM ({APPLICATIONS}) WHERE split = 'train'
"""

FINAL_TRAINING_SET = f"""
SELECT codigo_vaga, codigo_candidato, split, target_rank, count(*) OVER job AS group_size,
       count(DISTINCT target_rank) OVER job > 1 AS valid_group, max(target_rank) OVER job > 0 AS has_relevant
FROM ({APPLICATIONS}) WHERE split <> 'test'
WINDOW job AS (PARTITION BY codigo_vaga)
"""
