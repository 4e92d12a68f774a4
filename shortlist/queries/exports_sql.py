"""DuckDB reference SQL for the ``exports`` queries, run against views named after the input tables."""

from shortlist.operators.flatten import (
    APPLICANT_FIELDS,
    BENEFIT_FIELDS,
    ENTRY_FIELDS,
    JOB_FIELDS,
    LIST_FIELDS,
)
from shortlist.queries.applications_sql import build_merge_sql

WHITE_SPACE = r"\t-\r\x{85}\pZ"


def extract_text_sql(json_expr: str, path: str) -> str:
    """Return SQL that extracts the trimmed string at a dotted JSON path, or '' if it is missing or not a string."""
    pointer = "'" + "".join(f"/{key}" for key in path.split(".")) + "'"
    trim_pattern = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
    trimmed = f"regexp_replace(json_extract_string({json_expr}, {pointer}), '{trim_pattern}', '', 'g')"
    return f"CASE WHEN json_type({json_expr}, {pointer}) = 'VARCHAR' THEN {trimmed} ELSE '' END"


def _text_columns_sql(json_expr: str, field_paths: dict[str, str]) -> str:
    return ", ".join(
        f"{extract_text_sql(json_expr, path)} AS {name}"
        for name, path in field_paths.items()
    )


VALIDATED_FILES = r"""
SELECT *, CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\n\r]*') THEN 'empty'
               WHEN NOT json_valid(body) THEN 'malformed'
               WHEN json_type(body) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS verdict
FROM export_files
"""

EXPORT_RECORDS = f"""
WITH members AS (
    SELECT file_id, kind, exported_at, member.id AS place, member.key, member.value AS record,
           CASE WHEN regexp_full_match(member.key, '[0-9]{{1,18}}') THEN member.key::BIGINT END AS record_id,
           member.type = 'OBJECT' AS is_object
    FROM ({VALIDATED_FILES}), json_each(CASE WHEN verdict = 'ok' THEN body END) member)
SELECT *, CASE WHEN record_id IS NULL THEN 'bad_key' WHEN NOT is_object THEN 'bad_record'
               WHEN row_number() OVER latest > 1 THEN 'superseded' ELSE 'loaded' END AS fate
FROM members
WINDOW latest AS (PARTITION BY kind, record_id, is_object ORDER BY exported_at DESC, file_id DESC, place DESC)
"""

LATEST_RECORDS = f"SELECT * FROM ({EXPORT_RECORDS}) WHERE fate = 'loaded' AND kind IN ('applicants', 'vagas', 'prospects')"

INGESTED_APPLICANTS = f"""
SELECT record_id AS codigo_candidato, {_text_columns_sql("record", APPLICANT_FIELDS)} FROM ({LATEST_RECORDS}) WHERE kind = 'applicants'
"""

INGESTED_JOBS = f"""
SELECT record_id AS codigo_vaga, {_text_columns_sql("record", JOB_FIELDS)},
       concat_ws(' ', {", ".join(extract_text_sql("record", path) for path in BENEFIT_FIELDS)}) AS beneficios_raw
FROM ({LATEST_RECORDS}) WHERE kind = 'vagas'
"""

INGESTED_PROSPECTS = f"""
WITH entries AS (
    SELECT record_id, record, unnest(json_extract(record, '$.prospects[*]')) AS entry
    FROM ({LATEST_RECORDS}) WHERE kind = 'prospects')
SELECT record_id AS codigo_vaga,
       nullif(regexp_extract({extract_text_sql("entry", "codigo")}, '^[0-9]{{1,18}}$'), '')::BIGINT AS codigo_candidato,
       {_text_columns_sql("entry", ENTRY_FIELDS)}, {_text_columns_sql("record", LIST_FIELDS)}
FROM entries WHERE json_type(entry) = 'OBJECT'
"""

FILE_LOAD_STATS = f"""
SELECT file_id, files.kind, verdict, count(fate) AS records,
       count(*) FILTER (fate = 'bad_key') AS bad_keys, count(*) FILTER (fate = 'bad_record') AS bad_records,
       count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'loaded') AS loaded
FROM ({VALIDATED_FILES}) files LEFT JOIN ({EXPORT_RECORDS}) USING (file_id)
GROUP BY ALL
"""

FIELD_AUDIT = f"""
WITH records AS (SELECT * FROM ({LATEST_RECORDS}) WHERE kind <> 'prospects'),
outer_members AS (
    SELECT kind, record_id, m.id, m.key, m.value, m.type FROM records, json_each(record) m
    QUALIFY row_number() OVER (PARTITION BY kind, record_id, m.key ORDER BY m.id DESC) = 1),
fields AS (
    SELECT kind, record_id, [id, 0] AS place, key AS path, value, type FROM outer_members WHERE type <> 'OBJECT'
    UNION ALL
    SELECT kind, record_id, [o.id, m.id], o.key || '.' || m.key, m.value, m.type
    FROM outer_members o, json_each(o.value) m WHERE o.type = 'OBJECT'),
last_values AS (
    SELECT *, regexp_full_match(value ->> '$', '[{WHITE_SPACE}]*') AS blank FROM fields
    QUALIFY row_number() OVER (PARTITION BY kind, record_id, path ORDER BY place DESC) = 1)
SELECT kind, path, count(*) FILTER (type = 'VARCHAR' AND NOT blank) AS text_values,
       count(*) FILTER (type = 'VARCHAR' AND blank) AS blank_values, count(*) FILTER (type = 'NULL') AS null_values,
       count(*) FILTER (type NOT IN ('VARCHAR', 'NULL')) AS other_values, total - count(*) AS missing
FROM last_values JOIN (SELECT kind, count(*) AS total FROM records GROUP BY ALL) USING (kind)
GROUP BY kind, path, total
"""

RECORD_SUMMARIES = f"""
SELECT kind, record_id, file_id,
       CASE kind WHEN 'applicants' THEN {extract_text_sql("record", "infos_basicas.nome")}
                 WHEN 'vagas' THEN {extract_text_sql("record", "informacoes_basicas.titulo_vaga")}
                 ELSE {extract_text_sql("record", "titulo")} END AS heading
FROM ({LATEST_RECORDS})
"""

UPSERTED_APPLICANTS = f"""
WITH ingested AS ({INGESTED_APPLICANTS})
SELECT *, CASE WHEN codigo_candidato NOT IN (SELECT codigo_candidato FROM applicants) THEN 'inserted'
               WHEN codigo_candidato IN (SELECT codigo_candidato FROM (FROM ingested INTERSECT FROM applicants))
               THEN 'unchanged' ELSE 'updated' END AS outcome
FROM ingested
UNION ALL SELECT *, 'kept' FROM applicants ANTI JOIN ingested USING (codigo_candidato)
"""

UPSERTED_JOBS = f"""
WITH ingested AS ({INGESTED_JOBS})
SELECT * FROM ingested UNION ALL SELECT * FROM vagas ANTI JOIN ingested USING (codigo_vaga)
"""

REPLACED_PROSPECTS = f"""
SELECT *, false AS from_export FROM prospects
WHERE codigo_vaga NOT IN (SELECT record_id FROM ({LATEST_RECORDS}) WHERE kind = 'prospects')
UNION ALL SELECT *, true FROM ({INGESTED_PROSPECTS})
"""

REFRESHED_APPLICATIONS = build_merge_sql(
    f"({UPSERTED_JOBS})", f"({REPLACED_PROSPECTS})", f"({UPSERTED_APPLICANTS})"
)
