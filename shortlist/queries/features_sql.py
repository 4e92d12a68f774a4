"""DuckDB reference SQL for the ``features`` queries, run against views named after the input tables."""

from shortlist.queries.applications_sql import APPLICATIONS
from shortlist.queries.exports_sql import WHITE_SPACE

_LEVEL_COLUMNS = "nivel_profissional, nivel_profissional_vaga, nivel_academico, nivel_ingles, nivel_ingles_vaga"
_NUMERIC_COLUMNS = [*_LEVEL_COLUMNS.split(", "), "vaga_sap", "area_similarity"]


def _fill_missing_sql(column: str) -> str:
    return f"coalesce({column}, 'Indefinido')"


def _clean_area_sql(area_expr: str) -> str:
    return f"trim(regexp_replace({area_expr}, '[-{WHITE_SPACE}]+', '_', 'g'), '_')"


def _ordinal_encode_sql(column: str) -> str:
    scale_name = column.split("_")[1]
    lookup_sql = f"SELECT ordinal FROM level_orders WHERE nivel = a.{column} AND ladder = '{scale_name}'"
    return f"coalesce(({lookup_sql}), -1) AS {column}"


FILLED_APPLICATIONS = f"""
SELECT codigo_vaga, codigo_candidato, split, {_fill_missing_sql("nome_candidato")} AS nome_candidato,
       {_fill_missing_sql("cliente")} AS cliente, {_fill_missing_sql("recrutador")} AS recrutador,
       {_clean_area_sql(_fill_missing_sql("candidato_area_atuacao"))} AS candidato_area_atuacao,
       {_clean_area_sql(_fill_missing_sql("vaga_areas_atuacao"))} AS vaga_areas_atuacao_clean,
       {_fill_missing_sql("vaga_areas_atuacao")} AS job_area, vaga_sap, {", ".join(map(_ordinal_encode_sql, _LEVEL_COLUMNS.split(", ")))}
FROM ({APPLICATIONS}) a
"""

# Compute the longest common subsequence (LCS) length by dynamic programming, one DP table row per recursion step.
PREPARED_APPLICATIONS = f"""
WITH RECURSIVE filled AS MATERIALIZED ({FILLED_APPLICATIONS}),
steps AS (
    SELECT DISTINCT lower(candidato_area_atuacao) AS a, lower(job_area) AS b, 0 AS done,
           list_transform(range(length(b) + 1), lambda x: 0::BIGINT) AS above
    FROM filled
    UNION ALL
    SELECT a, b, done + 1, list_reduce(
        list_transform(range(1, length(b) + 1), lambda j: [j]),
        lambda line, j: list_append(
            line, CASE WHEN b[j[1]] = a[done + 1] THEN above[j[1]] + 1 ELSE greatest(line[j[1]], above[j[1] + 1]) END),
        [0::BIGINT])
    FROM steps WHERE done < length(a)),
ratios AS (
    SELECT a, b, CASE WHEN list_has_any([a, b], ['', 'nan', 'indefinido']) THEN 0
                      ELSE round_even(200 * above[-1] / (length(a) + length(b)), 0) END::INT AS area_similarity
    FROM steps WHERE done = length(a))
SELECT filled.*, area_similarity FROM filled JOIN ratios ON a = lower(candidato_area_atuacao) AND b = lower(job_area)
"""

AREA_SIMILARITY = f"""
SELECT DISTINCT codigo_vaga, codigo_candidato, candidato_area_atuacao AS candidate_area, area_similarity
FROM ({PREPARED_APPLICATIONS})
"""

AREA_COUNTS = f"""
WITH areas AS (
    SELECT unnest(['job', 'candidate']) AS side, unnest([vaga_areas_atuacao, candidato_area_atuacao]) AS raw
    FROM ({APPLICATIONS})),
counts AS (SELECT side, {_clean_area_sql("raw")} AS area, count(*) AS n FROM areas WHERE raw IS NOT NULL GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY side) AS proportion,
       (row_number() OVER (PARTITION BY side ORDER BY n DESC, area))::INT AS rank
FROM counts
"""

LEVEL_CODES = f"SELECT DISTINCT codigo_vaga, codigo_candidato, {_LEVEL_COLUMNS} FROM ({FILLED_APPLICATIONS})"

PREPARED_FEATURES = f"""
SELECT codigo_vaga, codigo_candidato, nome_candidato, cliente, recrutador, candidato_area_atuacao,
       vaga_areas_atuacao_clean, area_similarity, vaga_sap, {_LEVEL_COLUMNS}
FROM ({PREPARED_APPLICATIONS})
"""

VOCABULARY = f"""
WITH seen AS (
    SELECT unnest([1, 2, 3]) AS place, unnest(['cliente', 'recrutador', 'vaga_areas_atuacao_clean']) AS column_name,
           unnest([cliente, recrutador, vaga_areas_atuacao_clean]) AS category
    FROM ({FILLED_APPLICATIONS}) WHERE split = 'train'),
counts AS (SELECT *, count(*) AS n, count(*) < 100 AS pooled FROM seen GROUP BY ALL)
SELECT column_name, category, n, pooled,
       (dense_rank() OVER (ORDER BY place, pooled, CASE WHEN NOT pooled THEN category END) - 1)::INT AS slot
FROM counts
"""

_SLOTS = """
(SELECT slot FROM vocabulary WHERE column_name = 'cliente' AND category = cliente) AS cliente_slot,
(SELECT slot FROM vocabulary WHERE column_name = 'recrutador' AND category = recrutador) AS recrutador_slot,
(SELECT slot FROM vocabulary
 WHERE column_name = 'vaga_areas_atuacao_clean' AND category = vaga_areas_atuacao_clean) AS area_slot
"""

ONEHOT_SLOTS = f"""
WITH vocabulary AS ({VOCABULARY}) SELECT codigo_vaga, codigo_candidato, split, {_SLOTS} FROM ({FILLED_APPLICATIONS})
"""

_STANDARDISE_TEMPLATE = """
({0} - avg({0}) FILTER (split = 'train') OVER ())
/ coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1) AS {0}
"""

STANDARDISED_FEATURES = f"""
SELECT codigo_vaga, codigo_candidato, split, {", ".join(map(_STANDARDISE_TEMPLATE.format, _NUMERIC_COLUMNS))}
FROM ({PREPARED_APPLICATIONS})
"""

FEATURE_CATALOG = f"""
WITH named AS (
    SELECT 1 AS part, unnest(range(5)) AS place, unnest(string_split('{_LEVEL_COLUMNS}', ', ')) AS feature, 'ordinal' AS block
    UNION SELECT 2, slot, column_name || '_' || if(pooled, 'infrequent', category), 'categorical' FROM ({VOCABULARY})
    UNION SELECT 3, range, 'emb_cv_pca_' || range, 'emb_cv' FROM range(75)
    UNION SELECT 4, range, 'emb_vaga_pca_' || range, 'emb_vaga' FROM range(75)
    UNION VALUES (5, 0, 'vaga_sap', 'passthrough'), (5, 1, 'area_similarity', 'passthrough'))
SELECT (row_number() OVER (ORDER BY part, place) - 1)::INT AS feature_index, feature, block FROM named
"""

MATRIX_SPARSITY = f"""
WITH vocabulary AS ({VOCABULARY}),
encoded AS (SELECT *, {_SLOTS} FROM ({PREPARED_APPLICATIONS})),
shapes AS (
    SELECT split, count(*) AS row_count, count(DISTINCT codigo_vaga) AS group_count,
           (SELECT 157 + count(DISTINCT slot) FROM vocabulary)::INT AS width,
           sum(150 + list_count([cliente_slot, recrutador_slot, area_slot])
                   + len(list_filter([{", ".join(_NUMERIC_COLUMNS)}], lambda x: x <> 0)))::BIGINT AS non_zeros
    FROM encoded GROUP BY split)
SELECT *, 1 - non_zeros / (row_count * width) AS sparsity FROM shapes
"""

SERVING_SET = f"""
SELECT codigo_vaga, codigo_candidato, nome_candidato, cliente, recrutador, situacao_candidato, target_rank,
       emb_cv, emb_vaga
FROM ({APPLICATIONS}) LEFT JOIN cv_vectors USING (codigo_candidato) LEFT JOIN vaga_vectors USING (codigo_vaga)
WHERE split = 'test'
"""
