"""DuckDB reference SQL for the ``serving`` queries, run against views named after the input tables."""

from shortlist.queries.applications_sql import JOB_SPLITS

JOB_LIST = f"""
SELECT codigo_vaga, applications AS candidate_count, count(*) OVER () AS total_vagas,
       (sum(applications) OVER ())::BIGINT AS total_candidates
FROM ({JOB_SPLITS}) WHERE split = 'test'
"""

RANKED_CANDIDATES = """
WITH latest AS (
    SELECT model_type, codigo_vaga, codigo_candidato, round_even(score, 3) AS score
    FROM model_scores WHERE isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY model_type, codigo_vaga, codigo_candidato ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT model_type, codigo_vaga,
       (row_number() OVER (PARTITION BY model_type, codigo_vaga ORDER BY score DESC, codigo_candidato))::INT AS rank,
       codigo_candidato, score
FROM latest
"""

NAMED_TOP_CANDIDATES = f"""
SELECT model_type, codigo_vaga, rank, codigo_candidato, nome AS nome_candidato, score
FROM ({RANKED_CANDIDATES}) LEFT JOIN applicants USING (codigo_candidato) WHERE rank <= 5
"""

ANSWERED_REQUESTS = f"""
WITH requests AS (
    SELECT DISTINCT request_id, vaga_id, coalesce(top_n, 5) AS top_n FROM api_requests
    WHERE http_method = 'GET' AND endpoint IN ('/v1/recommend_ranked', '/v1/predict') AND vaga_id IS NOT NULL)
SELECT request_id, vaga_id, top_n,
       coalesce(list(struct_pack(codigo_candidato, score, rank) ORDER BY rank) FILTER (rank IS NOT NULL), [])
           AS candidatos
FROM requests LEFT JOIN ({RANKED_CANDIDATES}) ON model_type = 'listwise' AND codigo_vaga = vaga_id AND rank <= top_n
GROUP BY request_id, vaga_id, top_n
"""
