"""DuckDB reference SQL for the ``vectors`` queries, run against views named after the input tables."""

from shortlist.queries.applications_sql import APPLICATIONS
from shortlist.queries.evaluation_sql import build_ndcg_sql


def vector_status_sql(vector: str) -> str:
    """Return a CASE expression that gives a vector's validation error, or 'good' if it is valid."""
    return f"""
CASE WHEN {vector} IS NULL THEN 'null' WHEN len({vector}) <> 384 THEN 'wrong_width'
     WHEN len(list_filter({vector}, lambda x: isfinite(x))) < 384 THEN 'not_finite'
     WHEN len(list_filter({vector}, lambda x: x <> 0)) = 0 THEN 'all_zero' ELSE 'good' END
"""


EMBEDDED_APPLICATIONS = f"""
SELECT * FROM ({APPLICATIONS}) LEFT JOIN cv_vectors USING (codigo_candidato) LEFT JOIN vaga_vectors USING (codigo_vaga)
"""

PAIR_COSINES = f"""
SELECT DISTINCT codigo_vaga, codigo_candidato,
       CASE WHEN {vector_status_sql("emb_cv")} = 'good' AND {vector_status_sql("emb_vaga")} = 'good'
            THEN list_cosine_similarity(emb_cv::DOUBLE[], emb_vaga::DOUBLE[]) END AS cosine
FROM ({EMBEDDED_APPLICATIONS})
"""

CV_VECTOR_COLUMNS = f"""
SELECT codigo_candidato, {", ".join(f"emb_cv[{i + 1}] AS emb_cv_{i}" for i in range(384))} FROM cv_vectors
"""

_JOB_KEYS = "split, codigo_vaga"

BASELINE_NDCG = f"""
WITH items AS MATERIALIZED (
    SELECT {_JOB_KEYS}, target_rank AS label, coalesce(round(cosine, 6), -999) AS score
    FROM ({APPLICATIONS}) JOIN ({PAIR_COSINES}) USING (codigo_vaga, codigo_candidato))
SELECT split, count(*) AS total_groups, count(ranked.ndcg) AS valid_groups,
       coalesce(avg(ranked.ndcg), 0) AS cosine_ndcg, coalesce(avg(flat.ndcg), 0) AS flat_ndcg
FROM (SELECT DISTINCT {_JOB_KEYS} FROM items)
LEFT JOIN ({build_ndcg_sql("FROM items", _JOB_KEYS, 5)}) ranked USING ({_JOB_KEYS})
LEFT JOIN ({build_ndcg_sql("SELECT * REPLACE (0 AS score) FROM items", _JOB_KEYS, 5)}) flat USING ({_JOB_KEYS})
GROUP BY split
"""
