"""DuckDB reference SQL for the final state of the ``streams`` jobs, run against views named after the input tables."""

from shortlist.queries.drift_sql import build_drift_tests_sql
from shortlist.queries.exports_sql import INGESTED_PROSPECTS, LATEST_RECORDS
from shortlist.queries.serving_sql import RANKED_CANDIDATES
from shortlist.queries.telemetry_sql import REQUESTS, window_start_sql

REQUEST_TOTALS = f"""
SELECT http_method, endpoint, count(*) AS requests, endpoint NOT IN ('/metrics', '/favicon.ico') AS on_dashboard
FROM ({REQUESTS}) GROUP BY http_method, endpoint
"""

REQUESTS_PER_MINUTE = f"""
SELECT {window_start_sql("requested_at", 60)} AS window_start, http_method, endpoint, count(*) AS requests,
       count(*) / 60 AS per_second
FROM ({REQUESTS}) GROUP BY ALL
"""

SLIDING_REQUEST_RATE = f"""
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 300) AS window_end, count(*) AS requests,
       count(*) / 300 AS per_second
FROM (SELECT (floor(epoch_us(requested_at) / 15e6) - unnest(range(20))) * 15 AS start FROM ({REQUESTS})) GROUP BY start
"""

PREDICTION_RATE = f"""
SELECT *, predictions / 300 AS per_second,
       (sum(predictions) OVER (PARTITION BY model_type ORDER BY window_start))::BIGINT AS total_predictions
FROM (SELECT {window_start_sql("scored_at", 300)} AS window_start, model_type, count(DISTINCT score_id) AS predictions
      FROM model_scores WHERE isfinite(score) GROUP BY ALL)
"""

LOADED_RECORDS = f"""
SELECT kind, record_id, file_id, exported_at, if(kind = 'prospects', coalesce(entries, 0), 1) AS flat_rows
FROM ({LATEST_RECORDS})
LEFT JOIN (SELECT codigo_vaga AS record_id, count(*) AS entries FROM ({INGESTED_PROSPECTS}) GROUP BY ALL)
    USING (record_id)
"""

TOP_CANDIDATES = f"SELECT * FROM ({RANKED_CANDIDATES}) WHERE rank <= 5"

LATEST_DRIFT = f"SELECT feature, test_type, n, statistic, p_value, status FROM ({build_drift_tests_sql('everything')})"
