"""Compare reports on the sample corpus with brute-force DuckDB queries that check every window and every pair."""

import duckdb
import pytest

from shortlist.llm import queries, queries_sql
from tests.support import assert_same_rows, stored

SQL_BY_QUERY = {
    queries.repeated_bytes_report: queries_sql.REPEATED_BYTES_SQL,
    queries.near_duplicate_report: queries_sql.NEAR_DUPLICATE_CLASSES_SQL,
    queries.contamination_report: queries_sql.CONTAMINATION_SQL,
    queries.copied_passages_report: queries_sql.COPIED_PASSAGES_SQL,
}
MATCH_COUNT_COLUMNS = {"n_removed", "n_links", "n_hit"}


@pytest.mark.parametrize("report", SQL_BY_QUERY, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, small, report):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, stored(small, name))
        expected = conn.sql(SQL_BY_QUERY[report]).to_arrow_table()
    [count_column] = MATCH_COUNT_COLUMNS.intersection(expected.column_names)
    assert {n > 0 for n in expected[count_column].to_pylist()} == {True, False}
    assert_same_rows(report(spark, small), expected)
