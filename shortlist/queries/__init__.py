"""Query entry points. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write output also take ``work_dir``, the workspace they write to and resume from. Where a result can be
computed independently in DuckDB, the reference SQL is in the sibling ``_sql`` module, and the tests compare the two.
"""
