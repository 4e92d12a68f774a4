"""Row-level column expressions: each result depends only on its input row."""
