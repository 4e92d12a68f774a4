"""Candidate ranking on Spark: from raw recruiting exports to monitored recommendations."""
