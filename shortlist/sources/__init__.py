"""Readers for input tables and exports, and storage for job outputs."""
