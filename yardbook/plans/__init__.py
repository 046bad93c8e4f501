"""Batch jobs that publish tables, build reports and audit input data."""
