"""Readers and writers for CSV exports, stored tables and published outputs."""
