"""Readers and writers: raw extracts, CSV folders, versioned tables, JDBC."""

from tillroll.sources.raw import read_raw, read_raw_tables

__all__ = ["read_raw", "read_raw_tables"]
