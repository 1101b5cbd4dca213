"""Readers and writers: Parquet tables, text lines, delimited files, CSV and corpora."""

from loupe.sources.tables import read_table

__all__ = ["read_table"]
