"""Readers of the inputs: Parquet tables, JSON Lines profile files and delivered lines."""

from jobtrail.sources.tables import read_changes, read_lines, read_profiles_json, read_table

__all__ = ["read_changes", "read_lines", "read_profiles_json", "read_table"]
