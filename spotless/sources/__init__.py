"""Scans and sinks: Parquet and CSV tables, raw CSV lines, saved rule files."""

from spotless.sources.tables import export_parquet, read_csv, read_parquet, read_table

__all__ = ["export_parquet", "read_csv", "read_parquet", "read_table"]
