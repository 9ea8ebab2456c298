"""Readers, raw-payload extraction and table writers."""

from quantpanel.sources.tables import read_csv_dir, read_indicators, read_jdbc, read_table

__all__ = ["read_csv_dir", "read_indicators", "read_jdbc", "read_table"]
