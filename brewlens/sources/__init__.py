"""Readers and writers: the site's Parquet tables, CSV review files, JDBC and exports."""

from .tables import Tables, read_table

__all__ = ["Tables", "read_table"]
