"""Schemas, table loading and file sources and sinks."""

from bilby.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
