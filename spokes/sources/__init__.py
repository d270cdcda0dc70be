"""Source tables and snapshot storage."""

from spokes.sources.tables import SchemaMismatch, read_table, table_path

__all__ = ["SchemaMismatch", "read_table", "table_path"]
