"""Sources: typed Parquet tables and raw ``::``-delimited text drops."""

from marquee.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
