"""Sources and sinks: Parquet tables, headed CSV files and raw manifest lines."""

from tabml.sources.tables import WORKLOAD_TABLES, read_csv, read_table, write_csv, write_parquet

__all__ = ["WORKLOAD_TABLES", "read_csv", "read_table", "write_csv", "write_parquet"]
