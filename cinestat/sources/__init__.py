"""Readers and writers: Parquet and CSV tables, the feed line parser, reports."""

from cinestat.sources.tables import (
    TABLE_NAMES, read_table, read_tables, read_csv_typed, read_csv_inferred,
    read_lines_split, write_parquet_new, write_csv_table, csv_to_parquet,
)

__all__ = [
    "TABLE_NAMES", "read_table", "read_tables", "read_csv_typed",
    "read_csv_inferred", "read_lines_split", "write_parquet_new",
    "write_csv_table", "csv_to_parquet",
    
]
