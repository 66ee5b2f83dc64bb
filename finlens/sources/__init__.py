"""Readers and writers: landed Parquet tables, raw CSV exports, cached tables."""

from finlens.sources.tables import (
    cached_table,
    read_raw_csv,
    read_table,
    stage_table,
    write_csv,
    write_table,
)

__all__ = ["cached_table", "read_raw_csv", "read_table", "stage_table", "write_csv", "write_table"]
