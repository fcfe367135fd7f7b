"""Readers and writers: Parquet tables, CSV, JSON lines and file layout."""

from tessera.sources.tables import read_table, table_path
from tessera.sources.files import (
    materialize,
    spread,
    staged,
    write_csv,
    write_json_lines,
    write_parquet,
    write_single_file,
)

__all__ = [
    "read_table",
    "table_path",
    "materialize",
    "spread",
    "staged",
    "write_csv",
    "write_json_lines",
    "write_parquet",
    "write_single_file",
]
