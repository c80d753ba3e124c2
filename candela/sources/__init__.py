"""Readers of landed data and writers of derived layers."""

from candela.sources.csv_text import parse_csv_lines, read_csv_folder
from candela.sources.landed import landed_table, read_table
from candela.sources.parquet_folder import read_parquet_folder

__all__ = [
    "landed_table",
    "parse_csv_lines",
    "read_csv_folder",
    "read_parquet_folder",
    "read_table",
]
