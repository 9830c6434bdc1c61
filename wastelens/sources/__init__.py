"""Readers: typed tables, delivered CSV files and raw feed lines."""

from wastelens.sources.csv import read_waste_csv, typed_records
from wastelens.sources.tables import read_dated_parquet, read_table

__all__ = [
    "read_dated_parquet",
    "read_table",
    "read_waste_csv",
    "typed_records",
]
