"""Readers for the raw inputs: Parquet tables and headed CSV files."""

from shoplens.sources.csv import read_csv, read_csv_input, read_csv_inputs
from shoplens.sources.tables import (
    ORDER_COLUMN,
    input_path,
    read_input,
    read_inputs,
    read_table,
)

__all__ = [
    "ORDER_COLUMN", "input_path", "read_csv", "read_csv_input", "read_csv_inputs",
    "read_input", "read_inputs", "read_table",
]
