"""Writers: the customer dimension into a catalog table or a JDBC database, and
headed CSV exports."""

from shoplens.sinks.catalog import (
    LoadReport,
    bulk_append,
    create_dimension_table,
    full_refresh_load,
    refresh_dimension,
    truncate_table,
    upsert_dimension,
)

__all__ = [
    "LoadReport", "bulk_append", "create_dimension_table",
    "full_refresh_load",
    "refresh_dimension", "truncate_table", "upsert_dimension",
]
