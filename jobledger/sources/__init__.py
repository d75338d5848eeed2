"""Where the data comes from and goes to: the export tables, the inbox
listing, CSV exports on disk, and the report sinks."""

from jobledger.sources.exports import (
    is_export,
    is_parts_export,
    read_csv_exports,
    read_export_columns,
    route_exports,
)
from jobledger.sources.tables import Tables, read_table

__all__ = [
    "Tables",
    "is_export",
    "is_parts_export",
    "read_csv_exports",
    "read_export_columns",
    "read_table",
    "route_exports",
]
