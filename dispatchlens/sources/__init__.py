"""Readers and writers for the raw exports and the derived tables."""

from dispatchlens.sources.schemas import RAW_SCHEMAS, TIMESTAMP_COLUMNS, timestamp_columns
from dispatchlens.sources.raw import Sources, read_csv_table, read_raw_table
from dispatchlens.sources.geo import explode_features, read_geojson
from dispatchlens.sources.sinks import path_exists, table_complete, write_table

__all__ = [
    "RAW_SCHEMAS",
    "TIMESTAMP_COLUMNS",
    "timestamp_columns",
    "Sources",
    "read_csv_table",
    "read_raw_table",
    "explode_features",
    "read_geojson",
    "path_exists",
    "table_complete",
    "write_table",
]
