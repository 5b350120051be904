"""Where trips come from and where tables go: file export, paged JSON API, Parquet and the catalog."""

from fleetlens.sources.export import read_trip_export, read_trips_csv, rename_by_position, conform_raw
from fleetlens.sources.catalog import register_table, scan_table, write_parquet
from fleetlens.sources.feed import feed_rejects, parse_feed_records, parse_json_records, read_paged_json, stream_paged_json
from fleetlens.sources.tables import read_table

__all__ = [
    "read_trip_export",
    "read_trips_csv",
    "rename_by_position",
    "conform_raw",
    "register_table",
    "scan_table",
    "write_parquet",
    "read_table",
    "read_paged_json",
    "stream_paged_json",
    "parse_json_records",
    "parse_feed_records",
    "feed_rejects",
]
