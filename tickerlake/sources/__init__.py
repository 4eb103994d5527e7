"""Readers and writers: declared-schema feeds, landings, layers and loads."""

from tickerlake.sources.files import (
    file_manifest, parse_keyed_quotes, scan_headlines_csv, scan_json_day,
    scan_json_history, scan_keyed_quotes, scan_parquet, scan_partitioned,
    scan_snapshots,
)
from tickerlake.sources.sinks import (
    is_committed, land_json, load_by_name, materialize, read_committed, read_partitioned,
    reload_table, stage_load, write_compacted, write_parquet,
    write_partitioned, write_snapshots,
)
from tickerlake.sources.tables import Feeds, read_feed

__all__ = [
    "Feeds", "file_manifest", "is_committed", "land_json", "load_by_name", "materialize",
    "parse_keyed_quotes", "read_committed", "read_feed", "read_partitioned",
    "reload_table", "scan_headlines_csv", "scan_json_day",
    "scan_json_history", "scan_keyed_quotes", "scan_parquet", "scan_partitioned",
    "scan_snapshots", "stage_load", "write_compacted", "write_parquet",
    "write_partitioned", "write_snapshots",
]
