"""Sources and sinks: raw line feeds, request logs, table and profile writers."""

from citylens.sources.feeds import (
    FeedPaths,
    read_lines,
    read_location_requests,
    read_zip_requests,
)
from citylens.sources.sinks import write_profile, write_sorted_table, write_table

__all__ = [
    "FeedPaths", "read_lines", "read_location_requests", "read_zip_requests",
    "write_profile", "write_sorted_table", "write_table",
]
