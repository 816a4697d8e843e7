"""Sources (raw feed scans, JDBC) and sinks (views, stored tables)."""

from marginflow.sources.raw import FEEDS, Feeds, conform, read_catalog_source, read_jdbc, read_source
from marginflow.sources.sinks import publish_table, publish_view, read_table, write_jdbc

__all__ = [
    "FEEDS",
    "Feeds",
    "conform",
    "publish_table",
    "publish_view",
    "read_catalog_source",
    "read_jdbc",
    "read_source",
    "read_table",
    "write_jdbc",
]
