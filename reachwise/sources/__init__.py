"""Source tables and file scans."""

from reachwise.sources.tables import SCHEMAS, Sources, read_table, validate_sources

__all__ = ["SCHEMAS", "Sources", "read_table", "validate_sources"]
