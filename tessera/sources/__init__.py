"""Readers and writers for the tables and feeds that the jobs consume."""

from tessera.sources.pings import PING_SCHEMA, parse_ping_lines, read_pings

__all__ = ["PING_SCHEMA", "parse_ping_lines", "read_pings"]
