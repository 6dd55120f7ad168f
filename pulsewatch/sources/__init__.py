"""Readers for stored tables and landed JSON-lines files."""

from pulsewatch.sources.tables import read_table
from pulsewatch.sources.landed import READING_FIELDS, reading_schema, read_landed_lines, read_readings

__all__ = ["read_table", "READING_FIELDS", "reading_schema", "read_landed_lines", "read_readings"]
