"""Readers for the raw shop exports and the other input tables."""

from souk.sources.raw import RAW_SCHEMAS, read_raw, read_table

__all__ = ["RAW_SCHEMAS", "read_raw", "read_table"]
