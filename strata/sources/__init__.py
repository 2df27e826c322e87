"""Readers and writers."""

from strata.sources.tables import read_table

__all__ = ["read_table"]
