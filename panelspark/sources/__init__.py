"""Readers: tables of a data folder, decoded workbooks, staged CSV."""

from panelspark.sources.tables import read_table

__all__ = ["read_table"]
