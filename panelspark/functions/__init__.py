"""Column-level helpers; every function maps Columns to a Column and stays inside the JVM."""

from panelspark.functions.text import (
    EDGE_SPACE, base_name, clean_label, coalesce_id, collapse_whitespace, filename_token,
    normalize_id, trim_edges,
)
from panelspark.functions.numbers import INTEGER, NUMBER, parse_number, parse_year
from panelspark.functions.dates import parse_date_text, year_end
from panelspark.functions.isin import ISIN, is_isin, isin_check_digit

__all__ = [
    "EDGE_SPACE", "base_name", "clean_label", "coalesce_id", "collapse_whitespace",
    "filename_token", "normalize_id", "trim_edges", "INTEGER", "NUMBER", "parse_number",
    "parse_year", "parse_date_text", "year_end", "ISIN", "is_isin", "isin_check_digit",
    
]
