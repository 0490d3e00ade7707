"""Reusable DataFrame operators shared by the jobs."""

from panelspark.operators.checks import require_columns, require_rows
from panelspark.operators.headers import resolve_headers
from panelspark.operators.latest import latest_per_key
from panelspark.operators.components import connected_components
from panelspark.operators.columns import rename_aliases, select_present

__all__ = ["require_columns", "require_rows",
           "resolve_headers", "latest_per_key", "connected_components", "rename_aliases",
           "select_present"]
