"""Column-set operators: alias renaming, present-column projection, constants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_aliases(df: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """Map alternative labels onto canonical names, by exact match.

    ``aliases`` maps each canonical name to its accepted labels in order of preference. When
    several labels of one name are present, their values are coalesced in that order, so the
    result never holds two columns of one name. Other columns are kept unchanged.
    """
    present = set(df.columns)
    used: set[str] = set()
    out = []
    for name, labels in aliases.items():
        found = [lab for lab in labels if lab in present]
        if found:
            used.update(found)
            cols = [F.col(f"`{lab}`") for lab in found]
            out.append((cols[0] if len(cols) == 1 else F.coalesce(*cols)).alias(name))
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*out, *rest)


def select_present(df: DataFrame, wanted: list[str]) -> DataFrame:
    """The listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in wanted if c in present])
