"""Text cleaning: whitespace, labels, identifiers and file-name tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace, Unicode spaces (tabs, no-break spaces) included, as a pattern.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any run of whitespace, newlines included.
WHITESPACE_RUN = r"(?U)\s+"
# The Unicode White_Space characters (what EDGE_SPACE strips): tab to carriage return, space,
# next line, no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")
# Text that begins and ends with a printable ASCII character, so that there is nothing to trim.
TRIMMED = r"(?s)\A[!-~](?:.*[!-~])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: Column | str) -> Column:
    """Strip outer whitespace of any kind; null stays null.

    Spark's one-argument trim() removes only ASCII spaces; trimming the explicit White_Space
    set is a character scan, much cheaper than the equivalent regular expression. Most stored
    texts need no trimming, which a test finds out faster still. Only named columns get that
    test, since an expression would be worked out twice.
    """
    trimmed = F.trim(_col(c), F.lit(WHITESPACE_CHARS))
    return F.when(F.col(c).rlike(TRIMMED), F.col(c)).otherwise(trimmed) if isinstance(c, str) else trimmed


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every whitespace run into one space and trim the ends."""
    return trim_edges(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def clean_label(c: Column | str) -> Column:
    """Header label as the panel jobs compare it: whitespace collapsed, trimmed, null as ''."""
    return F.coalesce(collapse_whitespace(c), F.lit(""))


def normalize_id(c: Column | str) -> Column:
    """Identifier as compared across tables: trimmed and upper-cased."""
    return F.upper(trim_edges(c))


def coalesce_id(preferred: Column | str, fallback: Column | str) -> Column:
    """The normalized preferred identifier, or the normalized fallback when it is null or blank."""
    return F.coalesce(F.nullif(normalize_id(preferred), F.lit("")), normalize_id(fallback))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def filename_token(path: Column | str, sep: str = "_", index: int = 1) -> Column:
    """Field ``index`` (from 0) of the base name split on ``sep``; null when absent.

    ``1_Acme_2020.xlsx`` gives ``Acme`` and ``2_Borg.xlsx`` gives ``Borg.xlsx``: the extension
    is deliberately kept, as the filing consolidation has always named companies this way.
    """
    return F.get(F.split(base_name(path), _literal_regex(sep)), index)


def _literal_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
