"""Date parsing for the three layouts found in provider and filing exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.text import trim_edges

# English month abbreviations, January to December, as written in 'MMM-dd-yyyy' dates.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# yyyy-MM-dd, optionally followed by a space and HH:mm:ss.
ISO_DATE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"
SECOND_60 = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:60\z"
# M/d/yyyy with one- or two-digit month and day.
US_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# MMM-dd-yyyy with a capitalised English month abbreviation.
MONTH_NAME_DATE = r"\A(" + "|".join(MONTH_ABBREVIATIONS) + r")-([0-9]{2})-([0-9]{4})\z"


def parse_date_text(c: Column | str) -> Column:
    """Trimmed text as TIMESTAMP_NTZ, trying ISO, then M/d/yyyy, then MMM-dd-yyyy; else null.

    One anchored pattern per layout checks the shape. The other layouts are put in ISO order, so that
    one cast reads them all; impossible dates (2019-02-30) give null and the result does not depend
    on the session time zone. A 60th second is the first of the next minute. The expression is kept
    short because Java doesn't compile long methods, and a row of several dates would then take
    several times as long.
    """
    t = trim_edges(c)
    dash = F.lit("-")
    us = F.concat(F.substring_index(t, "/", -1), dash, F.translate(F.substring_index(t, "/", 2), "/", "-"))
    month = ((F.instr(F.lit("".join(MONTH_ABBREVIATIONS)), F.substring(t, 1, 3)) + 2) / 3).cast("int").cast("string")
    named = F.concat(F.substring(t, 8, 4), dash, month, dash, F.substring(t, 5, 2))
    iso = F.when(t.rlike(ISO_DATE), t).when(t.rlike(US_DATE), us).when(t.rlike(MONTH_NAME_DATE), named)
    second_59 = F.concat(F.substring(t, 1, 17), F.lit("59")).try_cast("timestamp_ntz")
    return F.coalesce(iso.try_cast("timestamp_ntz"), F.when(t.rlike(SECOND_60), second_59 + F.expr("INTERVAL '1' SECOND")))


def year_end(year: Column | str | int) -> Column:
    """31 December of the given year as a DATE."""
    y = F.lit(year) if isinstance(year, int) else (F.col(year) if isinstance(year, str) else year)
    return F.make_date(y, F.lit(12), F.lit(31))
