"""Property checks: parsers against plain-Python definitions, totals against snapshot sums."""

from __future__ import annotations

import math
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelspark.functions import parse_number
from panelspark.plans import holdings as h

_NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_TEXT = st.text(alphabet=list("0123456789+-.eE ,naN\t"), max_size=8)


def python_number(text):
    if text is None:
        return None
    t = text.strip()
    if not _NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(_TEXT, min_size=50, max_size=200))
def test_parse_number_matches_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [python_number(t) for t in texts]


def test_by_type_totals_equal_snapshot_sums(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    snaps = h.holdings_snapshots(h.history_of(spark, folder), h.universe_of(spark, folder))
    per_year = {r[0]: r[1] for r in snaps.groupBy("asof_date").agg(
        F.coalesce(F.sum("shares_held"), F.lit(0.0))).collect()}
    totals = {r[0]: r[1] for r in h.holdings_by_type(snaps).groupBy("asof_date").agg(
        F.sum("shares_total")).collect()}
    assert per_year.keys() == totals.keys()
    for k in per_year:
        assert math.isclose(per_year[k], totals[k], rel_tol=1e-9, abs_tol=1e-6)
