"""Approximate profiles against exact answers computed by brute force on sf0.01."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from panelspark.plans import holdings as h


def canonical(spark, data_root):
    return h.normalize_holdings(h.history_of(spark, os.path.join(data_root, "sf0.01")))


def test_distinct_isins_within_five_percent(spark, data_root):
    canon = canonical(spark, data_root)
    est = {r.year: (r.rows, r.approx_isins) for r in h.approx_distinct_isins_by_year(canon).collect()}
    exact = {r[0]: (r[1], r[2]) for r in canon.groupBy(F.year("period_date")).agg(
        F.count(F.lit(1)), F.count_distinct("isin")).collect()}
    assert est.keys() == exact.keys()
    for year, (rows, approx) in est.items():
        assert rows == exact[year][0]
        assert abs(approx - exact[year][1]) <= 0.05 * exact[year][1]


def test_quantiles_within_rank_tolerance(spark, data_root):
    canon = canonical(spark, data_root)
    est = {r.investor_type: r for r in h.approx_shares_quantiles(canon).collect()}
    pdf = canon.where(F.col("shares_held").isNotNull()).select(
        "investor_type", "shares_held").toPandas()
    for key, grp in pdf.groupby(pdf["investor_type"].fillna("<null type>"), sort=False):
        values = sorted(grp["shares_held"])
        n = len(values)
        r = est[None if key == "<null type>" else key]
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, data_root):
    hist = h.history_of(spark, os.path.join(data_root, "sf0.01"))
    n = hist.count()
    exact = {r[0]: r[1] for r in hist.groupBy("instrument").count().collect()}
    got = {r.instrument: r.approx_rows for r in h.heavy_hitter_instruments(hist).collect()}
    for inst, c in exact.items():
        if c >= 0.01 * n:
            assert inst in got
        if c < 0.009 * n:
            assert inst not in got
    for inst, approx in got.items():
        assert abs(approx - exact[inst]) <= 0.001 * n
