"""Holdings snapshots on a hand-built history: direct, fallback, defaulted and failed years."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from panelspark.plans import holdings as h
from panelspark.plans import universe as u

U, FI = "US0000000011", "FI0000000022"
FETCHED = dt.datetime(2021, 1, 5, 12, 0, 0)


def history(spark):
    d = dt.date
    rows = [
        (d(2020, 12, 31), U, U, "2020-12-31", "Bank", "100"),
        (d(2020, 12, 31), U, "", "2020-09-30", "Bank", "50"),
        (d(2020, 12, 31), U, U, None, "Fund", "n.a."),
        (d(2020, 9, 30), FI, FI, "2020-09-30", "Bank", "70"),
        (d(2019, 6, 30), U, U, "2019-06-30", "Fund", "10"),
        (d(2019, 9, 30), U, U, "2019-09-30", "Bank", "20"),
        (d(2019, 9, 30), U, U, "2019-09-30", "Bank", "5"),
        (d(2019, 3, 31), FI, FI, "2019-03-31", "Fund", "8"),
        (d(2019, 9, 30), FI, FI, None, "Fund", "9"),
        (d(2018, 12, 31), U, U, None, "Bank", "3"),
        (d(2017, 12, 31), U, U, "2017-12-31", "Bank", "n.a."),
        (d(2016, 12, 31), U, U, "2016-12-31", " ", "1"),
    ]
    full = [(inst, p, isin, date, None, None, None, typ, shares, FETCHED)
            for p, inst, isin, date, typ, shares in rows]
    return spark.createDataFrame(
        full, "instrument string, period_date date, isin string, holdings_date string, "
              "earliest_holdings_date string, prev_holdings_date string, cons_filing_date string, "
              "investor_type string, shares_held string, fetched_at timestamp_ntz")


def universe(spark):
    return spark.createDataFrame([(U, 0), (FI, 1)], "isin string, first_row long")


def test_snapshot_fixture(spark):
    snaps = h.holdings_snapshots(history(spark), universe(spark), 2015, 2020)
    per_year = {r[0]: r[1] for r in snaps.groupBy(F.year("asof_date")).count().collect()}
    assert per_year == {2020: 3, 2019: 3, 2018: 1}
    y2018 = snaps.where(F.year("asof_date") == 2018).collect()[0]
    assert y2018.date == dt.datetime(2018, 12, 31) and not y2018.used_fallback
    fallback = snaps.where(F.year("asof_date") == 2019).collect()
    assert all(r.used_fallback for r in fallback)
    assert sorted((r.isin, r.shares_held) for r in fallback) == [(FI, 8.0), (U, 5.0), (U, 20.0)]
    totals = {(r.asof_date.year, r.isin, r.investor_type): r.shares_total
              for r in h.holdings_by_type(snaps).collect()}
    assert totals == {(2020, U, "Bank"): 150.0, (2020, U, "Fund"): 0.0, (2019, FI, "Fund"): 8.0,
                      (2019, U, "Bank"): 25.0, (2018, U, "Bank"): 3.0}


def test_year_status(spark):
    status = {r.asof_date.year: (r.ok, r.used_fallback, r.input_rows, r.output_rows, r.error)
              for r in h.snapshot_year_status(history(spark), universe(spark), 2015, 2020).collect()}
    assert status == {2020: (True, False, 3, 3, None), 2019: (True, True, 5, 3, None),
                      2018: (True, False, 1, 1, None), 2017: (False, False, 1, 0, "all_shares_null"),
                      2016: (False, False, 1, 0, "all_types_blank"),
                      2015: (False, True, 0, 0, "no_rows")}


def test_primary_and_fallback_rows(spark):
    primary = h.year_end_primary_rows(history(spark), universe(spark), 2015, 2020)
    assert primary.count() == 6
    fb = h.fallback_quarter_rows(history(spark), universe(spark), 2015, 2020)
    assert {r.asof_date for r in fb.collect()} == {dt.date(2019, 12, 31)} and fb.count() == 5


def test_point_in_time_matches_brute_force(spark):
    canon = h.normalize_holdings(history(spark))
    got = sorted((r.asof_date, r.isin, r.report_date, r.shares_held)
                 for r in h.point_in_time_holdings(canon, universe(spark), 2015, 2020).collect())
    rows = [r for r in canon.collect() if r.holdings_date is not None]
    expected = []
    for y in range(2015, 2021):
        cut = dt.datetime(y, 12, 31)
        for isin in {r.isin for r in rows}:
            mine = [r for r in rows if r.isin == isin and r.holdings_date <= cut]
            if mine:
                best = max(r.holdings_date for r in mine)
                expected += [(dt.date(y, 12, 31), isin, best, r.shares_held)
                             for r in mine if r.holdings_date == best]
    assert got == sorted(expected)


def test_yoy_and_rankings(spark):
    snaps = h.holdings_snapshots(history(spark), universe(spark), 2015, 2020)
    bt = h.holdings_by_type(snaps)
    yoy = {(r.asof_date.year, r.isin, r.investor_type): (r.prev_total, r.change)
           for r in h.holdings_yoy_change(bt).collect()}
    assert yoy[(2020, U, "Bank")] == (25.0, 125.0) and yoy[(2019, U, "Bank")] == (3.0, 22.0)
    # 2017 failed, so 2018 has nothing to compare with.
    assert yoy[(2018, U, "Bank")] == (None, None)
    dom = {(r.asof_date.year, r.isin): (r.dominant_type, r.dominant_total, r.isin_total, r.types)
           for r in h.dominant_investor_type(bt).collect()}
    assert dom[(2020, U)] == ("Bank", 150.0, 150.0, 2)
    top = [(r.asof_date.year, r.rank, r.isin) for r in h.top_isins_by_shares(bt).collect()]
    assert (2019, 1, U) in top and (2019, 2, FI) in top


TABLES = ("holdings_history", "isin_universe", "company_ids")


@pytest.mark.parametrize("name,job,sql", [
    ("isin_resolution", h.run_isin_resolution, h.ISIN_RESOLUTION_SQL),
    ("investor_type_profile", h.run_investor_type_profile, h.INVESTOR_TYPE_PROFILE_SQL),
    ("holdings_duplicate_audit", h.run_holdings_duplicate_audit, h.HOLDINGS_DUPLICATE_AUDIT_SQL),
    ("report_request_manifest", u.run_report_request_manifest, u.REPORT_REQUEST_MANIFEST_SQL),
    ("load_universe", u.run_load_universe, u.LOAD_UNIVERSE_SQL),
    ("shares_parse_failures", h.run_shares_parse_failures, h.SHARES_PARSE_FAILURES_SQL),
    ("arrival_delay_profile", h.run_arrival_delay_profile, h.ARRIVAL_DELAY_PROFILE_SQL),
    ("heavy_hitter_instruments", h.run_heavy_hitter_instruments, h.HEAVY_HITTER_INSTRUMENTS_SQL),
    ("batch_universe_requests", u.run_batch_universe_requests, u.BATCH_UNIVERSE_REQUESTS_SQL),
    ("holdings_date_parsing", h.run_holdings_date_parsing, h.HOLDINGS_DATE_PARSING_SQL),
    ("year_end_primary_rows", h.run_year_end_primary_rows, h.YEAR_END_PRIMARY_ROWS_SQL),
    ("fallback_quarter_rows", h.run_fallback_quarter_rows, h.FALLBACK_QUARTER_ROWS_SQL),
    ("isin_check_digit_audit", u.run_isin_check_digit_audit, u.ISIN_CHECK_DIGIT_AUDIT_SQL),
])
def test_against_sql_definition(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_order)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=_order)
    assert got == expected


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def test_provider_reply_aliases(spark):
    from panelspark.operators.columns import rename_aliases
    # A made-up provider reply using two labels for the same date field.
    reply = spark.createDataFrame(
        [("US0000000011", None, "2020-12-31", "Bank", "100", "us0000000011")],
        "Instrument string, `TR.HoldingsDate` string, `Holdings Date` string, "
        "`Investor Type` string, `Investor Shares Held` string, ISIN string")
    renamed = rename_aliases(reply, {"date": ["TR.HoldingsDate", "Holdings Date"]})
    assert renamed.columns[0] == "date" and renamed.collect()[0].date == "2020-12-31"
    hist = h.history_from_reply(reply.withColumn("asof_date", F.lit("2020-12-31")))
    assert hist.columns == h.RAW_COLUMNS
    row = hist.collect()[0]
    assert (row.instrument, row.holdings_date, row.investor_type, row.shares_held, row.isin) == (
        "US0000000011", "2020-12-31", "Bank", "100", "us0000000011")
    snaps = h.holdings_snapshots(hist, universe(spark), 2020, 2020).collect()
    assert [(r.isin, r.shares_held) for r in snaps] == [(U, 100.0)]


def test_per_key_fallback(spark):
    typed = h.snapshot_inputs(history(spark), universe(spark), 2020, 2020, per_key_fallback=True)
    snaps = h.holdings_snapshots(history(spark), universe(spark), 2020, 2020, typed=typed)
    got = sorted(((r.isin, r.shares_held, r.used_fallback) for r in snaps.collect()), key=_order)
    assert got == [(FI, 70.0, True), (U, 100.0, False), (U, 50.0, False), (U, None, False)]


def test_canonical_write_round_trip(spark, scratch):
    hist = history(spark)
    paths = h.write_canonical(hist, scratch)
    canon = h.read_canonical(spark, paths["canonical"])
    assert sorted(map(tuple, canon.collect()), key=_order) == sorted(
        map(tuple, h.normalize_holdings(hist).collect()), key=_order)
    quarantine = spark.read.parquet(paths["quarantine"]).collect()
    assert sorted((r.shares_held, r.reason) for r in quarantine) == [
        ("n.a.", "unparseable shares_held"), ("n.a.", "unparseable shares_held")]
    years = {r.period_year for r in spark.read.parquet(paths["canonical"]).select("period_year").collect()}
    assert years == {2016, 2017, 2018, 2019, 2020}


def test_duplicate_audit_tells_nulls_and_neighbouring_columns_apart(spark):
    day, at = dt.date(2020, 3, 31), dt.datetime(2020, 4, 1)
    # Made-up rows: the same texts in other columns, split at another place, empty or null.
    texts = [("ab", "c", None), ("a", "bc", None), ("ab", None, "c"), ("ab", "c", ""), ("ab", "c", None), ("-", "1:c", None)]
    schema = ("instrument string, period_date date, isin string, holdings_date string, earliest_holdings_date string, "
              "prev_holdings_date string, cons_filing_date string, investor_type string, shares_held string, fetched_at timestamp_ntz")
    rows = spark.createDataFrame([(a, day, b, c, None, None, None, None, None, at) for a, b, c in texts], schema)
    audit = h.holdings_duplicate_audit(rows)
    assert [tuple(r) for r in audit.collect()] == [(day, 6, 5, 1, 1)]
    # Tasks keep a digest of each distinct row, not its texts.
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Aggregate [instrument" in line for line in plan.splitlines())


def test_parsing_a_row_takes_methods_that_java_compiles(spark, capsys):
    # Java interprets methods of 8,000 bytes or more, which makes parsing several times slower.
    h.normalize_holdings(history(spark)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
