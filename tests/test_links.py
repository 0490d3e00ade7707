"""Links from companies to ISINs, and the research tables built on them, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from panelspark.plans import links, year_panel
from conftest import cell_table

PANEL = ("company_name string, country string, country_iso_code string, year string, currency string, variable string, "
         "unit string, value double")


def made_up(spark):
    panel = spark.createDataFrame(
        [("Acme plc", "Finland", "FI", "2020", "USD", "Sales", "u", 1.0), ("Acme plc", "Finland", "FI", "2020", "USD", "Tax", "u", 2.0),
         ("ACME", "Sweden", "SE", "202", "USD", "Tax", "u", 3.0), ("Borg", "Finland", "FI", "2020", "USD", "Tax", "u", 4.0)], PANEL)
    filings = spark.createDataFrame([("Acme.xlsx",), ("Acme.xlsx",), ("Other",), (None,), ("--",)], "company_name string")
    securities = spark.createDataFrame(
        [(" a1", "A.C.M.E. Group", " finland"), ("A1", "Acme", "FINLAND"), ("A2", "Acme AB", "Norway"), ("A3", "--", "x"), ("", "Borg", "Finland")],
        "isin string, company_name string, country_of_headquarters string")
    return panel, links.company_isin_links(panel, filings, securities)


def test_names_link_without_legal_form_and_signs(spark):
    found = made_up(spark)[1].collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("statements", "Acme plc", "Finland", "A1", 1), ("statements", "ACME", "Sweden", None, 0), ("statements", "Borg", "Finland", None, 0),
         ("filings", "Acme.xlsx", None, "A1", 2), ("filings", "Acme.xlsx", None, "A2", 2), ("filings", "Other", None, None, 0),
         ("filings", "--", None, None, 0)], key=str)


def test_statements_meet_year_end_ownership(spark):
    panel, found = made_up(spark)
    day = dt.date(2020, 12, 31)
    by_type = spark.createDataFrame([(day, "a1", "Bank", 1.0), (day, "A1", " bank", 2.0), (day, "A1", None, 4.0)],
                                    "asof_date date, isin string, investor_type string, shares_total double")
    rows = {(r.company_name, r.year): tuple(r)[5:] for r in links.statements_ownership_panel(panel, found, by_type).collect()}
    assert rows == {("Acme plc", "2020"): ("A1", 1, {"Sales": 1.0, "Tax": 2.0}, 7.0, {"BANK": 3.0, "": 4.0}),
                    ("ACME", "202"): (None, 0, {"Tax": 3.0}, None, None), ("Borg", "2020"): (None, 0, {"Tax": 4.0}, None, None)}


def test_ownership_before_and_after_filings(spark):
    at = lambda y, m, d: dt.datetime(y, m, d, 7)
    canonical = spark.createDataFrame(
        [("A1", at(2020, 1, 1), 5.0), ("A1", at(2020, 1, 1), 6.0), ("A1", at(2020, 3, 1), None), ("A1", at(2021, 2, 28), 9.0),
         ("A1", at(2021, 3, 2), 100.0), ("A1", None, 7.0), ("X", at(2020, 1, 1), 1.0)], "isin string, holdings_date timestamp_ntz, shares_held double")
    dated = spark.createDataFrame(
        [("f", 1, "Acme.xlsx", "10-K", dt.date(2020, 3, 1)), ("f", 2, "Acme.xlsx", None, dt.date(2019, 1, 1)), ("g", 1, "Other", "Q", dt.date(2020, 3, 1))],
        "source_file string, source_row long, company_name string, form_type string, filing_date date")
    rows = {(r.source_row, r.isin): tuple(r)[6:] for r in links.ownership_around_filings(dated, made_up(spark)[1], canonical).collect()}
    assert rows == {(1, "A1"): (dt.date(2020, 3, 1), 0.0, 1, 9.0), (2, "A1"): (None, None, 1, 11.0), (1, "A2"): (None, None, 0, None), (2, "A2"): (None, None, 0, None)}


def test_merged_panel_exposes_contradictions(spark):
    grid = lambda *rows: [["ISIN", "Company Name", "year", "year"], [None], [None, None, "2000", "2001"], *rows]
    cells = cell_table(spark, {("a/X_Codes.xlsx", "Sheet1", 0): grid(["k1", "", "1", "2"], ["K1 ", "Zed", "1", "x"], ["", "Nobody", "1", "1"]),
                               ("b/X_Codes.xlsx", "Sheet1", 0): grid(["K1", "Alpha", "1", "3"], ["K2", None, "-0", "0"])})
    rows = {(r.isin, r.year): r for r in year_panel.merged_regional_panel(cells).collect()}
    assert len(rows) == 50
    assert tuple(rows["K1", 2000]) == ("K1", 2000, "Zed", None, None, 2, [1.0], 1.0, False)
    assert tuple(rows["K1", 2001]) == ("K1", 2001, "Zed", None, None, 2, [2.0, 3.0], None, True)
    assert tuple(rows["K2", 2000])[5:] == (1, [0.0], 0.0, False) and tuple(rows["K2", 2010])[5:] == (1, [], None, False)
