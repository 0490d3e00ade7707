"""Reports on the holdings, panels and filings against SQL over the same input rows."""

from __future__ import annotations

import duckdb
import pytest

from panelspark.plans import filings, holdings, year_panel
from panelspark.plans.universe import universe_of
from conftest import cell_table

QUARTERLY_SHARE_TOTALS_SQL = """
SELECT period_date, isin, investor_type, count(*) AS rows, count(shares_held) AS valued_rows, sum(shares_held) AS shares_total
FROM canonical GROUP BY ALL
"""
ROLLING_FOUR_QUARTER_AVERAGE_SQL = """
WITH q AS (SELECT isin, period_date, sum(shares_held) AS quarter_total FROM canonical GROUP BY ALL HAVING sum(shares_held) IS NOT NULL)
SELECT a.isin, a.period_date, any_value(a.quarter_total), avg(b.quarter_total), count(*)
FROM q a JOIN q b ON a.isin = b.isin AND date_diff('quarter', b.period_date, a.period_date) BETWEEN 0 AND 3
GROUP BY a.isin, a.period_date
"""
LATEST_HOLDINGS_PER_ISIN_SQL = """
SELECT isin, holdings_date, period_date, investor_type, shares_held FROM canonical WHERE holdings_date IS NOT NULL
QUALIFY holdings_date = max(holdings_date) OVER (PARTITION BY isin)
"""
OWNERSHIP_MIX_BY_YEAR_SQL = """
SELECT asof_date, investor_type, count(DISTINCT isin), sum(shares_total),
       sum(shares_total) / nullif(sum(sum(shares_total)) OVER (PARTITION BY asof_date), 0)
FROM by_type GROUP BY asof_date, investor_type
"""
UNIVERSE_COVERAGE_SQL = """
SELECT u.isin, u.first_row, (SELECT count(*) FROM canonical c WHERE c.instrument = u.isin),
       count(DISTINCT year(s.asof_date)), min(year(s.asof_date)), max(year(s.asof_date))
FROM universe u LEFT JOIN snapshots s ON s.isin = u.isin GROUP BY u.isin, u.first_row
"""
PANEL_COVERAGE_BY_YEAR_SQL = """
SELECT source_file, year, count(DISTINCT isin), count(*), count(value), avg(value), count(value) / count(*) FROM panel GROUP BY source_file, year
"""


def comparable(rows):
    return sorted((tuple("" if v is None or v != v else f"{v:.7g}" if isinstance(v, float) else str(v) for v in r) for r in rows))


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    universe, history = universe_of(spark, folder), holdings.history_of(spark, folder)
    snapshots = holdings.holdings_snapshots(history, universe)
    panel = year_panel.run_balanced_panel(spark, folder).drop("other_metadata")
    return {"canonical": holdings.normalize_holdings(history), "universe": universe, "snapshots": snapshots,
            "by_type": holdings.holdings_by_type(snapshots), "panel": panel, "history": history}


@pytest.mark.parametrize("report, inputs, sql", [
    (holdings.quarterly_share_totals, ["canonical"], QUARTERLY_SHARE_TOTALS_SQL),
    (holdings.rolling_four_quarter_average, ["canonical"], ROLLING_FOUR_QUARTER_AVERAGE_SQL),
    (holdings.latest_holdings_per_isin, ["canonical"], LATEST_HOLDINGS_PER_ISIN_SQL),
    (holdings.ownership_mix_by_year, ["by_type"], OWNERSHIP_MIX_BY_YEAR_SQL),
    (holdings.universe_coverage, ["universe", "history", "snapshots"], UNIVERSE_COVERAGE_SQL),
    (year_panel.panel_coverage_by_year, ["panel"], PANEL_COVERAGE_BY_YEAR_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report_equals_its_sql(tables, report, inputs, sql):
    with duckdb.connect() as db:
        for name in ("canonical", "by_type", "universe", "snapshots", "panel"):
            if name in sql:
                db.register(name, tables[name].toArrow())
        want = db.sql(sql).fetchall()
    got = comparable(report(*[tables[i] for i in inputs]).collect())
    assert got == comparable(want) and got


def test_company_tokens_and_filing_years(spark):
    rows = [["Filing Date", "Form Type"], ["2020-01-05", "A"], ["n.a.", "B"], None, ["3/4/2022", None]]
    cells = cell_table(spark, {("in/1_Acme_2020.xlsx", "Filings", 0): rows, ("in/2_Borg.xlsx", "Notes", 0): [["x"], ["y"]],
                               ("in/plain.xlsx", "Filings", 0): [["Form Type"], ["A"]], ("in/~$1_Acme_2020.xlsx", "Filings", 0): rows})
    got = sorted(tuple(r) for r in filings.filing_company_tokens(cells).collect())
    assert got == [("in/1_Acme_2020.xlsx", "Acme", 4, 2, 2020, 2022), ("in/2_Borg.xlsx", "Borg.xlsx", 0, 0, None, None),
                   ("in/plain.xlsx", None, 1, 0, None, None)]
