"""Gap imputation accuracy on held-out values, CSV staging round trip, Stata naming, overlap."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from panelspark.plans import panel_extras as px
from panelspark.plans import year_panel as yp
from conftest import cell_table


def trend_sheet(spark, n=12):
    # Made-up code sheet: each ISIN follows its own straight line over 2000-2009, with a few
    # values hidden; industries group ISINs with similar levels.
    rng = random.Random(7)
    labels = ["isin", "TRBC Industry Name"] + ["year"] * 10
    years = [None, None] + [str(2000 + i) for i in range(10)]
    data, hidden = [], {}
    for k in range(n):
        level, slope = rng.uniform(50, 150), rng.uniform(-3, 3)
        row = [f"US{k:09d}0", f"Industry {k % 3}"]
        for i in range(10):
            v = level + slope * i
            if i in (3, 6) and k % 2 == 0:
                hidden[(f"US{k:09d}0", 2000 + i)] = v
                row.append(None)
            else:
                row.append(f"{v:.6f}")
        data.append(row)
    grid = [labels, [None] * len(labels), years, *data]
    return cell_table(spark, {("in/T_Codes.xlsx", "Sheet1", 0): grid}), hidden


def test_imputation_recovers_hidden_values(spark):
    cells, hidden = trend_sheet(spark)
    out = px.impute_panel_gaps(yp.balanced_panel(cells)).collect()
    got = {(r.isin, r.year): (r.imputed_value, r.method) for r in out if (r.isin, r.year) in hidden}
    assert len(got) == len(hidden)
    errors = [abs(got[k][0] - v) for k, v in hidden.items()]
    assert max(errors) < 1e-4
    assert {m for _, m in got.values()} == {"interpolated"}
    # Years outside the sheet (2010-2024) are carried from the last observed year.
    carried = [r for r in out if r.year == 2015]
    assert all(r.method == "carried" and r.is_imputed for r in carried)
    observed = [r for r in out if r.value is not None]
    assert all(r.imputed_value == r.value and not r.is_imputed for r in observed)


def test_shared_movements_beat_the_nearest_years(spark):
    # Made-up series that follow two common cycles in different degrees, with a tenth of the years missing.
    rng = np.random.default_rng(5)
    cycles = np.array([np.sin(np.arange(25) * 2.1), np.cos(np.arange(25) * 2.9)])
    values = rng.uniform(50, 500, (150, 1)) + rng.normal(size=(150, 2)) * [20, 10] @ cycles + rng.normal(size=(150, 25))
    gone = rng.random(values.shape) < 0.1
    rows = [("f", f"I{i}", 2000 + t, "Oil", None if gone[i, t] else float(values[i, t])) for i in range(150) for t in range(25)]
    rows += [rows[0], rows[1], ("f", "few", 2000, None, 3.0), ("f", "few", 2001, None, None), ("f", "none", 2000, "Oil", None)]
    panel = spark.createDataFrame(rows, "source_file string, isin string, year int, trbc_industry_name string, value double")
    found = px.impute_panel_gaps(panel).collect()
    assert len(found) == len(rows)
    nearest = {(r.isin, r.year): r.imputed_value for r in px.nearest_year_predictions(panel).collect()}
    own = [(r, values[int(r.isin[1:]), r.year - 2000]) for r in found if r.method == "factor_model"]
    assert len(own) == sum(r[4] is None for r in rows if r[1].startswith("I"))
    error = lambda guesses: np.mean([abs(a - b) for a, b in guesses])
    assert error((r.imputed_value, v) for r, v in own) < 0.4 * error((nearest[r.isin, r.year], v) for r, v in own)
    assert {r.method for r in found if r.isin in ("few", "none")} == {"observed", "carried", "peer_year_mean"}
    assert px.impute_panel_gaps(panel.limit(0)).count() == 0


def test_stata_names_follow_the_exported_files(spark):
    header = [None, "Company name Latin alphabet", "Country", "Country ISO code", "Total assets\nm USD 2020"]
    cells = cell_table(spark, {("x/E1.xlsx", "Results", 1): [header, ["1", "Acme", "Finland", "FI", "10.5"]]})
    years = spark.createDataFrame([(dt.date(2020, 12, 31),)], "asof_date date")
    names = {}
    for r in px.stata_variable_names(spark, cells, years).orderBy("export", "position").collect():
        names.setdefault(r.export, []).append(r.stata_name)
    assert names["holdings_by_type_2020"] == ["ISIN", "InvestorType", "SharesHeld_2020_AsOf"]
    assert names["financial_panel"][-1] == "Total_assets" and names["holdings_snapshot"][-1] == "SharesHeld"


def test_csv_round_trip(spark, scratch):
    header = [None, "Company name Latin alphabet", "Country", "Country ISO code",
              "Assets\nm USD 2020"]
    cells = cell_table(spark, {("x/E1.xlsx", "Results", 1): [
        header, ["1", "Acme, Inc.", "Finland", "FI", "10.5"], ["2", "Borg", "Sweden", "SE", "n.a."]],
        ("x/E2.xlsx", "Results", 1): [header[:4] + ["Sales\nm USD 2020"],
                                      ["1", "Cord", "Norway", "NO", "7"]]})
    back = px.panel_csv_round_trip(cells, scratch)
    assert back.columns == ["Unnamed: 0", "Company name Latin alphabet", "Country",
                            "Country ISO code", "Assets\nm USD 2020", "Sales\nm USD 2020"]
    rows = sorted(tuple(r) for r in back.collect())
    assert rows == [(1, "Acme, Inc.", "Finland", "FI", "10.5", None),
                    (1, "Cord", "Norway", "NO", None, 7),
                    (2, "Borg", "Sweden", "SE", "n.a.", None)]


def test_overlap_flags(spark):
    grid = [["isin", "year"], [None, None], [None, "2000"], [" us0000000011", "1"], ["", "2"]]
    panel = yp.balanced_panel(cell_table(spark, {("in/A.xlsx", "Sheet1", 0): grid}))
    universe = spark.createDataFrame([("US0000000011", 0), ("FI0000000022", 1)],
                                     "isin string, first_row long")
    history = spark.createDataFrame([("fi0000000022 ",), ("XS0000000033",)], "instrument string")
    got = {r.isin: (r.in_panel, r.in_universe, r.in_history, r.panel_files)
           for r in px.panel_universe_overlap(panel, universe, history).collect()}
    assert got == {"US0000000011": (True, True, False, 1), "FI0000000022": (False, True, True, 0),
                   "XS0000000033": (False, False, True, 0)}
