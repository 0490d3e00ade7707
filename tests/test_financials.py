"""Financial panel from a hand-built results export: label layouts, means, dropped rows."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from panelspark.plans import exports, financials
from panelspark.sources.xlsx_reader import read_workbook
from conftest import cell_table

HEADER = [None, "Company name Latin alphabet", "Country", "Country ISO code",
          "Assets\nm USD 2020", "Assets\nm USD 2021", "Sales\nm USD 2020", "Tax\nm USD 2020"]
ROWS = [["1", "Acme", "Finland", "FI", "10", "12", "5", None],
        ["2", "Acme", "Finland", "FI", "20", None, None, None],
        ["3", "Borg", "Sweden", "SE", None, None, None, None],
        ["4", "Cord", None, None, "1", "1", "1", None],
        ["5", "Dune", "Namibia", "NA", "7", None, "n.a.", None]]


def results(spark):
    return cell_table(spark, {("x/Export_1.xlsx", "Search summary", 0): [["Step"], ["1"]],
                              ("x/Export_1.xlsx", "Results", 1): [HEADER, *ROWS]})


def test_financial_panel_fixture(spark):
    got = sorted(tuple(r) for r in financials.financial_panel(results(spark)).collect())
    assert got == [
        ("Acme", "Finland", "FI", "2020", "m USD", "Assets", "A Million", 15.0),
        ("Acme", "Finland", "FI", "2020", "m USD", "Sales", "A Million", 5.0),
        ("Acme", "Finland", "FI", "2021", "m USD", "Assets", "A Million", 12.0),
        ("Dune", "Namibia", "NA", "2020", "m USD", "Assets", "A Million", 7.0),
    ]


def test_wide_panel_keeps_variables_that_differ_only_in_case(spark, scratch):
    panel = spark.createDataFrame(
        [("Acme", "Finland", "FI", "2020", "m USD", "Sales", "A Million", 1.0),
         ("Acme", "Finland", "FI", "2020", "m USD", "sales", "A Million", 2.0),
         ("Acme", "Finland", "FI", "2019", "m USD", "Assets", "A Million", 3.0)],
        "company_name string, country string, country_iso_code string, year string, currency string, "
        "variable string, unit string, value double")
    wide = financials.financial_panel_wide(panel)
    got = [(r.position, r.year, r.variables, r["values"]) for r in wide.orderBy("position").collect()]
    names = ["Assets", "Sales", "sales"]
    assert got == [(0, "2019", names, [3.0, None, None]), (1, "2020", names, [None, 1.0, 2.0])]
    written = exports.write_wide_panel(wide, scratch, sheet_rows=1)
    assert sorted(tuple(r) for r in written.collect()) == [
        ("Transformed_Panel_Data.xlsx", 1), ("Transformed_Panel_Data_2.xlsx", 1)]
    second = pd.read_parquet(f"{scratch}/Transformed_Panel_Data").sort_values("Year").iloc[1]
    assert (second["Sales"], second["sales"]) == (1.0, 2.0)
    with open(f"{scratch}/Transformed_Panel_Data_2.xlsx", "rb") as file:
        cells = list(read_workbook(file.read()))
    assert "sales" in str(cells) and "2020" in str(cells)
    chunks = exports.write_financial_panel_chunks(panel, scratch, 1).orderBy("chunk").collect()
    assert [(c.chunk, c.rows) for c in chunks] == [(1, 1), (2, 1)]
    stata = pd.read_stata(f"{scratch}/{chunks[1].file_name}").iloc[0]
    assert (stata["Sales"], stata["sales"]) == (1.0, 2.0)


def test_duplicates_failures_and_long(spark):
    dup = financials.duplicate_company_groups(results(spark)).collect()
    assert [(d.company_name, d.variable, d.cells, d.min_value, d.max_value, d.mean_value)
            for d in dup] == [("Acme", "Assets", 2, 10.0, 20.0, 15.0)]
    bad = [(r.label, r.text, r.occurrences)
           for r in financials.numeric_parse_failures(results(spark)).collect()]
    assert bad == [("Sales\nm USD 2020", "n.a.", 1)]
    long = financials.results_long(results(spark))
    assert long.count() == 5 * 5
    parts = {r.label: (r.variable, r.year, r.currency)
             for r in financials.measure_label_parts(results(spark)).collect()}
    assert parts["Assets\nm USD 2021"] == ("Assets", "2021", "m USD")


def test_coverage_and_stats(spark):
    panel = financials.financial_panel(results(spark))
    cov = {(r.variable, r.year): (r.companies, r.share)
           for r in financials.financial_panel_coverage(panel).collect()}
    assert cov[("Assets", "2020")] == (2, 1.0) and cov[("Sales", "2020")] == (1, 0.5)
    stats = {(r.variable, r.year): r for r in financials.financial_variable_stats(panel).collect()}
    assert stats[("Assets", "2020")].mean_value == 11.0
    assert stats[("Assets", "2021")].stddev_value is None
    chunks = financials.financial_panel_export_chunks(panel, size=2).orderBy("chunk").collect()
    assert [(c.chunk, c.file_name, c.rows) for c in chunks] == [
        (1, "Transformed_Panel_Data_Part_1.dta", 2), (2, "Transformed_Panel_Data_Part_2.dta", 1)]


@pytest.mark.parametrize("job,sql", [
    (financials.run_measure_label_parts, financials.MEASURE_LABEL_PARTS_SQL),
    (financials.run_split_measure_labels, financials.SPLIT_MEASURE_LABELS_SQL),
])
def test_against_sql_definition(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW results_cells AS SELECT * FROM read_parquet('{folder}/results_cells.parquet')")
    key = lambda row: tuple((x is None, str(x)) for x in row)
    expected = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=key)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=key)
    assert got == expected


def test_wide_panel_with_a_variable_called_like_a_key_column(spark, scratch):
    panel = spark.createDataFrame(
        [("Acme", "Finland", "FI", "2020", "m USD", "Year", "A Million", 9.0)],
        "company_name string, country string, country_iso_code string, year string, currency string, "
        "variable string, unit string, value double")
    exports.write_wide_panel(financials.financial_panel_wide(panel), scratch)
    names = spark.read.parquet(f"{scratch}/Transformed_Panel_Data_columns").orderBy("position").collect()
    row = spark.read.parquet(f"{scratch}/Transformed_Panel_Data").first()
    assert [(n.name, row[n.column]) for n in names][3:] == [("Year", "2020"), ("Currency", "m USD"), ("Unit", "A Million"), ("Year", 9.0)]
    with open(f"{scratch}/Transformed_Panel_Data.xlsx", "rb") as file:
        header, values = (cells for _, _, _, cells in read_workbook(file.read()))
    assert header[3:] == ["Year", "Currency", "Unit", "Year"] and values[3:] == ["2020", "m USD", "A Million", "9"]
