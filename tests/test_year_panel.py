"""Balanced panels from a hand-built code sheet, with failing variants and properties."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelspark.plans import year_panel as yp
from panelspark.session import materialize, store_columns
from conftest import cell_table

LABELS = ["Region", "Company\nName", None, "isin", "Identifier", "year", " Year ", "year"]
YEARS = [None, None, None, None, None, "2000", "2001", "1999"]
DATA = [
    [None, " Acme ", "x", "US0000000011", "A1", "1.5", "n.a.", "9"],
    ["West", "Acme Two", "x", "US0000000011", "A2", "2.5", "3", "9"],
    ["North", "Borg", "x", "FI0000000022", "B1", None, "4", "9"],
    ["East", "Cord", "x", None, "C1", "7", "7", "9"],
]


def sheet(spark, name="in/West_Codes.xlsx", labels=LABELS, years=YEARS, data=DATA):
    grid = [labels, [None] * len(labels), years, *data]
    return cell_table(spark, {(name, "Sheet1", 0): grid})


def test_classify_header(spark):
    roles = {r.position: (r.label, r.role, r.year)
             for r in yp.classify_year_header(sheet(spark)).collect()}
    assert roles[0] == ("Region", "metadata", None)
    assert roles[1] == ("Company Name", "metadata", None)
    assert roles[2] == ("", "dropped", None)
    assert roles[5] == ("year", "year", 2000)
    assert roles[6] == ("Year", "year", 2001)
    assert roles[7] == ("year", "dropped", None)


def test_balanced_panel_fixture(spark):
    rows = yp.balanced_panel(sheet(spark)).collect()
    assert len(rows) == 52
    assert sum(r.value is not None for r in rows) == 4
    by_key = Counter((r.isin, r.year) for r in rows)
    assert by_key[("US0000000011", 2000)] == 2 and by_key[("US0000000011", 2001)] == 2
    assert by_key[("FI0000000022", 2000)] == 1 and by_key[("US0000000011", 2010)] == 1
    us = sorted((r.value for r in rows if r.isin == "US0000000011" and r.year in (2000, 2001)),
                key=lambda v: (v is None, v))
    assert us == [1.5, 2.5, 3.0, None]
    fi = [r for r in rows if r.isin == "FI0000000022" and r.year == 2001][0]
    assert fi.value == 4.0 and fi.identifier == "B1" and fi.company_name == "Borg"
    assert fi.other_metadata == {"Region": "North"}
    acme = [r for r in rows if r.isin == "US0000000011"]
    assert {r.identifier for r in acme} == {"A1"} and {r.company_name for r in acme} == {"Acme"}
    assert {r.other_metadata["Region"] for r in acme} == {None}
    assert not any(r.isin is None for r in rows)


@pytest.mark.parametrize("variant,error", [
    ("three_rows", "too_few_rows"), ("no_year", "no_year_column"),
    ("no_isin", "no_isin_column"), ("repeated", "repeated_year")])
def test_rejected_sheets(spark, variant, error):
    if variant == "three_rows":
        cells = cell_table(spark, {("in/a.xlsx", "Sheet1", 0): [LABELS, [None] * 8, YEARS]})
    elif variant == "no_year":
        cells = sheet(spark, years=[None] * 8)
    elif variant == "no_isin":
        cells = sheet(spark, labels=[("code" if x == "isin" else x) for x in LABELS])
    else:
        cells = sheet(spark, years=[None, None, None, None, None, "2000", "2000", "1999"])
    status = yp.balanced_panel_file_status(cells).collect()
    assert [(s.ok, s.error) for s in status] == [(False, error)]
    assert yp.balanced_panel(cells).count() == 0


def test_status_counts(spark):
    s = yp.balanced_panel_file_status(sheet(spark)).collect()[0]
    assert (s.ok, s.error, s.year_columns, s.data_rows) == (True, None, 2, 3)


def test_rows_meet_a_small_stored_header_without_a_shuffle(spark):
    cells = sheet(spark)
    header = store_columns(yp.file_headers(cells))
    rows = yp.data_rows(cells, materialize(yp.panel_layout(cells, header=header)))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    status = yp.balanced_panel_file_status(cells, header)
    assert "BroadcastHashJoin" in status._jdf.queryExecution().executedPlan().toString()
    assert rows.drop("cells").collect() == yp.data_rows(cells, yp.panel_layout(cells)).drop("cells").collect()
    assert status.collect() == yp.balanced_panel_file_status(cells).collect()


def test_metadata_first_row_and_first_nonnull(spark):
    cells = sheet(spark)
    first = {(r.isin, r.column_name): (r.first_row, r.value)
             for r in yp.first_row_metadata(cells).collect()}
    assert first[("US0000000011", "Region")] == (3, None)
    assert first[("US0000000011", "Company Name")] == (3, "Acme")
    filled = {(r.isin, r.column_name): (r.source_row, r.value)
              for r in yp.first_nonnull_metadata(cells).collect()}
    assert filled[("US0000000011", "Region")] == (4, "West")
    dup = yp.duplicate_key_rows(cells).collect()
    assert [(d.isin, d.rows, d.source_rows, d.differing_metadata) for d in dup] == [
        ("US0000000011", 2, [3, 4], True)]


def test_unique_keys_give_keys_times_years(spark):
    data = [[f"R{i}", f"N{i}", "x", f"US{i:09d}0", f"I{i}", str(i), str(i + 1), "9"]
            for i in range(30)]
    panel = yp.balanced_panel(sheet(spark, data=data))
    assert panel.count() == 30 * 25
    assert panel.select("isin", "year").distinct().count() == 30 * 25


def test_render_and_chunks(spark):
    panel = yp.balanced_panel(sheet(spark))
    texts = {r.value_text for r in yp.render_panel_values(panel).collect()}
    assert texts == {".", "1.5", "2.5", "3", "4"}
    chunks = yp.assign_export_chunks(panel, size=10).orderBy("row_number").collect()
    assert [c.row_number for c in chunks] == list(range(1, 53))
    assert Counter(c.chunk for c in chunks) == {1: 10, 2: 10, 3: 10, 4: 10, 5: 10, 6: 2}
    keys = [(c.source_file, c.isin, c.year, c.value is None, c.value or 0) for c in chunks]
    assert keys == sorted(keys)


def test_chunks_do_not_depend_on_partitioning(spark):
    panel = yp.balanced_panel(sheet(spark))
    a = [tuple(r) for r in yp.assign_export_chunks(panel.repartition(1), 7)
         .orderBy("row_number").select("row_number", "chunk", "isin", "year").collect()]
    b = [tuple(r) for r in yp.assign_export_chunks(panel.repartition(5), 7)
         .orderBy("row_number").select("row_number", "chunk", "isin", "year").collect()]
    assert a == b


def test_identity_clusters_match_union_find(spark):
    # Keys linked through shared identifiers or RICs, made up for the test.
    data = [
        ["r", "n", "x", "AA0000000001", "ID1", "1", "1", "1"],
        ["r", "n", "x", "AA0000000002", "ID1", "1", "1", "1"],
        ["r", "n", "x", "AA0000000003", "ID2", "1", "1", "1"],
        ["r", "n", "x", "aa0000000004", "ID9", "1", "1", "1"],
        ["r", "n", "x", "AA0000000005", None, "1", "1", "1"],
    ]
    labels = ["Region", "Company\nName", "RIC", "isin", "Identifier", "year", " Year ", "year"]
    rics = ["R1", None, "R1", "R2", "R2"]
    for row, ric in zip(data, rics):
        row[2] = ric
    got = {r.isin: (r.cluster_id, r.cluster_size)
           for r in yp.company_identity_clusters(sheet(spark, labels=labels, data=data)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    nodes = [row[3].upper() for row in data]
    for i in range(len(data)):
        for j in range(len(data)):
            shared = ((data[i][4] and data[i][4] == data[j][4]) or
                      (data[i][2] and data[i][2] == data[j][2]))
            if shared:
                parent[find(nodes[i])] = find(nodes[j])
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == expected


@pytest.mark.parametrize("job,sql", [
    (yp.run_classify_year_header, yp.CLASSIFY_YEAR_HEADER_SQL),
    (yp.run_balanced_panel_file_status, yp.BALANCED_PANEL_FILE_STATUS_SQL),
    (yp.run_year_sheet_long, yp.YEAR_SHEET_LONG_SQL),
    (yp.run_first_row_metadata, yp.FIRST_ROW_METADATA_SQL),
    (yp.run_panel_shape, yp.PANEL_SHAPE_SQL),
])
def test_against_sql_definition(spark, data_root, job, sql):
    import os

    import duckdb
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("CREATE VIEW year_sheet_cells AS SELECT * FROM "
                f"read_parquet('{folder}/year_sheet_cells.parquet')")
    key = lambda row: tuple((x is None, str(x)) for x in row)
    expected = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=key)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=key)
    assert got == expected


def test_duplicate_keys_compare_every_column_of_a_repeated_label(spark):
    grid = [["ISIN", "Note", "Note", "year"], [None], [None, None, None, "2000"],
            ["A", "x", "1", "5"], ["A", "x", "2", "5"], ["B", "x", None, "5"], ["B", "x", None, "6"]]
    cells = cell_table(spark, {("in/West_Codes.xlsx", "Sheet1", 0): grid})
    got = {r.isin: r.differing_metadata for r in yp.duplicate_key_rows(cells).collect()}
    assert got == {"A": True, "B": False}
