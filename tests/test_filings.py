"""Filing consolidation on hand-built workbooks, including a lock file and sheet differences."""

from __future__ import annotations

import os

import duckdb
import pytest

from panelspark.operators.headers import resolve_headers
from panelspark.plans import filings
from conftest import cell_table


def fixture(spark):
    return cell_table(spark, {
        ("in/1_Acme_2020.xlsx", "Filings", 0): [
            [None, "Form", "Filing Date"], ["x", "Annual", "2020-03-04"], ["y", "Interim", "junk"]],
        ("in/1_Acme_2020.xlsx", "Notes", 1): [["Text"], ["hello"]],
        ("in/2_Borg.xlsx", "Filings", 0): [["Filing Date", "Form", "Pages"],
                                           ["2021-05-06", "Annual", "12"]],
        ("in/2_Borg.xlsx", "Extra", 1): [["Text"], ["unused"]],
        # A lock-file copy of the first workbook, made up for the test: it must be ignored.
        ("in/~$1_Acme_2020.xlsx", "Filings", 0): [["Stale"], ["1"]],
        ("in/notes.txt", "Sheet1", 0): [["x"]],
    })


def test_list_files_and_first_sheets(spark):
    files = {r.base_name: r for r in filings.list_workbook_files(fixture(spark)).collect()}
    assert files["1_Acme_2020.xlsx"].file_order == 1 and files["2_Borg.xlsx"].file_order == 2
    assert files["~$1_Acme_2020.xlsx"].is_lock and files["~$1_Acme_2020.xlsx"].file_order is None
    assert not files["notes.txt"].is_workbook
    sheets = {r.sheet: (r.sheet_pos, r.files_with_sheet)
              for r in filings.first_file_sheets(fixture(spark)).collect()}
    assert sheets == {"Filings": (0, 2), "Notes": (1, 1)}


def test_consolidated_filings(spark):
    rows = filings.consolidate_filings(fixture(spark)).collect()
    got = sorted((r.sheet, r.source_file, r.source_row, r.company_name, r.filing_year,
                  tuple(sorted(r.fields.items()))) for r in rows)
    assert got == [
        ("Filings", "in/1_Acme_2020.xlsx", 1, "Acme", 2020, (("Form", "Annual"),)),
        ("Filings", "in/1_Acme_2020.xlsx", 2, "Acme", None, (("Form", "Interim"),)),
        ("Filings", "in/2_Borg.xlsx", 1, "Borg.xlsx", 2021, (("Form", "Annual"), ("Pages", "12"))),
        ("Notes", "in/1_Acme_2020.xlsx", 1, "Acme", None, (("Text", "hello"),)),
    ]


def test_consolidated_column_order(spark):
    cols = [(r.sheet, r.position, r.column_name)
            for r in filings.consolidated_columns(fixture(spark)).orderBy("sheet", "position").collect()]
    assert cols == [("Filings", 0, "Form"), ("Filings", 1, "Filing Date"),
                    ("Filings", 2, "Company Name"), ("Filings", 3, "Pages"),
                    ("Notes", 0, "Text"), ("Notes", 1, "Company Name")]


def test_unstored_rows_count_as_empty(spark):
    cells = cell_table(spark, {("in/1_A_2020.xlsx", "Filings", 0): [
        ["Filing Date", "Form Type"], ["2020-01-02", "10-K"], None, ["3/4/2020", " 10-Q "],
        [None, None]]})
    rows = sorted(filings.consolidate_filings(cells).collect(), key=lambda r: r.source_row)
    assert [r.source_row for r in rows] == [1, 2, 3]
    assert [r.filing_year for r in rows] == [2020, None, 2020]
    counts = {(r.company_name, r.filing_year, r.form_type): r.filings
              for r in filings.filing_counts_by_company_year(
                  filings.consolidate_filings(cells)).collect()}
    assert counts == {("A", 2020, "10-K"): 1, ("A", 2020, "10-Q"): 1}


def test_repeated_and_blank_headers(spark):
    from panelspark.operators.headers import resolve_headers
    cells = cell_table(spark, {("f.xlsx", "S", 0): [[None, "Pages", "Pages", "", "Unnamed: 9"],
                                                     ["1", "2", "3", "4", "5", "6"]]})
    got = [(r.position, r.column_name, r.kept)
           for r in resolve_headers(cells).orderBy("position").collect()]
    assert got == [(0, "Unnamed: 0", False), (1, "Pages", True), (2, "Pages.1", True),
                   (3, "Unnamed: 3", False), (4, "Unnamed: 9", False), (5, "Unnamed: 5", False)]


def test_all_sheets_scope(spark):
    rows = filings.consolidate_filings(fixture(spark), scope="all").collect()
    assert {r.sheet for r in rows} == {"Filings", "Notes", "Extra"}


@pytest.mark.parametrize("job,sql", [
    (filings.run_list_workbook_files, filings.LIST_WORKBOOK_FILES_SQL),
    (filings.run_first_file_sheets, filings.FIRST_FILE_SHEETS_SQL),
    (filings.run_resolved_headers, filings.RESOLVED_HEADERS_SQL),
])
def test_against_sql_definition(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in ("filing_cells", "results_cells"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    key = lambda row: tuple((x is None, str(x)) for x in row)
    expected = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=key)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=key)
    assert got == expected


def test_repeated_labels_leave_out_names_in_use(spark):
    cells = cell_table(spark, {("f/1_A_2001.xlsx", "Filings", 0): [["Pages", "Pages.1", "Pages", "Pages"], ["1", "2", "3", "4"]]})
    names = [r.column_name for r in resolve_headers(cells).orderBy("position").collect()]
    assert names == ["Pages", "Pages.1", "Pages.2", "Pages.3"]
    row = filings.consolidate_filings(cells).collect()[0]
    assert row.fields == {"Pages": "1", "Pages.1": "2", "Pages.2": "3", "Pages.3": "4"}


def test_first_holder_without_kept_columns_still_comes_first(spark):
    cells = cell_table(spark, {("f/1_A_2001.xlsx", "Filings", 0): [[None], ["1"]],
                               ("f/2_B_2001.xlsx", "Filings", 0): [["Pages"], ["2"]]})
    columns = filings.consolidated_columns(cells).collect()
    assert [r.column_name for r in sorted(columns, key=lambda r: r.position)] == ["Company Name", "Pages"]
