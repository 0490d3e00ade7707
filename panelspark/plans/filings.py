"""Consolidating per-company filing workbooks into one tagged table per sheet.

Every processed workbook (an ``.xlsx`` name in any case, not a ``~$`` lock file) contributes its
sheets; the sheet list comes from the first workbook in path order. Each sheet's header row
names its columns (blank labels become ``Unnamed: <n>``, repeats get ``.1``, ``.2``), Unnamed
columns are dropped, rows are tagged with the company token of the file name and the filing
year of the ``Filing Date`` column.

Scale notes: headers are resolved from row 0 only, one row per file, sheet and column, and meet
the data rows in one join. Rows missing between stored rows are generated per sheet, bounded
by the 2^20 rows a worksheet can hold. Path order needs no global ranking: a minimum over
paths finds the first file, and first appearances are minima over (path, position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.dates import parse_date_text
from panelspark.functions.text import base_name, filename_token, trim_edges
from panelspark.operators.column_types import field_types
from panelspark.operators.headers import resolve_headers
from panelspark.operators.ranking import global_row_number
from panelspark.sources.tables import read_table

COMPANY_COLUMN = "Company Name"
DATE_COLUMN = "Filing Date"
FORM_COLUMN = "Form Type"
FILINGS_SHEET = "Filings"
WORKBOOK_NAME = "Appended_SheetsAll.xlsx"

# SQL definitions (DuckDB dialect) of queries plain SQL can state; tests compare the jobs with them.
# Every file with its base name, lock and workbook flags, path order and sheet count.
LIST_WORKBOOK_FILES_SQL = r"""
WITH f AS (
  SELECT _file AS source_file, regexp_extract(_file, '[^/]*$') AS base_name,
         CAST(count(DISTINCT _sheet) AS INTEGER) AS sheets
  FROM filing_cells GROUP BY _file),
g AS (
  SELECT *, starts_with(base_name, '~$') AS is_lock,
         ends_with(lower(base_name), '.xlsx') AS is_workbook FROM f),
h AS (SELECT *, is_workbook AND NOT is_lock AS processed FROM g)
SELECT source_file, base_name, is_lock, is_workbook, processed,
       CASE WHEN processed
            THEN CAST(row_number() OVER (PARTITION BY processed ORDER BY source_file) AS INTEGER)
       END AS file_order,
       sheets
FROM h
"""

# Unique column names per file, sheet and position of both cell tables.
RESOLVED_HEADERS_SQL = r"""
WITH c AS (SELECT * FROM filing_cells UNION ALL SELECT * FROM results_cells),
w AS (SELECT _file, _sheet, max(len(cells)) AS width FROM c GROUP BY _file, _sheet),
hd AS (SELECT _file, _sheet, first(cells) AS header FROM c WHERE _row = 0 GROUP BY _file, _sheet),
p AS (SELECT w._file, w._sheet, CAST(g.pos AS INTEGER) AS position, hd.header[g.pos + 1] AS label
      FROM w LEFT JOIN hd USING (_file, _sheet), range(w.width) AS g(pos)),
b AS (SELECT *, CASE WHEN label IS NULL OR label = '' THEN 'Unnamed: ' || position ELSE label END AS base FROM p),
n AS (SELECT *, row_number() OVER (PARTITION BY _file, _sheet, base ORDER BY position) - 1 AS k FROM b)
SELECT _file AS source_file, _sheet AS sheet, position, label,
       CASE WHEN k = 0 THEN base ELSE base || '.' || k END AS column_name,
       NOT starts_with(CASE WHEN k = 0 THEN base ELSE base || '.' || k END, 'Unnamed') AS kept
FROM n
"""

# Sheets of the first processed workbook, with how many processed workbooks hold each name.
FIRST_FILE_SHEETS_SQL = r"""
WITH p AS (
  SELECT * FROM filing_cells
  WHERE ends_with(lower(regexp_extract(_file, '[^/]*$')), '.xlsx')
    AND NOT starts_with(regexp_extract(_file, '[^/]*$'), '~$')),
first AS (SELECT min(_file) AS f FROM p),
s AS (SELECT _sheet AS sheet, CAST(min(_sheet_pos) AS INTEGER) AS sheet_pos
      FROM p, first WHERE _file = first.f GROUP BY _sheet),
h AS (SELECT _sheet AS sheet, count(DISTINCT _file) AS files_with_sheet FROM p GROUP BY _sheet)
SELECT s.sheet, s.sheet_pos, h.files_with_sheet FROM s LEFT JOIN h USING (sheet)
"""


def is_lock_file(path: Column) -> Column:
    return base_name(path).startswith("~$")


def is_workbook_name(path: Column) -> Column:
    return F.lower(base_name(path)).endswith(".xlsx")


def is_processed(path: Column) -> Column:
    """Workbook names (any case of .xlsx) that are not lock files."""
    return is_workbook_name(path) & ~is_lock_file(path)


def processed_cells(cells: DataFrame) -> DataFrame:
    return cells.where(is_processed(F.col("_file")))


def list_workbook_files(cells: DataFrame) -> DataFrame:
    """Every file of the cell table: base name, lock and workbook flags, path order, sheets."""
    files = cells.groupBy("_file").agg(F.count_distinct("_sheet").cast("int").alias("sheets"))
    files = files.select(F.col("_file").alias("source_file"), "sheets")
    flagged = files.select(
        "source_file", base_name("source_file").alias("base_name"),
        is_lock_file(F.col("source_file")).alias("is_lock"),
        is_workbook_name(F.col("source_file")).alias("is_workbook"), "sheets")
    flagged = flagged.withColumn("processed", F.col("is_workbook") & ~F.col("is_lock"))
    ordered = global_row_number(flagged.where("processed"), [F.col("source_file").asc()],
                                "file_order")
    others = flagged.where(~F.col("processed")).withColumn("file_order", F.lit(None).cast("long"))
    return ordered.unionByName(others).select(
        "source_file", "base_name", "is_lock", "is_workbook", "processed",
        F.col("file_order").cast("int"), "sheets")


def first_file(cells: DataFrame) -> Column:
    """The first processed file in path order, as a scalar subquery."""
    return processed_cells(cells).select(F.min("_file")).scalar()


def first_file_sheets(cells: DataFrame) -> DataFrame:
    """Sheets of the first processed workbook, with how many workbooks hold each name."""
    proc = processed_cells(cells)
    sheets = (proc.where(F.col("_file") == first_file(cells))
              .groupBy(F.col("_sheet").alias("sheet")).agg(F.min("_sheet_pos").alias("sheet_pos")))
    holders = proc.select("_file", "_sheet").distinct().groupBy(
        F.col("_sheet").alias("sheet")).agg(F.count(F.lit(1)).alias("files_with_sheet"))
    return sheets.join(holders, "sheet", "left").select(
        "sheet", F.col("sheet_pos").cast("int"), "files_with_sheet")


def sheet_rows(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows of every (file, sheet): rows 1 .. the last row holding a non-empty cell.

    Rows not stored in between come back with null cells. Columns: source_file, sheet,
    source_row, company_name, filing_date, fields.
    """
    nonempty = F.exists("cells", lambda c: c.isNotNull() & (c != ""))
    last = (cells.where((F.col("_row") >= 1) & nonempty)
            .groupBy("_file", "_sheet").agg(F.max("_row").alias("_last")))
    numbers = last.select("_file", "_sheet",
                          F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_last"))).alias("_row"))
    stored = cells.where(F.col("_row") >= 1).select("_file", "_sheet", "_row", "cells")
    rows = numbers.join(stored, ["_file", "_sheet", "_row"], "left")
    kept = headers.where("kept")
    layout = kept.groupBy(F.col("source_file").alias("_file"), F.col("sheet").alias("_sheet")).agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("_columns"))
    joined = rows.join(layout, ["_file", "_sheet"], "left")
    columns = F.coalesce(F.col("_columns"), F.array().cast(
        "array<struct<position:int,column_name:string>>"))
    field_cols = F.filter(columns, lambda c: ~c["column_name"].isin(COMPANY_COLUMN, DATE_COLUMN))
    fields = F.map_from_entries(F.transform(field_cols, lambda c: F.struct(
        c["column_name"], F.nullif(F.get(F.col("cells"), c["position"]), F.lit("")))))
    date_pos = F.get(F.filter(columns, lambda c: c["column_name"] == F.lit(DATE_COLUMN)), 0)["position"]
    filing_date = parse_date_text(F.get(F.col("cells"), date_pos)).cast("date")
    return joined.select(
        F.col("_file").alias("source_file"), F.col("_sheet").alias("sheet"),
        F.col("_row").alias("source_row"), filename_token(F.col("_file")).alias("company_name"),
        filing_date.alias("filing_date"), fields.alias("fields"))


def _with_year(rows: DataFrame) -> DataFrame:
    return rows.select("source_file", "sheet", "source_row", "company_name",
                       F.year("filing_date").cast("int").alias("filing_year"), "fields")


def consolidate_filings(cells: DataFrame, scope: str = "first") -> DataFrame:
    """One table per sheet, stacked over all processed workbooks.

    ``scope='first'`` takes the sheets of the first workbook in path order (sheets only later
    files hold are ignored); ``scope='all'`` takes every sheet name any workbook holds.
    Columns: sheet, source_file, source_row, company_name, filing_year, fields.
    """
    return _with_year(_consolidated_rows(cells, scope))


def dated_filings(cells: DataFrame) -> DataFrame:
    """Rows of the consolidated Filings sheet with a readable filing date.

    Columns: source_file, source_row, company_name, form_type, filing_date.
    """
    rows = _consolidated_rows(cells, "first").where((F.col("sheet") == FILINGS_SHEET) & F.col("filing_date").isNotNull())
    return rows.select("source_file", "source_row", "company_name", F.col("fields")[FORM_COLUMN].alias("form_type"), "filing_date")


def _consolidated_rows(cells: DataFrame, scope: str) -> DataFrame:
    proc = processed_cells(cells)
    if scope == "first":
        sheets = proc.where(F.col("_file") == first_file(cells)).select("_sheet").distinct()
        in_scope = proc.join(sheets, "_sheet", "left_semi")
    elif scope == "all":
        in_scope = proc
    else:
        raise ValueError(f"unknown scope {scope!r}; use 'first' or 'all'")
    headers = resolve_headers(in_scope)
    return sheet_rows(in_scope, headers)


def consolidated_columns(cells: DataFrame) -> DataFrame:
    """Column order of each consolidated sheet: first file's columns, Company Name, then new ones."""
    proc = processed_cells(cells)
    scope = proc.where(F.col("_file") == first_file(cells)).select(
        F.col("_sheet").alias("sheet")).distinct()
    resolved = resolve_headers(proc).join(scope, "sheet", "left_semi")
    headers = resolved.where("kept")
    firsts = headers.groupBy("sheet", "column_name").agg(
        F.min(F.struct("source_file", "position")).alias("_first"))
    # The first file that holds the sheet, also if none of its columns is kept.
    first_holder = resolved.groupBy("sheet").agg(F.min("source_file").alias("_holder"))
    f = firsts.join(first_holder, "sheet")
    in_first = F.col("_first.source_file") == F.col("_holder")
    named = f.where(F.col("column_name") != COMPANY_COLUMN).select(
        "sheet", "column_name", F.when(in_first, 0).otherwise(2).alias("_group"),
        F.col("_first.source_file").alias("_file"), F.col("_first.position").alias("_pos"))
    company_first = f.where((F.col("column_name") == COMPANY_COLUMN) & in_first).select(
        "sheet", "column_name", F.lit(0).alias("_group"), F.col("_first.source_file").alias("_file"),
        F.col("_first.position").alias("_pos"))
    company_added = first_holder.join(company_first.select("sheet"), "sheet", "left_anti").select(
        "sheet", F.lit(COMPANY_COLUMN).alias("column_name"), F.lit(1).alias("_group"),
        F.lit(None).cast("string").alias("_file"), F.lit(None).cast("int").alias("_pos"))
    allcols = named.unionByName(company_first).unionByName(company_added)
    # One row per sheet and distinct column name: small, so a window per sheet is cheap.
    w = Window.partitionBy("sheet").orderBy("_group", "_file", "_pos")
    return allcols.select("sheet", (F.row_number().over(w) - 1).cast("int").alias("position"),
                          "column_name")


def filing_company_tokens(cells: DataFrame) -> DataFrame:
    """Per processed workbook: company token, and its Filings rows, dated rows and year range."""
    proc = processed_cells(cells)
    files = proc.select(F.col("_file").alias("source_file")).distinct()
    filings = proc.where(F.col("_sheet") == FILINGS_SHEET)
    rows = _with_year(sheet_rows(filings, resolve_headers(filings)))
    stats = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("filing_rows"), F.count("filing_year").alias("dated_rows"),
        F.min("filing_year").alias("min_year"), F.max("filing_year").alias("max_year"))
    return files.join(stats, "source_file", "left").select(
        "source_file", filename_token(F.col("source_file")).alias("company_token"),
        F.coalesce("filing_rows", F.lit(0)).cast("bigint").alias("filing_rows"),
        F.coalesce("dated_rows", F.lit(0)).cast("bigint").alias("dated_rows"),
        F.col("min_year").cast("int"), F.col("max_year").cast("int"))


def filing_counts_by_company_year(consolidated: DataFrame) -> DataFrame:
    """Filings per company, filing year and form type, over the Filings sheet."""
    rows = consolidated.where(F.col("sheet") == FILINGS_SHEET)
    anything = F.exists(F.map_values("fields"), lambda v: v.isNotNull())
    rows = rows.where(F.col("filing_year").isNotNull() | anything)
    form = F.nullif(trim_edges(F.col("fields")[FORM_COLUMN]), F.lit(""))
    return rows.groupBy("company_name", "filing_year", form.alias("form_type")).agg(
        F.count(F.lit(1)).alias("filings"), F.count_distinct("source_file").alias("files"))


# Jobs over a data folder -------------------------------------------------------------------

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_cells")


def run_list_workbook_files(spark, data_dir):
    return list_workbook_files(_cells(spark, data_dir))


def run_first_file_sheets(spark, data_dir):
    return first_file_sheets(_cells(spark, data_dir))


def run_resolved_headers(spark, data_dir):
    both = _cells(spark, data_dir).unionByName(read_table(spark, data_dir, "results_cells"))
    return resolve_headers(both).drop("sheet_pos")


def run_consolidate_filings(spark, data_dir):
    return consolidate_filings(_cells(spark, data_dir))


def run_consolidated_columns(spark, data_dir):
    return consolidated_columns(_cells(spark, data_dir))


def run_filing_company_tokens(spark, data_dir):
    return filing_company_tokens(_cells(spark, data_dir))


def run_filing_column_types(spark, data_dir):
    """The narrowest type that fits each consolidated column over all workbooks."""
    return field_types(consolidate_filings(_cells(spark, data_dir)), ["sheet"])


def run_filing_counts_by_company_year(spark, data_dir):
    return filing_counts_by_company_year(consolidate_filings(_cells(spark, data_dir)))
