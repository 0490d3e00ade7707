"""File exports: Stata snapshots and panels, consolidated and panel workbooks.

Every export assigns exact row numbers with Spark, then streams the sorted rows of each file into it on
an executor. The files of one write appear together once all are complete, in any storage that the
folder's URI names. Only headers and small manifests (one row per file) ever reach the driver.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.ranking import row_number_within
from panelspark.plans import filings, financials, holdings, year_panel
from panelspark.plans.universe import universe_of
from panelspark.session import materialize, ship_package, store_columns, work_dir
from panelspark.sinks.stata import read_dta, stata_names, write_dta_files
from panelspark.sinks.xlsx_writer import MAX_SHEET_ROWS
from panelspark.sources.workbook_source import read_cells, write_cells

SNAPSHOT_FILE_ROWS = 1_000_000
# Snapshot columns and their variable names in the files.
SNAPSHOT_VARIABLES = {"isin": "ISIN", "date": "date", "earliest_date": "earliest_date", "prev_date": "prev_date",
                      "cons_filing_date": "cons_filing_date", "investor_type": "InvestorType", "shares_held": "SharesHeld"}


# Holdings snapshots -----------------------------------------------------------------------

def snapshot_export_files(snapshots: DataFrame, by_type: DataFrame, out_dir: str,
                          file_rows: int = SNAPSHOT_FILE_ROWS) -> DataFrame:
    """Write each year's snapshot (split above ``file_rows``) and by-type totals as .dta.

    Snapshot files hold consecutive rows in (isin, investor_type) order: one file
    ``SharesHeld<year>.dta`` when the year fits, else ``SharesHeld<year>_partNN.dta``. The
    by-type file ``SharesHeld<year>_bytype.dta`` names its total ``SharesHeld_<year>_AsOf``.
    Returns the manifest (year, file_name, kind, rows).
    """
    order = [F.col("isin").asc_nulls_last(), F.col("investor_type").asc_nulls_last()]
    snap = snapshots.withColumn("year", F.year("asof_date"))
    numbered = row_number_within(snap, "year", order, "_n", "_rows")
    part = F.floor((F.col("_n") - 1) / file_rows) + 1
    name = F.when(F.col("_rows") <= file_rows,
                  F.format_string("SharesHeld%d.dta", F.col("year"))).otherwise(
        F.format_string("SharesHeld%d_part%02d.dta", F.col("year"), part.cast("int")))
    tagged = numbered.withColumn("_file_name", name)
    snap_files = write_dta_files(tagged, out_dir, "_file_name", list(SNAPSHOT_VARIABLES), ["_n"], SNAPSHOT_VARIABLES)
    year = F.year("asof_date")
    totals = materialize(by_type.withColumn("_file_name", F.format_string("SharesHeld%d_bytype.dta", year)))
    total_files = write_dta_files(
        totals, out_dir, "_file_name", ["isin", "investor_type", "shares_total"], ["isin", "investor_type"],
        F.array(F.lit("ISIN"), F.lit("InvestorType"), F.format_string("SharesHeld_%d_AsOf", year)))
    manifest = (snap_files.withColumn("kind", F.lit("snapshot"))
                .unionByName(total_files.withColumn("kind", F.lit("bytype"))))
    year = F.regexp_extract("file_name", r"SharesHeld([0-9]{4})", 1).cast("int")
    return manifest.select(year.alias("year"), "file_name", "kind", "rows")


def snapshot_file_contents(manifest: DataFrame, out_dir: str, batch_rows: int = 50_000) -> DataFrame:
    """The rows of the files that ``snapshot_export_files`` wrote, read back from ``out_dir``.

    Columns: file_name, kind, year, variables (the file's variable names), isin, date, earliest_date,
    prev_date, cons_filing_date, investor_type, shares_held (in by-type files the total).
    """
    ship_package(manifest.sparkSession)
    values = list(SNAPSHOT_VARIABLES)
    columns = ["file_name", "kind", "year", "variables", *values]

    def read(batches):
        for batch in batches:
            for year, file_name, kind in batch[["year", "file_name", "kind"]].itertuples(index=False, name=None):
                for rows in read_dta(f"{out_dir}/{file_name}", batch_rows):
                    variables = list(rows.columns)
                    known = {v: k for k, v in SNAPSHOT_VARIABLES.items()} | {f"SharesHeld_{year}_AsOf": "shares_held"}
                    rows = rows.rename(columns=known).reindex(columns=values)
                    for day in values[1:5]:
                        rows[day] = pd.to_datetime(rows[day]).dt.date
                    yield rows.assign(file_name=file_name, kind=kind, year=year, variables=[variables] * len(rows))[columns]

    return manifest.repartition("file_name").mapInPandas(
        read, "file_name string, kind string, year int, variables array<string>, isin string, date date, earliest_date date, "
        "prev_date date, cons_filing_date date, investor_type string, shares_held double")


# Financial panel ---------------------------------------------------------------------------

def write_financial_panel_chunks(panel: DataFrame, out_dir: str,
                                 size: int = financials.EXPORT_CHUNK_ROWS) -> DataFrame:
    """Write the wide financial panel as numbered .dta files of at most ``size`` rows.

    Variable names are fixed once from the full column list, so every chunk agrees.
    Returns (chunk, file_name, rows, first_company_name, last_company_name).
    """
    wide = materialize(financials.financial_panel_wide(panel))
    variables = _variables(wide)
    # Positional names, since variables may differ only in case.
    columns = [*financials.PANEL_KEYS, "unit", *[f"_v{i}" for i in range(len(variables))]]
    names = dict(zip(columns, stata_names([*columns[:6], *variables]).values()))
    chunk = (F.floor(F.col("position") / size) + 1).cast("int")
    chunked = wide.select(F.col("position").alias("row_number"), chunk.alias("chunk"), *columns[:6],
                          *[F.col("values")[i].alias(f"_v{i}") for i in range(len(variables))])
    chunked = chunked.withColumn("_file_name", F.format_string(
        financials.EXPORT_FILE_PATTERN.replace("{chunk}", "%d"), F.col("chunk")))
    files = write_dta_files(chunked, out_dir, "_file_name", columns, ["row_number"], names)
    firsts = chunked.groupBy("_file_name", "chunk").agg(
        F.min_by("company_name", "row_number").alias("first_company_name"),
        F.max_by("company_name", "row_number").alias("last_company_name"))
    return materialize(files.join(firsts.withColumnRenamed("_file_name", "file_name"), "file_name")
                       .select(F.col("chunk").cast("int"), "file_name", "rows",
                               "first_company_name", "last_company_name"))


def _variables(wide: DataFrame) -> list[str]:
    first = wide.select("variables").first()
    return list(first[0]) if first else []


def write_wide_panel(wide: DataFrame, out_dir: str, name: str = "Transformed_Panel_Data",
                     sheet_rows: int = MAX_SHEET_ROWS - 1) -> DataFrame:
    """Write the wide financial panel as a Parquet table and as workbooks, a column per variable.

    The table goes to ``<out_dir>/<name>``, the first ``sheet_rows`` rows to ``<name>.xlsx`` and later
    ones to ``<name>_2.xlsx`` and so on. A Parquet table cannot have two columns of one name. If a
    variable is called like an identifying column, such as ``Year``, the table's columns are therefore
    ``c0``, ``c1``, ..., and ``<out_dir>/<name>_columns`` lists their names (position, column, name).
    Returns (file_name, rows) of the workbooks.
    """
    spark = wide.sparkSession
    variables = _variables(wide)
    keys = [*financials.PANEL_KEYS, "unit"]
    header = ["Company Name", "Country", "Country ISO code", "Year", "Currency", "Unit", *variables]
    names = header
    if max(Counter(header).values()) > 1:
        names = [f"c{i}" for i in range(len(header))]
        spark.createDataFrame(list(zip(range(len(header)), names, header)), "position int, column string, name string").write.parquet(
            f"{out_dir}/{name}_columns")
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")  # variables may differ only in case
    try:
        (wide.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                     *[F.col("values")[i].alias(n) for i, n in enumerate(names[len(keys):])])
         .write.parquet(f"{out_dir}/{name}"))
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    part = (F.floor(F.col("position") / sheet_rows) + 1).cast("int")
    texts = F.array(*[F.col(k).cast("string") for k in keys])
    numbers = F.concat(F.array(*[F.lit(False)] * len(keys)), F.transform("values", lambda v: v.isNotNull()))
    rows = wide.select(part.alias("part"), (F.col("position") % sheet_rows + 1).alias("_row"),
                       F.concat(texts, F.col("values").cast("array<string>")).alias("cells"), numbers.alias("numbers"))
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    heads = parts.select("part", F.lit(0).cast("long").alias("_row"), F.array(*map(F.lit, header)).alias("cells"),
                         F.lit(None).cast("array<boolean>").alias("numbers"))
    file_name = F.when(F.col("part") == 1, f"{name}.xlsx").otherwise(F.format_string(f"{name}_%d.xlsx", "part"))
    write_cells(rows.union(heads).select(file_name.alias("_file"), F.lit("Sheet1").alias("_sheet"), F.lit(0).alias("_sheet_pos"),
                                         "_row", "cells", "numbers"), out_dir)
    return parts.select(file_name.alias("file_name"), "rows")


# Workbooks -------------------------------------------------------------------------------

def write_consolidated_workbook(cells: DataFrame, out_dir: str,
                                base: str = filings.WORKBOOK_NAME) -> DataFrame:
    """Write the consolidated sheets into one workbook, sheets in first-file order.

    A sheet holds at most 2^20 - 1 data rows; larger output is split into numbered workbooks
    (``<base>_<k>.xlsx``), each holding part k of every sheet. Returns, per sheet in
    first-file order: sheet, sheet_pos, data_rows, columns.
    """
    sheets = filings.first_file_sheets(cells).select("sheet", "sheet_pos")
    columns = filings.consolidated_columns(cells).groupBy("sheet").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda c: c["column_name"]).alias("header"))
    layout = materialize(sheets.join(columns, "sheet", "left").withColumn("header", F.coalesce("header", F.array().cast("array<string>"))))
    limit = MAX_SHEET_ROWS - 1
    numbered = row_number_within(filings.consolidate_filings(cells), "sheet",
                                 [F.col("source_file").asc(), F.col("source_row").asc()], "_n")
    counts = materialize(numbered.groupBy("sheet").agg(F.count(F.lit(1)).alias("data_rows")))
    parts = (counts.agg(F.max("data_rows")).first()[0] or 1) // -limit * -1
    stem = base[:-5] if base.lower().endswith(".xlsx") else base
    file_name = F.format_string(f"{stem}_%d.xlsx", "part") if parts > 1 else F.lit(f"{stem}.xlsx")

    def cell(column: Column) -> Column:
        return (F.when(column == filings.COMPANY_COLUMN, F.col("company_name"))
                .when(column == filings.DATE_COLUMN, F.col("filing_year").cast("string")).otherwise(F.col("fields")[column]))

    body = numbered.join(layout, "sheet").select(
        (F.floor((F.col("_n") - 1) / limit) + 1).cast("int").alias("part"), "sheet", "sheet_pos", ((F.col("_n") - 1) % limit + 1).alias("_row"),
        F.transform("header", cell).alias("cells"), F.transform("header", lambda c: c == filings.DATE_COLUMN).alias("numbers"))
    heads = layout.select(F.explode(F.sequence(F.lit(1), F.lit(parts))).alias("part"), "sheet", "sheet_pos",
                          F.lit(0).cast("long").alias("_row"), F.col("header").alias("cells"), F.lit(None).cast("array<boolean>").alias("numbers"))
    write_cells(body.union(heads).select(file_name.alias("_file"), F.col("sheet").alias("_sheet"), F.col("sheet_pos").alias("_sheet_pos"),
                                         "_row", "cells", "numbers"), out_dir)
    return layout.join(counts, "sheet", "left").select(
        "sheet", "sheet_pos", F.coalesce("data_rows", F.lit(0)).alias("data_rows"), F.size("header").alias("columns"))


class PanelSheets(NamedTuple):
    """What the panel workbooks are written from: the code sheets' headers, their layouts and their numbered panel rows."""
    header: DataFrame
    layout: DataFrame
    rows: DataFrame


def panel_sheets(cells: DataFrame) -> PanelSheets:
    """Each code sheet's panel in the order of its workbooks; ``_n`` is a row's number in the panel, from 1."""
    usual = list(year_panel.STANDARD_METADATA)

    def ordered(metadata: Column) -> Column:
        place = lambda m: F.coalesce(F.array_position(F.array(*map(F.lit, usual)), m["label"]), F.lit(0))
        first = [F.filter(metadata, lambda m: place(m) == n) for n in range(1, len(usual) + 1)]
        return F.concat(*first, F.filter(metadata, lambda m: place(m) == 0))

    # Stored as files, whose size Spark knows: while they are small, data rows meet them without a shuffle.
    header = store_columns(year_panel.file_headers(cells))
    # Ordered once for each sheet: rows take their metadata in the order of the layout.
    layout = materialize(year_panel.panel_layout(cells, header=header).withColumn("metadata", ordered(F.col("metadata"))))
    order = [F.asc("isin"), F.asc("year"), F.asc("source_row")]
    return PanelSheets(header, layout, row_number_within(year_panel.panel_rows(cells, layout), "source_file", order, "_n"))


def write_panel_workbooks(cells: DataFrame, out_dir: str, marker: str = ".", sheet_rows: int = MAX_SHEET_ROWS - 1,
                          sheets: PanelSheets | None = None) -> DataFrame:
    """Write each code sheet's balanced panel as workbooks under the sheet's own labels.

    Columns: the key, 'Year', the usual metadata where the sheet has it, its other metadata in sheet
    order, and 'Value' with ``marker`` for missing ones. Rows are sorted by key, year and data row.
    The panel of ``a/x.xlsx`` goes to ``a/x.xlsx-panel-1.xlsx`` and, above ``sheet_rows`` rows, on in
    further numbered workbooks, so that no two sources share a file. Sources that cannot become a panel
    are listed with the reason in the JSON files of ``<out_dir>/rejected``. ``sheets`` is the result of
    ``panel_sheets`` where it is at hand.
    Returns (source_file, part, file_name, rows).
    """
    header, layout, numbered = sheets or panel_sheets(cells)
    value = F.coalesce(year_panel.plain_decimal(F.col("value")), F.lit(marker))
    rows = numbered.select(
        "source_file", (F.floor((F.col("_n") - 1) / sheet_rows) + 1).cast("int").alias("part"), ((F.col("_n") - 1) % sheet_rows + 1).alias("_row"),
        F.concat(F.array("isin", F.col("year").cast("string")), F.col("meta.value"), F.array(value)).alias("cells"),
        F.concat(F.array(F.lit(False), F.lit(True)), F.array_repeat(F.lit(False), F.size("meta")), F.array(F.col("value").isNotNull())).alias("numbers"))
    files = materialize(rows.groupBy("source_file", "part").agg(F.count(F.lit(1)).alias("rows")))
    heads = files.join(layout, "source_file").select(
        "source_file", "part", F.lit(0).cast("long").alias("_row"),
        F.concat(F.array("key_label", F.lit("Year")), F.col("metadata.label"), F.array(F.lit("Value"))).alias("cells"),
        F.lit(None).cast("array<boolean>").alias("numbers"))
    file_name = F.format_string("%s-panel-%d.xlsx", "source_file", "part")
    write_cells(rows.union(heads).select(file_name.alias("_file"), F.lit("Sheet1").alias("_sheet"), F.lit(0).alias("_sheet_pos"),
                                         "_row", "cells", "numbers"), out_dir)
    year_panel.balanced_panel_file_status(cells, header).where(~F.col("ok")).write.json(f"{out_dir}/rejected")
    return files.select("source_file", "part", file_name.alias("file_name"), "rows")


def read_panel_workbooks(spark: SparkSession, out_dir: str) -> DataFrame:
    """(source_file, part, row, cells) of the workbooks that ``write_panel_workbooks`` wrote."""
    name = r"(?s)^(.*)-panel-([0-9]+)\.xlsx$"
    return read_cells(spark, out_dir).select(
        F.regexp_extract("_file", name, 1).alias("source_file"), F.regexp_extract("_file", name, 2).cast("int").alias("part"),
        F.col("_row").alias("row"), "cells")


# Jobs over a data folder -------------------------------------------------------------------

def run_snapshot_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exported_snapshots(spark, data_dir, work_dir(spark, "snapshot-export"))


def _exported_snapshots(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    history = holdings.history_of(spark, data_dir)
    universe = universe_of(spark, data_dir)
    snaps = materialize(holdings.holdings_snapshots(history, universe))
    return snapshot_export_files(snaps, holdings.holdings_by_type(snaps), out_dir)


def run_snapshot_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the exported snapshot files hold, read back from them."""
    folder = work_dir(spark, "snapshot-contents")
    return snapshot_file_contents(_exported_snapshots(spark, data_dir, folder), folder)


def run_panel_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of every panel workbook, read back after writing."""
    folder = work_dir(spark, "panel-workbooks")
    write_panel_workbooks(year_panel._cells(spark, data_dir), folder)
    return read_panel_workbooks(spark, folder)


def run_render_panel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's values as the workbooks show them, after writing these."""
    cells = year_panel._cells(spark, data_dir)
    sheets = panel_sheets(cells)
    write_panel_workbooks(cells, work_dir(spark, "rendered-panels"), sheets=sheets)
    return year_panel.render_panel_values(year_panel.balanced_panel(cells, rows=sheets.rows))


def run_financial_panel_export_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = financials.financial_panel(financials._cells(spark, data_dir))
    return write_financial_panel_chunks(panel, work_dir(spark, "financial-panel-export"))


def run_financial_panel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide panel, after writing it as a table and as workbooks."""
    wide = materialize(financials.financial_panel_wide(financials.financial_panel(financials._cells(spark, data_dir))))
    write_wide_panel(wide, work_dir(spark, "financial-panel-wide"))
    return wide


def run_write_consolidated_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = filings._cells(spark, data_dir)
    return write_consolidated_workbook(cells, work_dir(spark, "consolidated-workbook"))
