"""Financial-results exports reshaped into a company-year panel.

Each export's ``Results`` sheet has three ID columns (company name, country, ISO code) and
measure columns labelled like ``Total assets\\nm USD 2021``. Labels are parsed once per file
header, not per cell; cells are melted against that small header table, parsed as numbers
and averaged per company, year, currency and variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.labels import parse_measure_label, split_measure_label
from panelspark.functions.numbers import NUMBER, parse_number
from panelspark.functions.text import trim_edges
from panelspark.operators.headers import resolve_headers
from panelspark.operators.ranking import assign_chunks, global_row_number
from panelspark.sources.tables import read_table

RESULTS_SHEET = "Results"
# The three identifying columns of a results export and their panel names.
ID_COLUMNS = {"Company name Latin alphabet": "company_name", "Country": "country",
              "Country ISO code": "country_iso_code"}
PANEL_KEYS = ["company_name", "country", "country_iso_code", "year", "currency"]
UNIT = "A Million"
EXPORT_CHUNK_ROWS = 100_000
EXPORT_FILE_PATTERN = "Transformed_Panel_Data_Part_{chunk}.dta"

# SQL definitions (DuckDB dialect) of queries plain SQL can state; tests compare the jobs with them.
# Every distinct measure label of the Results headers, split under both layouts.
MEASURE_LABEL_PARTS_SQL = r"""
WITH l AS (
  SELECT _file, unnest(cells) AS label FROM results_cells WHERE _sheet = 'Results' AND _row = 0),
d AS (
  SELECT label, count(DISTINCT _file) AS files FROM l
  WHERE label IS NOT NULL AND label <> ''
    AND label NOT IN ('Company name Latin alphabet', 'Country', 'Country ISO code')
  GROUP BY label),
g AS (
  SELECT label, files,
         nullif(regexp_extract(label, '(.+)\n(.+)[\s\x0B\x{85}\p{Z}](.+)$', 1), '') AS g1,
         nullif(regexp_extract(label, '(.+)\n(.+)[\s\x0B\x{85}\p{Z}](.+)$', 2), '') AS g2,
         nullif(regexp_extract(label, '(.+)\n(.+)[\s\x0B\x{85}\p{Z}](.+)$', 3), '') AS g3
  FROM d)
SELECT label, g1 AS variable,
       CASE WHEN regexp_full_match(g3, '[0-9]{4}') AND NOT regexp_full_match(g2, '[0-9]{4}') THEN g3 ELSE g2 END AS year,
       CASE WHEN regexp_full_match(g3, '[0-9]{4}') AND NOT regexp_full_match(g2, '[0-9]{4}') THEN g2 ELSE g3 END AS currency,
       g2 AS coded_year, g3 AS coded_currency, files
FROM g
"""

# Every distinct measure label split on single spaces.
SPLIT_MEASURE_LABELS_SQL = r"""
WITH l AS (
  SELECT unnest(cells) AS label FROM results_cells WHERE _sheet = 'Results' AND _row = 0),
d AS (
  SELECT DISTINCT label FROM l
  WHERE label IS NOT NULL AND label <> ''
    AND label NOT IN ('Company name Latin alphabet', 'Country', 'Country ISO code')),
f AS (SELECT label, string_split(label, ' ') AS parts FROM d)
SELECT label,
       CASE WHEN len(parts) > 3 THEN replace(array_to_string(parts[1:len(parts) - 3], ' '), chr(10), ' ')
            ELSE '' END AS variable,
       parts[len(parts)] AS year,
       CASE WHEN len(parts) >= 2 THEN parts[len(parts) - 1] END AS currency
FROM f
"""


def results_sheets(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("_sheet") == RESULTS_SHEET)


def header_labels(cells: DataFrame) -> DataFrame:
    """Raw row-0 labels of Results sheets: (source_file, position, label), empty ones as null."""
    head = results_sheets(cells).where(F.col("_row") == 0)
    return head.select(F.col("_file").alias("source_file"),
                       F.posexplode("cells").alias("position", "label")).select(
        "source_file", F.col("position").cast("int"), F.nullif("label", F.lit("")).alias("label"))


def measure_label_parts(cells: DataFrame) -> DataFrame:
    """Every distinct measure label with its parts under the inferred and literal layouts."""
    labels = header_labels(cells).where(F.col("label").isNotNull()
                                        & ~F.col("label").isin(*ID_COLUMNS))
    g = labels.groupBy("label").agg(F.count_distinct("source_file").alias("files"))
    auto = parse_measure_label("label", "auto")
    coded = parse_measure_label("label", "as_coded")
    return g.select("label", auto["variable"].alias("variable"), auto["year"].alias("year"),
                    auto["currency"].alias("currency"), coded["year"].alias("coded_year"),
                    coded["currency"].alias("coded_currency"), "files")


def split_measure_labels(cells: DataFrame) -> DataFrame:
    """Every distinct measure label split on spaces (the alternative splitter)."""
    labels = header_labels(cells).where(F.col("label").isNotNull()
                                        & ~F.col("label").isin(*ID_COLUMNS)).select("label").distinct()
    parts = split_measure_label("label")
    return labels.select("label", parts["variable"].alias("variable"),
                         parts["year"].alias("year"), parts["currency"].alias("currency"))


def _id_positions(headers: DataFrame) -> DataFrame:
    """Per file: the position of each ID column (first column of that exact name)."""
    aggs = [F.min(F.when(F.col("column_name") == name, F.col("position"))).alias(f"_{alias}_pos")
            for name, alias in ID_COLUMNS.items()]
    return headers.groupBy("source_file").agg(*aggs)


def _id_values():
    return [F.nullif(F.get(F.col("cells"), F.col(f"_{alias}_pos")), F.lit("")).alias(alias)
            for alias in ID_COLUMNS.values()]


def results_long(cells: DataFrame) -> DataFrame:
    """One row per data row and non-ID column of the Results sheets, raw text kept."""
    res = results_sheets(cells)
    headers = resolve_headers(res)
    columns = headers.where(~F.col("column_name").isin(*ID_COLUMNS)).groupBy("source_file").agg(
        F.collect_list(F.struct("position", "column_name")).alias("_columns"))
    layout = _id_positions(headers).join(columns, "source_file")
    rows = res.where(F.col("_row") >= 1).select(F.col("_file").alias("source_file"),
                                                 F.col("_row").alias("source_row"), "cells")
    j = rows.join(layout, "source_file")
    melted = j.select("source_file", "source_row", *_id_values(),
                      F.explode("_columns").alias("c"), "cells")
    return melted.select("source_file", "source_row", "company_name", "country",
                         "country_iso_code", F.col("c.column_name").alias("label"),
                         F.nullif(F.get(F.col("cells"), F.col("c.position")), F.lit(""))
                         .alias("value_text"))


def numeric_parse_failures(cells: DataFrame) -> DataFrame:
    """Per file, column and distinct trimmed text: measure cells that are not numbers."""
    res = results_sheets(cells)
    headers = resolve_headers(res).where("kept")
    measures = headers.where(~F.col("column_name").isin(*ID_COLUMNS)).groupBy("source_file").agg(
        F.collect_list(F.struct("position", "column_name")).alias("_columns"))
    rows = res.where(F.col("_row") >= 1).select(F.col("_file").alias("source_file"), "cells")
    melted = rows.join(measures, "source_file").select(
        "source_file", F.explode("_columns").alias("c"), "cells").select(
        "source_file", F.col("c.column_name").alias("label"),
        F.get(F.col("cells"), F.col("c.position")).alias("_cell"))
    text = trim_edges("_cell")
    bad = melted.where(F.col("_cell").isNotNull() & ~text.rlike(NUMBER)).select(
        "source_file", "label", text.alias("text"))
    return bad.groupBy("source_file", "label", "text").agg(F.count(F.lit(1)).alias("occurrences"))


def measure_cells(cells: DataFrame, layout: str = "auto") -> DataFrame:
    """Numeric measure cells with parsed labels, before averaging.

    Rows with a null ID or a null value are dropped. Columns: source_file, source_row,
    company_name, country, country_iso_code, year, currency, variable, value.
    """
    res = results_sheets(cells)
    labels = header_labels(cells).withColumn(
        "column_name", F.coalesce("label", F.concat(F.lit("Unnamed: "), F.col("position"))))
    ids = _id_positions(labels)
    parsed = labels.where(~F.col("column_name").isin(*ID_COLUMNS)).select(
        "source_file", "position", parse_measure_label("column_name", layout).alias("p"))
    measures = parsed.where(F.col("p.variable").isNotNull()).groupBy("source_file").agg(
        F.collect_list(F.struct("position", "p")).alias("_measures"))
    layout_df = ids.join(measures, "source_file")
    rows = res.where(F.col("_row") >= 1).select(F.col("_file").alias("source_file"),
                                                 F.col("_row").alias("source_row"), "cells")
    melted = rows.join(layout_df, "source_file").select(
        "source_file", "source_row", *_id_values(), F.explode("_measures").alias("m"), "cells")
    typed = melted.select(
        "source_file", "source_row", "company_name", "country", "country_iso_code",
        F.col("m.p.year").alias("year"), F.col("m.p.currency").alias("currency"),
        F.col("m.p.variable").alias("variable"),
        parse_number(F.get(F.col("cells"), F.col("m.position"))).alias("value"))
    return typed.where(F.col("company_name").isNotNull() & F.col("country").isNotNull()
                       & F.col("country_iso_code").isNotNull() & F.col("value").isNotNull())


def financial_panel(cells: DataFrame, layout: str = "auto") -> DataFrame:
    """Long company-year panel: the mean of each variable's cells across all files and rows."""
    g = measure_cells(cells, layout).groupBy(*PANEL_KEYS, "variable").agg(
        F.avg("value").alias("value"))
    return g.select(*PANEL_KEYS, "variable", F.lit(UNIT).alias("unit"), "value")


def financial_panel_wide(panel: DataFrame) -> DataFrame:
    """One row per company, year and currency with the values of all variables as an array.

    ``variables`` lists every variable of the panel in code-point order, the same in each row, and
    ``values`` the row's value for each, null where it has none. ``position`` numbers the sorted rows
    from 0. Names that differ only in case stay apart, which columns of a table could not do.
    """
    variables = panel.agg(F.array_sort(F.collect_set("variable"))).scalar()
    rows = (panel.groupBy(*PANEL_KEYS, "unit")
            .agg(F.map_from_entries(F.collect_list(F.struct("variable", "value"))).alias("_known"))
            .withColumn("variables", variables))
    wide = rows.withColumn("values", F.transform("variables", lambda v: F.try_element_at("_known", v))).drop("_known")
    numbered = global_row_number(wide, [F.col(k).asc() for k in PANEL_KEYS])
    return numbered.select((F.col("row_number") - 1).alias("position"), *PANEL_KEYS, "unit", "variables", "values")


def duplicate_company_groups(cells: DataFrame) -> DataFrame:
    """Panel groups averaged over two or more cells, with their spread and source files."""
    g = measure_cells(cells).groupBy(*PANEL_KEYS, "variable").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("source_file").alias("files"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))
    return g.where(F.col("cells") >= 2).select(
        "company_name", "country", "country_iso_code", "year", "currency", "variable", "cells",
        "files", "min_value", "max_value", "mean_value")


def financial_panel_coverage(panel: DataFrame) -> DataFrame:
    """Companies reporting each variable per year and currency, and their share."""
    companies = panel.groupBy("variable", "year", "currency").agg(
        F.count(F.lit(1)).alias("companies"))
    base = panel.select("company_name", "country", "country_iso_code", "year", "currency") \
        .distinct().groupBy("year", "currency").agg(F.count(F.lit(1)).alias("_base"))
    j = companies.join(base, ["year", "currency"])
    return j.select("variable", "year", "currency", "companies",
                    (F.col("companies") / F.col("_base")).alias("share"))


def financial_variable_stats(panel: DataFrame) -> DataFrame:
    """Distribution of each variable per year and currency across companies."""
    return panel.groupBy("variable", "year", "currency").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.count(F.when(F.col("value") < 0, 1)).alias("negatives"))


def panel_export_chunks(panel: DataFrame, size: int = EXPORT_CHUNK_ROWS) -> DataFrame:
    """Wide-panel rows (company, year, currency) in sorted order with their export chunk."""
    rows = panel.select(*PANEL_KEYS).distinct()
    return assign_chunks(rows, size, [F.col(k).asc() for k in PANEL_KEYS])


def financial_panel_export_chunks(panel: DataFrame, size: int = EXPORT_CHUNK_ROWS) -> DataFrame:
    """One row per export file: chunk, file name, rows, first and last company name."""
    chunked = panel_export_chunks(panel, size)
    g = chunked.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("company_name", "row_number").alias("first_company_name"),
        F.max_by("company_name", "row_number").alias("last_company_name"))
    name = F.format_string(EXPORT_FILE_PATTERN.replace("{chunk}", "%d"), F.col("chunk"))
    return g.select(F.col("chunk").cast("int"), name.alias("file_name"), "rows",
                    "first_company_name", "last_company_name")


# Jobs over a data folder -------------------------------------------------------------------

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "results_cells")


def run_measure_label_parts(spark, data_dir):
    return measure_label_parts(_cells(spark, data_dir))


def run_split_measure_labels(spark, data_dir):
    return split_measure_labels(_cells(spark, data_dir))


def run_results_long(spark, data_dir):
    return results_long(_cells(spark, data_dir))


def run_numeric_parse_failures(spark, data_dir):
    return numeric_parse_failures(_cells(spark, data_dir))


def run_financial_panel(spark, data_dir):
    return financial_panel(_cells(spark, data_dir))


def run_duplicate_company_groups(spark, data_dir):
    return duplicate_company_groups(_cells(spark, data_dir))


def run_financial_panel_coverage(spark, data_dir):
    return financial_panel_coverage(financial_panel(_cells(spark, data_dir)))


def run_financial_variable_stats(spark, data_dir):
    return financial_variable_stats(financial_panel(_cells(spark, data_dir)))
