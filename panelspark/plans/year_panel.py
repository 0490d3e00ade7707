"""Balanced ISIN-by-year panels from regional code sheets with years as columns.

A code sheet is the first sheet of a workbook: row 0 holds labels, row 1 is ignored, row 2
holds the year under each year column, and data starts at row 3. The job classifies columns,
checks every file, melts the year columns, fills in the years a file lacks and attaches each
ISIN's metadata from its first data row.

Scale notes: header handling aggregates only rows 0 and 2 (one row per file and column). Data
rows meet the per-file layout in a join that adaptive execution broadcasts when the layout is
small. Filled-in years are generated from distinct keys and a 25-row calendar, so the large
melted table is never joined against the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import parse_number, parse_year
from panelspark.functions.text import clean_label, normalize_id, trim_edges
from panelspark.operators.components import connected_components
from panelspark.operators.ranking import assign_chunks
from panelspark.session import materialize
from panelspark.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 2000, 2024
# Metadata labels that get their own panel column, with the column names they fill.
STANDARD_METADATA = {
    "Identifier": "identifier",
    "Company Name": "company_name",
    "Country of Headquarters": "country_of_headquarters",
    "RIC": "ric",
    "TRBC Industry Name": "trbc_industry_name",
}
PANEL_COLUMNS = ["source_file", "isin", "year", *STANDARD_METADATA.values(), "other_metadata",
                 "value"]
EXPORT_CHUNK_ROWS = 100_000

# SQL definition (DuckDB dialect) of the header classification; tests compare the job with it.
CLASSIFY_YEAR_HEADER_SQL = r"""
WITH h AS (
  SELECT _file, _row, cells FROM year_sheet_cells WHERE _sheet_pos = 0 AND _row IN (0, 2)),
e AS (
  SELECT _file, _row, unnest(cells) AS cell, unnest(range(len(cells))) AS position FROM h),
g AS (
  SELECT _file, position,
         max(cell) FILTER (WHERE _row = 0) AS raw_label,
         max(cell) FILTER (WHERE _row = 2) AS raw_year
  FROM e GROUP BY _file, position),
c AS (
  SELECT _file, position,
         coalesce(trim(regexp_replace(raw_label, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS label,
         trim(raw_year, E' \t\n\r\x0B\x0C ') AS y
  FROM g),
t AS (
  SELECT *, CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') AND TRY_CAST(y AS INTEGER) BETWEEN 2000 AND 2024
                 THEN TRY_CAST(y AS INTEGER) END AS yr
  FROM c)
SELECT _file AS source_file, CAST(position AS INTEGER) AS position, label,
       CASE WHEN lower(label) = 'year' AND yr IS NOT NULL THEN 'year'
            WHEN label = '' OR lower(label) = 'year' THEN 'dropped'
            ELSE 'metadata' END AS role,
       CASE WHEN lower(label) = 'year' THEN yr END AS year
FROM t
"""

# Shared part of the status and melt definitions: classification, per-file facts, data rows.
_PANEL_INPUTS_SQL = "WITH cls AS (" + CLASSIFY_YEAR_HEADER_SQL + r"""),
files AS (
  SELECT _file, max(_row) AS max_row FROM year_sheet_cells WHERE _sheet_pos = 0 GROUP BY _file),
summ AS (
  SELECT source_file,
         count(*) FILTER (WHERE role = 'year') AS year_columns,
         count(DISTINCT year) FILTER (WHERE role = 'year') AS distinct_years,
         min(position) FILTER (WHERE role = 'metadata' AND lower(label) = 'isin') AS key_pos
  FROM cls GROUP BY source_file),
st AS (
  SELECT f._file AS source_file, f.max_row, coalesce(s.year_columns, 0) AS year_columns,
         s.distinct_years, s.key_pos,
         CASE WHEN f.max_row < 3 THEN 'too_few_rows'
              WHEN coalesce(s.year_columns, 0) = 0 THEN 'no_year_column'
              WHEN s.key_pos IS NULL THEN 'no_isin_column'
              WHEN s.year_columns > s.distinct_years THEN 'repeated_year' END AS error
  FROM files f LEFT JOIN summ s ON s.source_file = f._file),
keyed AS (
  SELECT y._file, y._row, y.cells, st.key_pos, st.error
  FROM year_sheet_cells y JOIN st ON st.source_file = y._file
  WHERE y._sheet_pos = 0 AND y._row >= 3 AND y.cells[st.key_pos + 1] IS NOT NULL)
"""

# One row per code sheet: whether it can become a panel and the first failed check.
BALANCED_PANEL_FILE_STATUS_SQL = _PANEL_INPUTS_SQL + r"""
SELECT st.source_file, st.error IS NULL AS ok, st.error, CAST(st.year_columns AS INTEGER) AS year_columns,
       coalesce(k.n, 0) AS data_rows
FROM st LEFT JOIN (SELECT _file, count(*) AS n FROM keyed GROUP BY _file) k ON k._file = st.source_file
"""

# Year columns of passing sheets melted into (file, row, isin, year, value).
YEAR_SHEET_LONG_SQL = _PANEL_INPUTS_SQL + r"""
SELECT k._file AS source_file, k._row AS source_row,
       trim(k.cells[k.key_pos + 1], E' \t\n\r\x0B\x0C ') AS isin, c.year,
       CASE WHEN regexp_full_match(trim(k.cells[c.position + 1], E' \t\n\r\x0B\x0C '),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(k.cells[c.position + 1], E' \t\n\r\x0B\x0C ') AS DOUBLE))
            THEN TRY_CAST(trim(k.cells[c.position + 1], E' \t\n\r\x0B\x0C ') AS DOUBLE) END AS value
FROM keyed k JOIN cls c ON c.source_file = k._file AND c.role = 'year'
WHERE k.error IS NULL
"""

# Per passing sheet, key and metadata column: the value on the key's first data row.
FIRST_ROW_METADATA_SQL = _PANEL_INPUTS_SQL + r""",
meta AS (
  SELECT c.source_file, c.label AS column_name, min(c.position) AS position
  FROM cls c JOIN summ s USING (source_file)
  WHERE c.role = 'metadata' AND c.position <> s.key_pos GROUP BY 1, 2),
kr AS (
  SELECT _file, trim(cells[key_pos + 1], E' \t\n\r\x0B\x0C ') AS isin, _row, cells
  FROM keyed WHERE error IS NULL),
fr AS (SELECT _file, isin, min(_row) AS first_row FROM kr GROUP BY 1, 2)
SELECT fr._file AS source_file, fr.isin, m.column_name, fr.first_row,
       trim(kr.cells[m.position + 1], E' \t\n\r\x0B\x0C ') AS value
FROM fr JOIN kr ON kr._file = fr._file AND kr.isin = fr.isin AND kr._row = fr.first_row
JOIN meta m ON m.source_file = fr._file
"""

# Per passing sheet: panel rows (fan-out included), exported columns and distinct keys.
PANEL_SHAPE_SQL = _PANEL_INPUTS_SQL + r""",
kr AS (
  SELECT _file, trim(cells[key_pos + 1], E' \t\n\r\x0B\x0C ') AS isin FROM keyed WHERE error IS NULL),
k AS (SELECT _file, count(*) AS data_rows, count(DISTINCT isin) AS isins FROM kr GROUP BY _file),
mc AS (
  SELECT c.source_file, count(*) AS metadata_columns
  FROM cls c JOIN summ s USING (source_file)
  WHERE c.role = 'metadata' AND c.position <> s.key_pos GROUP BY 1)
SELECT st.source_file,
       coalesce(k.data_rows * st.year_columns + k.isins * (25 - st.year_columns), 0) AS rows,
       CAST(coalesce(mc.metadata_columns, 0) + 3 AS INTEGER) AS columns,
       coalesce(k.isins, 0) AS isins
FROM st LEFT JOIN k ON k._file = st.source_file LEFT JOIN mc ON mc.source_file = st.source_file
WHERE st.error IS NULL
"""


def first_sheets(cells: DataFrame) -> DataFrame:
    """Rows of each workbook's first sheet (position 0)."""
    return cells.where(F.col("_sheet_pos") == 0)


def classify_year_header(cells: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """Role of every column of the first sheets: 'year', 'metadata' or 'dropped'.

    Columns: source_file, position, label, role, year (null unless role is 'year').
    """
    head = first_sheets(cells).where(F.col("_row").isin(0, 2))
    exploded = head.select("_file", "_row", F.posexplode("cells").alias("position", "cell"))
    grouped = exploded.groupBy("_file", "position").agg(
        F.max(F.when(F.col("_row") == 0, F.col("cell"))).alias("raw_label"),
        F.max(F.when(F.col("_row") == 2, F.col("cell"))).alias("raw_year"))
    label = clean_label("raw_label")
    year = parse_year("raw_year", lo, hi)
    year_label = F.lower(label) == "year"
    role = (F.when(year_label & year.isNotNull(), "year")
            .when((label == "") | year_label, "dropped")
            .otherwise("metadata"))
    return grouped.select(
        F.col("_file").alias("source_file"), F.col("position").cast("int").alias("position"),
        label.alias("label"), role.alias("role"),
        F.when(role == "year", year).alias("year"))


def file_headers(cells: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """One row per code sheet with its classified columns and header facts.

    Columns: source_file, max_row, columns ARRAY<STRUCT<position, label, role, year>> in
    position order, key_pos, year_columns, distinct_years. A single aggregation over rows 0 and
    2 plus one over row numbers; every later fact is an array function on this row.
    """
    header = classify_year_header(cells, lo, hi)
    per_file = header.groupBy("source_file").agg(F.array_sort(F.collect_list(
        F.struct("position", "label", "role", "year"))).alias("columns"))
    rows = first_sheets(cells).groupBy(F.col("_file").alias("source_file")).agg(
        F.max("_row").alias("max_row"))
    cols = F.coalesce(F.col("columns"), F.array().cast(
        "array<struct<position:int,label:string,role:string,year:int>>"))
    years = F.filter(cols, lambda c: c["role"] == "year")
    keys = F.filter(cols, lambda c: (c["role"] == "metadata") & (F.lower(c["label"]) == "isin"))
    return rows.join(per_file, "source_file", "left").select(
        "source_file", "max_row", cols.alias("columns"),
        F.get(keys, 0)["position"].alias("key_pos"),
        F.size(years).alias("year_columns"),
        F.size(F.array_distinct(F.transform(years, lambda c: c["year"]))).alias("distinct_years"))


def _error_column() -> Column:
    return (F.when(F.col("max_row") < 3, "too_few_rows")
            .when(F.col("year_columns") == 0, "no_year_column")
            .when(F.col("key_pos").isNull(), "no_isin_column")
            .when(F.col("year_columns") > F.col("distinct_years"), "repeated_year"))


def balanced_panel_file_status(cells: DataFrame, header: DataFrame | None = None,
                               lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """One row per code sheet: whether it can become a panel, and the first reason it cannot.

    Checks in order: too_few_rows, no_year_column, no_isin_column, repeated_year.
    ``header`` is the result of ``file_headers`` where it is at hand.
    Columns: source_file, ok, error, year_columns, data_rows.
    """
    files = header if header is not None else file_headers(cells, lo, hi)
    keyed = (first_sheets(cells).where(F.col("_row") >= 3)
             .join(files.select(F.col("source_file").alias("_file"), "key_pos"), "_file")
             .where(F.get(F.col("cells"), F.col("key_pos")).isNotNull())
             .groupBy(F.col("_file").alias("source_file")).agg(F.count(F.lit(1)).alias("data_rows")))
    error = _error_column()
    return files.join(keyed, "source_file", "left").select(
        "source_file", error.isNull().alias("ok"), error.alias("error"),
        F.col("year_columns").cast("int").alias("year_columns"),
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"))


def panel_layout(cells: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR, header: DataFrame | None = None) -> DataFrame:
    """Per passing file: key column, year columns and metadata columns.

    Columns: source_file, key_pos, key_label, years ARRAY<STRUCT<position, year>>,
    metadata ARRAY<STRUCT<position, label>> (first position per label, key excluded),
    metadata_positions (all metadata positions other than the key) and their number,
    metadata_columns.
    One row per file, so later joins against data rows stay cheap. ``header`` is the result of
    ``file_headers`` where it is at hand.
    """
    files = (header if header is not None else file_headers(cells, lo, hi)).where(_error_column().isNull())
    meta = F.filter("columns", lambda c: (c["role"] == "metadata")
                    & (c["position"] != F.col("key_pos")))
    labels = F.array_distinct(F.transform(meta, lambda c: c["label"]))
    first_meta = F.transform(labels, lambda lab: F.struct(
        F.array_min(F.transform(F.filter(meta, lambda c: c["label"] == lab),
                                lambda c: c["position"])).alias("position"),
        lab.alias("label")))
    years = F.transform(F.filter("columns", lambda c: c["role"] == "year"),
                        lambda c: F.struct(c["position"].alias("position"), c["year"].alias("year")))
    key = F.get(F.filter("columns", lambda c: c["position"] == F.col("key_pos")), 0)
    return files.select("source_file", "key_pos", key["label"].alias("key_label"), years.alias("years"),
                        F.array_sort(first_meta).alias("metadata"),
                        F.transform(meta, lambda c: c["position"]).alias("metadata_positions"),
                        F.size(meta).cast("int").alias("metadata_columns"))


def data_rows(cells: DataFrame, layout: DataFrame) -> DataFrame:
    """Data rows (row 3 on) of passing files whose key cell is non-null, with the trimmed key.

    Columns: source_file, source_row, isin, cells, years, metadata, metadata_positions.
    """
    rows = first_sheets(cells).where(F.col("_row") >= 3).select("_file", "_row", "cells")
    joined = rows.join(layout.withColumnRenamed("source_file", "_file"), "_file")
    key = F.get(F.col("cells"), F.col("key_pos"))
    return joined.where(key.isNotNull()).select(
        F.col("_file").alias("source_file"), F.col("_row").alias("source_row"),
        trim_edges(key).alias("isin"), "cells", "years", "metadata", "metadata_positions")


def _metadata_values(cells_col: Column, metadata_col: Column) -> Column:
    """ARRAY<STRUCT<label, value>> of a row's trimmed metadata cells, in column order."""
    return F.transform(metadata_col, lambda m: F.struct(
        m["label"].alias("label"), trim_edges(F.get(cells_col, m["position"])).alias("value")))


def year_sheet_long(cells: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """One row per data row and year column: source_file, source_row, isin, year, value."""
    layout = layout if layout is not None else panel_layout(cells)
    rows = data_rows(cells, layout)
    melted = rows.select("source_file", "source_row", "isin", "cells",
                         F.explode("years").alias("y"))
    return melted.select(
        "source_file", "source_row", "isin", F.col("y.year").cast("int").alias("year"),
        parse_number(F.get(F.col("cells"), F.col("y.position"))).alias("value"))


def first_row_metadata_struct(rows: DataFrame) -> DataFrame:
    """Per file and key: the first data row's number and metadata values (nulls included)."""
    with_meta = rows.select("source_file", "isin", "source_row",
                            _metadata_values(F.col("cells"), F.col("metadata")).alias("meta"))
    return with_meta.groupBy("source_file", "isin").agg(
        F.min_by(F.struct("source_row", "meta"), "source_row").alias("first"))


def _labelled_value(meta: Column, label: str) -> Column:
    """Value of the entry labelled ``label`` in a metadata array, or null."""
    def matches(m: Column) -> Column:
        return m["label"] == F.lit(label)
    return F.get(F.filter(meta, matches), 0)["value"]


def _standard_columns(meta: Column) -> list[Column]:
    cols = []
    for label, name in STANDARD_METADATA.items():
        cols.append(_labelled_value(meta, label).alias(name))
    other = F.filter(meta, lambda m: ~m["label"].isin(*STANDARD_METADATA))
    cols.append(F.map_from_entries(other).alias("other_metadata"))
    return cols


def panel_rows(cells: DataFrame, layout: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """The balanced panel with each row's metadata as an array and its data row.

    Columns: source_file, isin, year, source_row (null for a filled-in year), meta
    ARRAY<STRUCT<label, value>>, value. ``layout`` is read twice, so it should be stored.
    """
    rows = data_rows(cells, layout)
    firsts = materialize(first_row_metadata_struct(rows))
    observed = (rows.select("source_file", "isin", "source_row", "cells", "years")
                .join(firsts, ["source_file", "isin"])
                .select("source_file", "isin", "source_row", F.col("first.meta").alias("meta"), "cells",
                        F.explode("years").alias("y"))
                .select("source_file", "isin", F.col("y.year").cast("int").alias("year"), "source_row", "meta",
                        parse_number(F.get(F.col("cells"), F.col("y.position"))).alias("value")))
    # Years a file lacks: the fixed calendar minus the file's year columns, per distinct key.
    missing_years = F.array_except(F.sequence(F.lit(lo), F.lit(hi)),
                                   F.transform("years", lambda y: y["year"]))
    file_gaps = layout.select("source_file", missing_years.alias("missing_years"))
    filled = (firsts.join(file_gaps, "source_file")
              .select("source_file", "isin", F.explode("missing_years").alias("year"),
                      F.col("first.meta").alias("meta"))
              .select("source_file", "isin", F.col("year").cast("int").alias("year"),
                      F.lit(None).cast("bigint").alias("source_row"), "meta",
                      F.lit(None).cast("double").alias("value")))
    return observed.unionByName(filled)


def balanced_panel(cells: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR, rows: DataFrame | None = None) -> DataFrame:
    """Complete ISIN-by-year panel of every passing code sheet.

    Each distinct key of a file gets every year from ``lo`` to ``hi``: one row per data row of
    the key when the file has that year's column (repeated keys fan out), else one row with a
    null value. Metadata comes from the key's lowest-numbered data row, nulls included. ``rows`` is
    the result of ``panel_rows`` where it is at hand.
    """
    panel = rows if rows is not None else panel_rows(cells, materialize(panel_layout(cells, lo, hi)), lo, hi)
    return panel.select("source_file", "isin", "year", *_standard_columns(F.col("meta")),
                        "value")


def panel_securities(cells: DataFrame) -> DataFrame:
    """One row per file and key of the balanced panel, with its metadata: source_file, isin and as there."""
    firsts = first_row_metadata_struct(data_rows(cells, panel_layout(cells)))
    return firsts.select("source_file", "isin", *_standard_columns(F.col("first.meta")))


def merged_regional_panel(cells: DataFrame) -> DataFrame:
    """One row per ISIN and year over all sheets, with the values that contradict each other.

    ISINs are compared trimmed and upper-cased; empty ones are left out. ``value`` is the only distinct
    value of an ISIN and year, null if there is none or several. Metadata comes from the first file in
    path order that has it. Columns: isin, year, company_name, country_of_headquarters,
    trbc_industry_name, files, all_values, value, conflict.
    """
    def merged(rows: DataFrame) -> DataFrame:
        return rows.withColumn("isin", normalize_id("isin")).where("isin != ''")

    names = ["company_name", "country_of_headquarters", "trbc_industry_name"]
    filled = lambda c: F.when(F.col(c) != "", F.struct("source_file", c))
    securities = merged(panel_securities(cells)).groupBy("isin").agg(
        *[F.min(filled(c))[c].alias(c) for c in names], F.count_distinct("source_file").alias("files"))
    values = (merged(balanced_panel(cells)).groupBy("isin", "year")
              .agg(F.sort_array(F.collect_set(F.col("value") + 0.0)).alias("all_values")))  # -0.0 counts as 0.0
    return values.join(securities, "isin").select(
        "isin", "year", *names, "files", "all_values",
        F.when(F.size("all_values") == 1, F.get("all_values", F.lit(0))).alias("value"), (F.size("all_values") > 1).alias("conflict"))


def first_row_metadata(cells: DataFrame) -> DataFrame:
    """Per file, key and metadata column: the value on the key's first data row.

    Columns: source_file, isin, column_name, first_row, value.
    """
    rows = data_rows(cells, panel_layout(cells))
    firsts = first_row_metadata_struct(rows)
    return firsts.select("source_file", "isin", F.col("first.source_row").alias("first_row"),
                         F.explode("first.meta").alias("m")).select(
        "source_file", "isin", F.col("m.label").alias("column_name"), "first_row",
        F.col("m.value").alias("value"))


def first_nonnull_metadata(cells: DataFrame) -> DataFrame:
    """Per file, key and metadata column: the first data row where that column is filled.

    Columns: source_file, isin, column_name, source_row, value (both null when never filled).
    """
    rows = data_rows(cells, panel_layout(cells))
    long = rows.select("source_file", "isin", "source_row",
                       F.explode(_metadata_values(F.col("cells"), F.col("metadata"))).alias("m"))
    filled_row = F.when(F.col("m.value").isNotNull(), F.col("source_row"))
    best = long.groupBy("source_file", "isin", F.col("m.label").alias("column_name")).agg(
        F.min(filled_row).alias("source_row"),
        F.min_by(F.col("m.value"), filled_row).alias("value"))
    return best.select("source_file", "isin", "column_name", "source_row", "value")


def duplicate_key_rows(cells: DataFrame) -> DataFrame:
    """Keys on two or more data rows of a file, with their row numbers and metadata agreement.

    All metadata columns are compared, also those that share a label.
    Columns: source_file, isin, rows, source_rows, differing_metadata.
    """
    rows = data_rows(cells, panel_layout(cells))
    meta_text = F.to_json(F.transform("metadata_positions", lambda p: trim_edges(F.get(F.col("cells"), p))))
    grouped = rows.groupBy("source_file", "isin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("source_row")).alias("source_rows"),
        F.count_distinct(meta_text).alias("_variants"))
    return grouped.where(F.col("rows") >= 2).select(
        "source_file", "isin", F.col("rows").cast("int").alias("rows"), "source_rows",
        (F.col("_variants") > 1).alias("differing_metadata"))


def panel_coverage_by_year(panel: DataFrame) -> DataFrame:
    """Per file and year: distinct ISINs, rows, valued rows, mean value and fill rate."""
    g = panel.groupBy("source_file", "year").agg(
        F.count_distinct("isin").alias("isins"), F.count(F.lit(1)).alias("panel_rows"),
        F.count("value").alias("valued_rows"), F.avg("value").alias("mean_value"))
    return g.select("source_file", "year", "isins", "panel_rows", "valued_rows", "mean_value",
                    (F.col("valued_rows") / F.col("panel_rows")).alias("fill_rate"))


def panel_shape(cells: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Per passing file: panel rows, exported columns and distinct keys."""
    panel = panel if panel is not None else balanced_panel(cells)
    layout = panel_layout(cells)
    counts = panel.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_distinct("isin").alias("isins"))
    return layout.select("source_file", "metadata_columns").join(counts, "source_file", "left") \
        .select("source_file", F.coalesce("rows", F.lit(0)).alias("rows"),
                (F.col("metadata_columns") + 3).cast("int").alias("columns"),
                F.coalesce("isins", F.lit(0)).alias("isins"))


def plain_decimal(c: Column) -> Column:
    """Shortest plain decimal text of a finite double: no exponent, no trailing zeros.

    Spark renders doubles through Java's shortest round-trip text ('1.0E7', '2.5'); the
    exponent form is shifted into plain digits with string functions, so it stays in the JVM.
    """
    s = F.abs(c).cast("string")
    sci = r"^([0-9])\.([0-9]+)E(-?[0-9]+)$"
    digits = F.concat(F.regexp_extract(s, sci, 1), F.regexp_extract(s, sci, 2))
    exp = F.regexp_extract(s, sci, 3).cast("int")
    n = F.length(digits)
    int_part = (F.when(exp < 0, F.lit("0"))
                .when(n <= exp + 1, F.rpad(digits, exp + 1, "0"))
                .otherwise(F.substring(digits, F.lit(1), exp + 1)))
    frac_part = (F.when(exp < 0, F.concat(F.repeat(F.lit("0"), -exp - 1), digits))
                 .when(n > exp + 1, F.substring(digits, exp + 2, n))
                 .otherwise(F.lit("")))
    is_sci = s.contains("E")
    int_part = F.when(is_sci, int_part).otherwise(F.substring_index(s, ".", 1))
    frac_part = F.when(is_sci, frac_part).otherwise(
        F.when(s.contains("."), F.substring_index(s, ".", -1)).otherwise(F.lit("")))
    frac_part = F.regexp_replace(frac_part, "0+$", "")
    body = F.when(frac_part == "", int_part).otherwise(F.concat(int_part, F.lit("."), frac_part))
    return F.when(c < 0, F.concat(F.lit("-"), body)).otherwise(body)


def render_panel_values(panel: DataFrame, marker: str = ".") -> DataFrame:
    """Panel rows with ``value_text``: the plain decimal of the value, or ``marker`` if null."""
    return panel.select("source_file", "isin", "year", "value",
                        F.coalesce(plain_decimal(F.col("value")), F.lit(marker)).alias("value_text"))


def assign_export_chunks(panel: DataFrame, size: int = EXPORT_CHUNK_ROWS) -> DataFrame:
    """Exact row numbers of the sorted panel and the fixed-size chunk of each row."""
    order = [F.col("source_file").asc(), F.col("isin").asc(), F.col("year").asc(),
             F.col("value").asc_nulls_last()]
    chunked = assign_chunks(panel.select("source_file", "isin", "year", "value"), size, order)
    return chunked.select("row_number", "chunk", "source_file", "isin", "year", "value")


def company_identity_clusters(cells: DataFrame) -> DataFrame:
    """Connected clusters of ISINs linked by a shared Identifier or RIC on any data row.

    Columns: isin, cluster_id (smallest ISIN of the cluster), cluster_size.
    """
    rows = data_rows(cells, panel_layout(cells))
    meta = _metadata_values(F.col("cells"), F.col("metadata"))
    node = normalize_id(F.col("isin"))

    def token(label: str, tag: str) -> Column:
        value = _labelled_value(meta, label)
        return F.when(F.length(value) > 0, F.concat(F.lit(tag), value))

    tagged = rows.select(node.alias("node"), token("Identifier", "identifier:").alias("t1"),
                         token("RIC", "ric:").alias("t2")).where(F.length("node") > 0)
    edges = tagged.select("node", F.explode(F.array("t1", "t2")).alias("token"))
    labels = connected_components(edges, "node", "token")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("isin"), F.col("component").alias("cluster_id"), "cluster_size")


# Jobs over a data folder -------------------------------------------------------------------

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "year_sheet_cells")


def run_classify_year_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_year_header(_cells(spark, data_dir))


def run_balanced_panel_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_panel_file_status(_cells(spark, data_dir))


def run_year_sheet_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_sheet_long(_cells(spark, data_dir))


def run_balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_panel(_cells(spark, data_dir))


def run_first_row_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_row_metadata(_cells(spark, data_dir))


def run_first_nonnull_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_nonnull_metadata(_cells(spark, data_dir))


def run_duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_key_rows(_cells(spark, data_dir))


def run_panel_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_coverage_by_year(balanced_panel(_cells(spark, data_dir)))


def run_panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_shape(_cells(spark, data_dir))


def run_merged_regional_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_regional_panel(_cells(spark, data_dir))


def run_assign_export_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_export_chunks(balanced_panel(_cells(spark, data_dir)))


def run_company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_identity_clusters(_cells(spark, data_dir))
