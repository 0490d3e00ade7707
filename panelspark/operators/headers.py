"""Header-row resolution for decoded sheets (the cell table).

A cell table has one row per stored worksheet row: ``_file, _sheet, _sheet_pos, _row, cells``.
Row 0 is the header row. Only header rows and per-sheet widths are aggregated here, so the
result has one row per file, sheet and column: far smaller than the data rows it describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sheet_widths(cells: DataFrame) -> DataFrame:
    """(_file, _sheet, width): the greatest number of cells in any row of the sheet."""
    return cells.groupBy("_file", "_sheet").agg(F.max(F.size("cells")).alias("width"))


def resolve_headers(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """Unique column names per file, sheet and position, the way a header-row reader names them.

    Positions run over the sheet's width. A null or empty label becomes 'Unnamed: <position>';
    a name already used earlier in the row gets '.1', its next repeat '.2', and so on, leaving out
    names that another column has as its label.
    ``kept`` is false for names starting with 'Unnamed' (case-sensitive).

    Columns: source_file, sheet, sheet_pos, position, label, column_name, kept.
    """
    widths = cells.groupBy("_file", "_sheet").agg(
        F.max(F.size("cells")).alias("width"), F.min("_sheet_pos").alias("sheet_pos"))
    header = (cells.where(F.col("_row") == header_row)
              .groupBy("_file", "_sheet").agg(F.first("cells").alias("header")))
    positions = (widths.join(header, ["_file", "_sheet"], "left")
                 .where(F.col("width") > 0)
                 .select("_file", "_sheet", "sheet_pos", "header",
                         F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position")))
    named = positions.select(
        F.col("_file").alias("source_file"), F.col("_sheet").alias("sheet"), "sheet_pos",
        F.col("position").cast("int").alias("position"),
        F.get(F.col("header"), F.col("position")).alias("label"))
    base = (F.when(F.col("label").isNull() | (F.col("label") == ""),
                   F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
            .otherwise(F.col("label")))
    named = named.withColumn("_base", base)
    # Repeats are numbered in position order within one header row: a small window per sheet.
    rank = F.row_number().over(
        Window.partitionBy("source_file", "sheet", "_base").orderBy("position")) - 1
    taken = F.collect_set("_base").over(Window.partitionBy("source_file", "sheet"))
    resolved = named.withColumn("_rank", rank).withColumn("_taken", taken).withColumn(
        "column_name", F.expr("""
            IF(_rank = 0, _base, concat(_base, '.', get(filter(
                sequence(1, _rank + size(_taken)),
                n -> NOT array_contains(_taken, concat(_base, '.', n))), _rank - 1)))"""))
    return (resolved.withColumn("kept", ~F.col("column_name").startswith("Unnamed"))
            .select("source_file", "sheet", "sheet_pos", "position", "label", "column_name",
                    "kept"))
