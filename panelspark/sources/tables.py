"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input table must carry; checked against the footer schema before rows are read.
REQUIRED_COLUMNS = {
    "filing_cells": ["_file", "_sheet", "_sheet_pos", "_row", "cells"],
    "year_sheet_cells": ["_file", "_sheet", "_sheet_pos", "_row", "cells"],
    "results_cells": ["_file", "_sheet", "_sheet_pos", "_row", "cells"],
    "holdings_history": ["instrument", "period_date", "isin", "holdings_date",
                         "earliest_holdings_date", "prev_holdings_date", "cons_filing_date",
                         "investor_type", "shares_held", "fetched_at"],
    "isin_universe": ["raw_isin", "list_row"],
    "company_ids": ["company_id", "list_row"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check its required columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    required = REQUIRED_COLUMNS.get(name)
    if required:
        from panelspark.operators.checks import require_columns
        require_columns(df, required, strict=True, what=name)
    return df

