"""Cross-table comparisons, gap imputation, CSV staging and Stata naming of panel columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.text import normalize_id
from panelspark.operators.factors import fit_movements, with_predictions
from panelspark.operators.headers import resolve_headers
from panelspark.plans import financials, holdings, year_panel
from panelspark.plans.exports import SNAPSHOT_VARIABLES
from panelspark.plans.universe import universe_of
from panelspark.session import materialize, work_dir
from panelspark.sinks.stata import stata_names


def panel_universe_overlap(panel: DataFrame, universe: DataFrame, history: DataFrame) -> DataFrame:
    """Identifiers of the panel, the universe and the history, and where each occurs.

    Each source is reduced to distinct identifiers first (partial aggregation), then the three
    small sets are stacked and grouped once: a full outer comparison without a join.
    """
    panel_ids = (panel.select(normalize_id("isin").alias("isin"), "source_file")
                 .where(F.col("isin") != "")
                 .groupBy("isin").agg(F.count_distinct("source_file").alias("panel_files"))
                 .select("isin", F.lit(True).alias("p"), F.lit(False).alias("u"),
                         F.lit(False).alias("h"), "panel_files"))
    universe_ids = universe.select("isin", F.lit(False).alias("p"), F.lit(True).alias("u"),
                                   F.lit(False).alias("h"), F.lit(0).cast("long").alias("panel_files"))
    history_ids = (history.select(normalize_id("instrument").alias("isin")).distinct()
                   .select("isin", F.lit(False).alias("p"), F.lit(False).alias("u"),
                           F.lit(True).alias("h"), F.lit(0).cast("long").alias("panel_files")))
    stacked = panel_ids.unionByName(universe_ids).unionByName(history_ids)
    return stacked.groupBy("isin").agg(
        F.max("p").alias("in_panel"), F.max("u").alias("in_universe"),
        F.max("h").alias("in_history"), F.max("panel_files").cast("int").alias("panel_files"))


# Known years that a series needs for a prediction by the factor model, and one in how many known values is
# hidden from both ways of prediction to see which is closer.
MODEL_YEARS, HIDDEN = 4, 10


def impute_panel_gaps(panel: DataFrame, group_col: str = "trbc_industry_name", lo: int = year_panel.FIRST_YEAR,
                      hi: int = year_panel.LAST_YEAR) -> DataFrame:
    """Fill missing panel values with predictions from each ISIN's other years and its peers.

    Two ways are tried on a tenth of the known values, hidden for the test. The closer one is used:

    * ``factor_model``: the movements over the years that all ISINs share, as far as an ISIN follows them.
    * The nearest known years, as in ``nearest_year_predictions``.

    ISINs with fewer than MODEL_YEARS known years always get the second. ``panel`` is read several times.
    Columns: source_file, isin, year, the group column, value, imputed_value, is_imputed, method.
    """
    keys = ["source_file", "isin"]

    def predicted(rows: DataFrame) -> DataFrame:
        means = rows.where("value IS NOT NULL").groupBy(*keys, "year").agg(F.avg("value").alias("v"))
        series = means.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("year", "v"))).alias("known")).where(F.size("known") >= MODEL_YEARS)
        years = F.sequence(F.lit(lo), F.lit(hi))
        series = materialize(series.select(*keys, F.transform(years, lambda y: F.col("known")[y]).alias("values")))
        full = with_predictions(series, fit_movements(series, hi - lo + 1))
        return full.select(*keys, F.explode(F.arrays_zip(years.alias("year"), "predicted")).alias("p")).select(*keys, "p.year", "p.predicted")

    chosen = F.pmod(F.xxhash64(*keys, "year"), F.lit(HIDDEN)) == 0
    trial = panel.withColumn("truth", F.when(chosen, F.col("value"))).withColumn("value", F.when(~chosen, F.col("value")))
    truth = trial.where("truth IS NOT NULL").groupBy(*keys, "year").agg(F.avg("truth").alias("truth"))
    nearest = nearest_year_predictions(trial, group_col).groupBy(*keys, "year").agg(F.first("imputed_value").alias("nearest"))
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("truth")) / (F.abs("truth") + F.abs("nearest") + F.abs("predicted")))
    errors = truth.join(nearest, [*keys, "year"]).join(predicted(trial), [*keys, "year"]).agg(error("predicted"), error("nearest")).first()
    filled = nearest_year_predictions(panel, group_col)
    if errors[0] is None or errors[1] is None or errors[0] >= errors[1]:
        return filled
    by_model = F.col("value").isNull() & F.col("predicted").isNotNull()
    return filled.join(predicted(panel), [*keys, "year"], "left").select(
        *keys, "year", group_col, "value", F.when(by_model, F.col("predicted")).otherwise(F.col("imputed_value")).alias("imputed_value"),
        (F.col("is_imputed") | by_model).alias("is_imputed"), F.when(by_model, "factor_model").otherwise(F.col("method")).alias("method"))


def nearest_year_predictions(panel: DataFrame, group_col: str = "trbc_industry_name") -> DataFrame:
    """Fill missing panel values from each ISIN's nearest known years, then from its peers.

    1. Interpolation: linear between the ISIN's nearest observed years before and after.
    2. Carry: the nearest observed year's value when only one side exists.
    3. Peers: the mean of the peer group (``group_col``) in that year, then the file's mean.

    Each ISIN's series is first reduced to one mean per year, so the windows see at most one row
    per (file, ISIN, year); peer means are grouped aggregates joined back.
    Columns: source_file, isin, year, the group column, value, imputed_value, is_imputed, method.
    """
    base = panel.select("source_file", "isin", "year", F.col(group_col).alias("_group"), "value")
    series = base.groupBy("source_file", "isin", "year").agg(F.avg("value").alias("_v"))
    key = Window.partitionBy("source_file", "isin").orderBy("year")
    before = key.rowsBetween(Window.unboundedPreceding, -1)
    after = key.rowsBetween(1, Window.unboundedFollowing)
    obs_year = F.when(F.col("_v").isNotNull(), F.col("year"))
    series = series.select(
        "source_file", "isin", "year",
        F.last("_v", ignorenulls=True).over(before).alias("_pv"),
        F.last(obs_year, ignorenulls=True).over(before).alias("_py"),
        F.first("_v", ignorenulls=True).over(after).alias("_nv"),
        F.first(obs_year, ignorenulls=True).over(after).alias("_ny"))
    peers = (base.where(F.col("value").isNotNull()).groupBy("_group", "year")
             .agg(F.avg("value").alias("_peer_mean")))
    file_year = (base.where(F.col("value").isNotNull()).groupBy("source_file", "year")
                 .agg(F.avg("value").alias("_year_mean")))
    j = (base.join(series, ["source_file", "isin", "year"])
         .join(peers, ["_group", "year"], "left")
         .join(file_year, ["source_file", "year"], "left"))
    both = F.col("_pv").isNotNull() & F.col("_nv").isNotNull()
    interpolated = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (
        (F.col("year") - F.col("_py")) / (F.col("_ny") - F.col("_py")))
    prediction = (F.when(both, interpolated)
                  .when(F.col("_pv").isNotNull(), F.col("_pv"))
                  .when(F.col("_nv").isNotNull(), F.col("_nv"))
                  .when(F.col("_peer_mean").isNotNull(), F.col("_peer_mean"))
                  .otherwise(F.col("_year_mean")))
    method = (F.when(F.col("value").isNotNull(), "observed")
              .when(both, "interpolated")
              .when(F.col("_pv").isNotNull() | F.col("_nv").isNotNull(), "carried")
              .when(F.col("_peer_mean").isNotNull(), "peer_year_mean")
              .when(F.col("_year_mean").isNotNull(), "file_year_mean"))
    return j.select("source_file", "isin", "year", F.col("_group").alias(group_col), "value",
                    F.coalesce(F.col("value"), prediction).alias("imputed_value"),
                    (F.col("value").isNull() & prediction.isNotNull()).alias("is_imputed"),
                    method.alias("method"))


def appended_results(cells: DataFrame) -> DataFrame:
    """Results sheets of all files stacked by column name, one column per distinct name.

    Column names come from the header rows only (collected: one per distinct column); the
    order is first appearance in path order, then position.
    """
    res = financials.results_sheets(cells)
    headers = resolve_headers(res)
    order = (headers.groupBy("column_name").agg(F.min(F.struct("source_file", "position")).alias("_o"))
             .orderBy("_o").collect())
    names = [r.column_name for r in order]
    layout = headers.groupBy(F.col("source_file").alias("_file")).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("_pos"))
    rows = res.where(F.col("_row") >= 1).join(layout, "_file")
    cols = [F.get(F.col("cells"), F.col("_pos")[n]).alias(n) for n in names]
    return rows.select(*cols)


def panel_csv_round_trip(cells: DataFrame, out_dir: str) -> DataFrame:
    """Stage the appended results as CSV with a header, read it back with inferred types.

    The header can hold newlines, so the file is written with every field quoted and read back
    with ``multiLine``. Returns the re-read table.
    """
    spark = cells.sparkSession
    wide = appended_results(cells)
    path = f"{out_dir}/results_csv"
    (wide.write.mode("overwrite").option("header", True).option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return (spark.read.option("header", True).option("multiLine", True)
            .option("inferSchema", True).csv(path))


def stata_variable_names(spark: SparkSession, cells: DataFrame, snapshot_years: DataFrame) -> DataFrame:
    """Stata names of the exported panel and snapshot columns, fixed once per export.

    Tables: the wide financial panel (identifiers then sorted variables), the snapshot files and
    the by-type file of each of ``snapshot_years`` (asof_date). Only column names reach the driver.
    Columns: export, position, column_name, stata_name, changed.
    """
    panel = financials.financial_panel(cells)
    variables = sorted(r[0] for r in panel.select("variable").distinct().collect())
    exports = {"financial_panel": [*financials.PANEL_KEYS, "unit", *variables],
               "holdings_snapshot": list(SNAPSHOT_VARIABLES.values())}
    years = sorted(r[0] for r in snapshot_years.select(F.year("asof_date")).distinct().collect())
    for y in years:
        exports[f"holdings_by_type_{y}"] = ["ISIN", "InvestorType", f"SharesHeld_{y}_AsOf"]
    rows = []
    for export, columns in exports.items():
        names = stata_names(columns)
        rows += [(export, i, c, names[c], names[c] != c) for i, c in enumerate(columns)]
    return spark.createDataFrame(
        rows, "export string, position int, column_name string, stata_name string, changed boolean")


# Jobs over a data folder -------------------------------------------------------------------

def run_panel_universe_overlap(spark, data_dir):
    panel = year_panel.balanced_panel(year_panel._cells(spark, data_dir))
    return panel_universe_overlap(panel, universe_of(spark, data_dir),
                                  holdings.history_of(spark, data_dir))


def run_impute_panel_gaps(spark, data_dir):
    # The panel feeds three aggregates; materialise it once instead of deriving it three times.
    panel = materialize(year_panel.balanced_panel(year_panel._cells(spark, data_dir)))
    return impute_panel_gaps(panel)


def run_panel_csv_round_trip(spark, data_dir):
    return panel_csv_round_trip(financials._cells(spark, data_dir),
                                work_dir(spark, "panel-csv-round-trip"))


def run_stata_variable_names(spark, data_dir):
    return stata_variable_names(spark, financials._cells(spark, data_dir),
                                holdings.snapshot_years(holdings.snapshot_inputs(
                                    holdings.history_of(spark, data_dir), universe_of(spark, data_dir))))
