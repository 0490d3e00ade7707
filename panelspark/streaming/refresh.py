"""Keeping the year-end snapshot tables current as new history rows arrive.

A year's snapshot depends only on the rows served in that year (its year-end rows, or all its
quarterly rows when it has none) and on the universe. So after each micro-batch, the years the
batch touches are recomputed from the accumulated history and replace those years' partitions
of the snapshot, by-type and status tables; other years are untouched. Replaying a batch after
a restart recomputes the same years from the same history and writes the same files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.holdings import (FIRST_YEAR, LAST_YEAR, RAW_COLUMNS, SNAPSHOT_COLUMNS,
                                       holdings_by_type, holdings_snapshots, in_universe, snapshot_inputs,
                                       snapshot_year_status, year_end)
from panelspark.session import materialize
from panelspark.streaming.sources import run_to_end

TABLES = ("snapshots", "by_type", "status")
# The raw store's partition for rows of any year that are not year-end rows.
OTHER_ROWS = 0


def _replace_year(df: DataFrame, path: str, year: int) -> None:
    df.where(F.year("asof_date") == year).write.mode("overwrite").parquet(
        f"{path}/asof_year={year}")


def refresh_years(spark: SparkSession, history: DataFrame, universe: DataFrame, years: list[int],
                  out_dir: str) -> None:
    """Recompute snapshots, totals and status of ``years`` and replace their partitions.

    All touched years are computed in one plan and written with dynamic partition overwrite;
    a touched year whose snapshot came out empty (it failed) has its old partitions replaced
    by an empty one, so no stale rows survive.
    """
    years = sorted(y for y in set(years) if FIRST_YEAR <= y <= LAST_YEAR)
    if not years:
        return
    rows = history.where(F.year("period_date").isin(years))
    typed = snapshot_inputs(rows, universe)
    snaps = materialize(holdings_snapshots(rows, universe, typed=typed))
    status = snapshot_year_status(rows, universe, snapshots=snaps, typed=typed).where(
        F.year("asof_date").isin(years))
    by_type = holdings_by_type(snaps)
    for table, df in (("snapshots", snaps), ("by_type", by_type), ("status", status)):
        (df.withColumn("asof_year", F.year("asof_date")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("asof_year")
         .parquet(f"{out_dir}/{table}"))
    written = {r[0] for r in snaps.select(F.year("asof_date")).distinct().collect()}
    for year in years:
        if year not in written:
            for table, df in (("snapshots", snaps), ("by_type", by_type)):
                _replace_year(df, f"{out_dir}/{table}", year)


def store_batch(batch: DataFrame, batch_id: int, raw_path: str) -> None:
    """Add a batch to the raw store, or replace what an earlier attempt at it wrote.

    Year-end rows go to a partition for each year. To write several partitions, a task sorts its rows, which
    takes several times the memory of the files it reads. So all other rows, most of a history by quarter, stay
    in the order they came, in partition ``OTHER_ROWS``.
    """
    is_year_end = F.coalesce(F.col("period_date") == year_end(F.year("period_date")), F.lit(False))
    rows = batch.select(*RAW_COLUMNS)
    (rows.where(is_year_end).withColumn("period_year", F.year("period_date")).withColumn("ingest_batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period_year", "ingest_batch").parquet(raw_path))
    rows.where(~is_year_end).write.mode("overwrite").parquet(f"{raw_path}/period_year={OTHER_ROWS}/ingest_batch={batch_id}")


def history_for(stored: DataFrame, universe: DataFrame, years: list[int]) -> DataFrame:
    """The rows of the raw store that decide the snapshots of ``years``.

    Other than year-end rows are read only for years in which the universe has no year-end row.
    """
    by_year = stored.where(F.col("period_year").isin(years))
    complete = in_universe(by_year.where(F.col("period_date") == year_end(F.year("period_date"))), universe)
    found = {r[0] for r in complete.select("period_year").distinct().collect()}
    rows = by_year.select(*RAW_COLUMNS)
    others = stored.where(F.col("period_year") == OTHER_ROWS)
    # Ranges of dates, so that files and parts of files without such days are not read.
    spans = [F.col("period_date").between(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in years if y not in found]
    return rows.unionByName(others.where(reduce(or_, spans)).select(*RAW_COLUMNS)) if spans else rows


def start_snapshot_refresh(stream: DataFrame, universe: DataFrame, out_dir: str, checkpoint: str):
    """Start the refresh query: append each batch to the raw store, then refresh its years."""
    spark = stream.sparkSession
    raw_path = f"{out_dir}/raw_history"

    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, raw_path)
        stored = spark.read.parquet(raw_path)
        # Distinct years of the batch: at most one value per calendar year.
        touched = stored.where(F.col("ingest_batch") == batch_id).select(F.year("period_date").alias("year")).distinct()
        years = [r.year for r in touched.where(F.col("year").between(FIRST_YEAR, LAST_YEAR)).collect()]
        refresh_years(spark, history_for(stored, universe, years), universe, years, out_dir)

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_refreshed(spark: SparkSession, out_dir: str, table: str = "snapshots") -> DataFrame:
    """One of the maintained tables (snapshots, by_type, status) without the year column."""
    df = spark.read.parquet(f"{out_dir}/{table}").drop("asof_year")
    return df.select(*SNAPSHOT_COLUMNS) if table == "snapshots" else df


def refresh_to_end(stream: DataFrame, universe: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    run_to_end(start_snapshot_refresh(stream, universe, out_dir, checkpoint))
    return read_refreshed(stream.sparkSession, out_dir)
