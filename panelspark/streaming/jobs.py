"""Streaming jobs over a data folder: each runs its stream to the end and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans.universe import universe_of
from panelspark.session import work_dir
from panelspark.streaming import ingest, monitors, refresh
from panelspark.streaming.sources import history_stream, run_to_end

TABLE_GLOB = "holdings_history.parquet"


def run_stream_holdings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "stream-ingest")
    stream = history_stream(spark, data_dir, TABLE_GLOB)
    return ingest.ingest_to_end(stream, f"{base}/out", f"{base}/checkpoint")


def run_hourly_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "hourly-arrivals")
    stream = history_stream(spark, data_dir, TABLE_GLOB)
    run_to_end(monitors.start_hourly_arrivals(stream, f"{base}/state", f"{base}/checkpoint"))
    return monitors.hourly_arrival_counts(spark, f"{base}/state")


def run_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "fetch-sessions")
    stream = history_stream(spark, data_dir, TABLE_GLOB)
    run_to_end(monitors.start_fetch_sessions(stream, f"{base}/state", f"{base}/checkpoint"))
    return monitors.fetch_sessions(spark, f"{base}/state")


def run_watermarked_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "watermarked-totals")
    stream = history_stream(spark, data_dir, TABLE_GLOB)
    run_to_end(monitors.start_watermarked_period_totals(stream, f"{base}/out",
                                                         f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def run_incremental_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "snapshot-refresh")
    stream = history_stream(spark, data_dir, TABLE_GLOB)
    universe = universe_of(spark, data_dir)
    return refresh.refresh_to_end(stream, universe, f"{base}/out", f"{base}/checkpoint")
