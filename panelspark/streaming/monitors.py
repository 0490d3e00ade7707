"""Streaming monitors of the provider's deliveries: hourly arrivals, fetch sessions, and
watermarked quarterly totals.

Hourly counts and sessions must include rows that arrive out of order, so each micro-batch
writes small partial aggregates (keyed by batch id, replay-safe) and the result merges them:
distinct counts over the union of per-batch distinct pairs, sessions by merging per-batch
sessions whose gaps are below the threshold. The watermarked totals use Spark's own
event-time state and drop rows behind the watermark by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.numbers import parse_number
from panelspark.functions.text import normalize_id
from panelspark.streaming.sources import run_to_end

SESSION_GAP = "30 minutes"
SESSION_ROWS_PER_TASK = 200_000


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    (df.withColumn("ingest_batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "ingest_batch").parquet(path))


# Hourly arrivals ---------------------------------------------------------------------------

def hour_start(ts):
    """The whole hour a TIMESTAMP_NTZ falls in, computed on wall-clock fields.

    ``date_trunc`` would pass through the session time zone, which shifts hours around
    daylight-saving changes.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def start_hourly_arrivals(stream: DataFrame, state_dir: str, checkpoint: str):
    """Per batch: rows per (hour, instrument) and distinct (hour, period) pairs."""
    def write(batch: DataFrame, batch_id: int) -> None:
        hours = batch.select(hour_start(F.col("fetched_at")).alias("window_start"),
                             "instrument", "period_date")
        inst = hours.groupBy("window_start", "instrument").agg(F.count(F.lit(1)).alias("rows"))
        per = hours.select("window_start", "period_date").distinct()
        _overwrite_batch(inst, f"{state_dir}/instruments", batch_id)
        _overwrite_batch(per, f"{state_dir}/periods", batch_id)

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hourly_arrival_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows, distinct instruments and distinct periods per one-hour window of fetch time."""
    inst = spark.read.parquet(f"{state_dir}/instruments")
    per = spark.read.parquet(f"{state_dir}/periods")
    a = inst.groupBy("window_start").agg(F.sum("rows").alias("rows"),
                                         F.count_distinct("instrument").alias("instruments"))
    b = per.groupBy("window_start").agg(F.count_distinct("period_date").alias("periods"))
    return a.join(b, "window_start").select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("rows").cast("bigint"), "instruments", "periods")


# Fetch sessions ----------------------------------------------------------------------------

def _sessionize(rows: DataFrame, start_col: str, end_col: str, gap: str,
                keys: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """Assign ``_sid`` to intervals per ``keys``, merging gaps below ``gap`` (gaps and islands)."""
    w = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_end = F.max(end_col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = prev_end.isNull() | ((F.col(start_col) - prev_end) >= F.expr(f"INTERVAL {gap}"))
    flagged = rows.withColumn("_new", new.cast("int"))
    return flagged.withColumn("_sid", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` by ``keys`` in as many partitions as keep a task small, whatever number the session is set to."""
    return rows.repartition(rows.count() // SESSION_ROWS_PER_TASK + 1, *keys)


def start_fetch_sessions(stream: DataFrame, state_dir: str, checkpoint: str, gap: str = SESSION_GAP):
    """Per batch: for each of the batch's own sessions and each period in it, the first and last row and the count."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Sessions are cut per instrument and day, so a busy instrument's rows spread over many
        # tasks; pieces of one session split at midnight are rejoined by the final merge, which
        # joins any pieces closer than the gap.
        rows = _dealt(batch.withColumn("_day", F.to_date("fetched_at")), "instrument", "_day")
        s = _sessionize(rows, "fetched_at", "fetched_at", gap, ("instrument", "_day"))
        parts = s.groupBy("instrument", "_day", "_sid", "period_date").agg(
            F.min("fetched_at").alias("first_row"), F.max("fetched_at").alias("last_row"), F.count(F.lit(1)).alias("rows"))
        _overwrite_batch(parts.drop("_sid", "_day"), f"{state_dir}/session_periods", batch_id)

    return (stream.select("instrument", "fetched_at", "period_date").writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def fetch_sessions(spark: SparkSession, state_dir: str, gap: str = SESSION_GAP) -> DataFrame:
    """Merge the batches' sessions: intervals closer than ``gap`` belong to one session.

    The intervals are those of a session's periods. Each row lies in one, so they leave no gap within a
    session. An instrument's sessions start at least ``gap`` apart, which bounds its intervals a day.
    """
    parts = _dealt(spark.read.parquet(f"{state_dir}/session_periods"), "instrument")
    return _sessionize(parts, "first_row", "last_row", gap).groupBy("instrument", "_sid").agg(
        F.min("first_row").alias("session_start"), F.max("last_row").alias("session_end"),
        F.sum("rows").alias("rows"), F.count_distinct("period_date").alias("periods")).drop("_sid")


# Watermarked quarterly totals ------------------------------------------------------------

def watermarked_period_totals_stream(stream: DataFrame, delay: str = "180 days") -> DataFrame:
    """Quarterly totals per instrument, finalised once the event-time watermark passes.

    Event time is the quarter end a row is served under. A quarter's total is emitted once
    the watermark (latest quarter seen minus ``delay``) passes it; rows for quarters already
    behind the watermark are dropped, bounding the state to recent quarters.
    """
    events = stream.select(
        normalize_id("instrument").alias("instrument"),
        F.col("period_date").cast("timestamp").alias("event_time"),
        parse_number("shares_held").alias("shares_held"))
    agg = (events.withWatermark("event_time", delay)
           .groupBy("instrument", "event_time")
           .agg(F.count(F.lit(1)).alias("rows"), F.count("shares_held").alias("valued_rows"),
                F.sum("shares_held").alias("shares_total")))
    return agg.select("instrument", F.to_date("event_time").alias("period_date"), "rows",
                      "valued_rows", "shares_total")


def start_watermarked_period_totals(stream: DataFrame, out_dir: str, checkpoint: str,
                                    delay: str = "180 days"):
    """Append finalised quarter totals to Parquet (the file sink commits exactly once)."""
    return (watermarked_period_totals_stream(stream, delay).writeStream.outputMode("append")
            .format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_monitor(start, stream: DataFrame, state_dir: str, checkpoint: str) -> None:
    run_to_end(start(stream, state_dir, checkpoint))
