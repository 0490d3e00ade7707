"""Continuous ingest of holdings rows into the canonical table, exactly once.

Each micro-batch is normalized and written into partitions (period_year, ingest_batch) with
dynamic partition overwrite: a batch replayed after a restart replaces exactly what its first
attempt wrote, so rows are neither lost nor repeated. Unparseable rows go to the quarantine
table the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.holdings import CANONICAL_COLUMNS, flagged_holdings, with_period_year
from panelspark.streaming.sources import run_to_end


def _write_batch(canonical_path: str, quarantine_path: str):
    """Parse a batch once: the quarantine table is read back from the canonical rows just written."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = with_period_year(flagged_holdings(batch)).withColumn("ingest_batch", F.lit(batch_id))
        (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period_year", "ingest_batch").parquet(canonical_path))
        written = batch.sparkSession.read.schema(tagged.schema).parquet(canonical_path)
        (written.where((F.col("ingest_batch") == batch_id) & F.col("_quarantine").isNotNull())
         .select("_quarantine.*", "ingest_batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_batch").parquet(quarantine_path))
    return write


def start_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the ingest query; returns the StreamingQuery."""
    writer = (stream.writeStream.foreachBatch(
        _write_batch(f"{out_dir}/canonical", f"{out_dir}/quarantine"))
        .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The canonical table written so far, in canonical column order."""
    return spark.read.parquet(f"{out_dir}/canonical").select(*CANONICAL_COLUMNS)


def ingest_to_end(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Process everything available, then return the canonical table."""
    run_to_end(start_ingest(stream, out_dir, checkpoint))
    return read_ingested(stream.sparkSession, out_dir)
