"""Streaming readers of the holdings history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Files in one micro-batch of a table, so that a first run over a large one is not a single batch.
FILES_PER_BATCH = 500
HISTORY_GLOB = "holdings_history*.parquet"


def history_stream(spark: SparkSession, folder: str, glob: str = HISTORY_GLOB,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The history files of ``folder`` (matching ``glob``) as a stream, in arrival order.

    The schema is taken from the files' footers, so no rows are read to plan the stream.
    """
    if "*" not in glob:
        # One table: a file, or a folder of part files. As a pattern, its path may be either.
        path = f"{folder.rstrip('/')}/{glob[:-1]}[{glob[-1]}]"
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        return reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH).parquet(path)
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
