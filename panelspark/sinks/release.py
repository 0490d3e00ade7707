"""Several tables published together, or not at all.

A release is written into a folder of its own. It becomes visible when a small numbered file that names
the folder appears in ``<root>/published``, which takes one rename; readers follow the highest number. Row
and null counts come from the passes that write the tables. If a check on them fails, the folder is
withdrawn and the previous release stays the current one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.sinks.storage import locate, open_input, open_output


def write_counted(df: DataFrame, path: str) -> tuple[int, dict[str, int]]:
    """Write ``df`` as Parquet; (rows, nulls of each column) as counted on the way. An empty map is a null."""
    missing = lambda f: F.col(f"`{f.name}`").isNull() | (F.size(f"`{f.name}`") == 0 if isinstance(f.dataType, T.MapType) else F.lit(False))
    seen = Observation()
    counts = [F.count(F.when(missing(f), 1)).alias(f"nulls_{i}") for i, f in enumerate(df.schema)]
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).write.parquet(path)
    return seen.get["rows"], {f.name: seen.get[f"nulls_{i}"] for i, f in enumerate(df.schema)}


def _published(root: str) -> list[str]:
    system, path = locate(f"{root}/published")
    return sorted(x.path for x in system.get_file_info(fs.FileSelector(path, allow_not_found=True)) if x.path.endswith(".json"))


def current_release(root: str) -> str | None:
    """The folder of the release that readers should use, or None before the first one."""
    known = _published(root)
    if not known:
        return None
    with open_input(f"{root}/published/{known[-1].rpartition('/')[2]}") as file:
        return f"{root}/{json.loads(file.read())['folder']}"


def read_released(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{current_release(root)}/{table}")


def publish_tables(spark: SparkSession, root: str, tables: dict[str, tuple[list[str], Callable[[], DataFrame]]]) -> DataFrame:
    """Write ``tables`` (name to columns and a function that builds it) and publish them if each has rows.

    A table that cannot be built counts as having no rows. Returns one row per table and column:
    table_name, position, column_name, rows, nulls, published.
    """
    folder = f"release-{uuid.uuid4().hex}"
    counted = {}
    for name, (columns, build) in tables.items():
        try:
            counted[name] = write_counted(build().select(*columns), f"{root}/{folder}/{name}")
        except PySparkException:
            counted[name] = 0, {}
    complete = all(rows for rows, _ in counted.values())
    if complete:
        number = len(_published(root)) + 1
        with open_output(f"{root}/{folder}/release.json") as file:
            file.write(json.dumps({"folder": folder, "rows": {name: rows for name, (rows, _) in counted.items()}}).encode())
        system, path = locate(root)
        system.create_dir(f"{path}/published", recursive=True)
        system.move(f"{path}/{folder}/release.json", f"{path}/published/{number:09d}.json")
    else:
        system, path = locate(f"{root}/{folder}")
        if system.get_file_info(path).type == fs.FileType.Directory:
            system.delete_dir(path)
    rows = [(name, i, column, counted[name][0], counted[name][1].get(column, 0), complete)
            for name, (columns, _) in tables.items() for i, column in enumerate(columns)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, rows long, nulls long, published boolean")
