"""Writes that fail midway, and workbooks read as a source with pushed filters."""

from __future__ import annotations

import os
import zipfile

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from panelspark.sinks.xlsx_writer import write_workbook
from panelspark.sources.workbook_source import WorkbookWriter, read_cells, write_cells
from conftest import cell_table


def files_in(folder):
    return sorted(os.path.relpath(os.path.join(base, f), folder) for base, _, names in os.walk(folder) for f in names)


def failing(cells, attempts):
    """``cells`` with a step that fails in its first ``attempts`` tries, after some rows have gone through."""
    @F.pandas_udf("string")
    def check(rows: pd.Series) -> pd.Series:
        if "row 1500" in set(rows) and TaskContext.get().attemptNumber() < attempts:
            raise RuntimeError("an executor is lost")
        return rows
    return cells.withColumn("cells", F.array(check(F.col("cells")[0])))


def many_cells(spark):
    return spark.range(2000).select(
        F.format_string("%d/book.xlsx", F.col("id") % 3).alias("_file"), F.lit("Data").alias("_sheet"), F.lit(0).alias("_sheet_pos"),
        F.col("id").alias("_row"), F.array(F.format_string("row %d", "id")).alias("cells"))


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def staged_write(cells, folder):
    """Rows pass the failing step inside the tasks that write."""
    rows = cells.repartition("_file").sortWithinPartitions("_file", "_row")
    write_cells(cells.limit(0), folder)  # registers the format
    return lambda attempts: failing(rows, attempts).write.format("workbooks").mode("append").save(folder)


def test_a_task_that_fails_once_leaves_whole_files_only(spark, scratch, small_batches):
    staged_write(many_cells(spark), scratch)(1)
    assert files_in(scratch) == ["0/book.xlsx", "1/book.xlsx", "2/book.xlsx"]
    assert read_cells(spark, scratch).count() == 2000


def test_a_failed_write_leaves_no_file(spark, scratch, small_batches):
    with pytest.raises(Exception, match="an executor is lost"):
        staged_write(many_cells(spark), scratch)(2)
    assert files_in(scratch) == [] and os.listdir(scratch) == []


def test_file_names_stay_within_the_folder(spark, scratch):
    with pytest.raises(Exception, match="is not a file name within"):
        write_cells(cell_table(spark, {("../x.xlsx", "Data", 0): [["a"]]}), scratch)


def test_commit_rejects_a_file_from_two_tasks(spark, scratch):
    writer = WorkbookWriter({"path": scratch})
    batch = cell_table(spark, {("x.xlsx", "Data", 0): [["a"]]}).toArrow().to_batches()
    with pytest.raises(ValueError, match="not together in one task"):
        writer.commit([writer.write(iter(batch)), writer.write(iter(batch))])
    assert files_in(scratch) == []


def test_filters_keep_other_sheets_unparsed(spark, scratch):
    path = f"{scratch}/a/one.xlsx"
    write_workbook(path, [("Broken", [(0, ["x"])]), ("Data", [(0, ["é"]), (4, [None, "b"])])])
    with zipfile.ZipFile(path) as book:
        parts = {n: book.read(n) for n in book.namelist()}
    parts["xl/worksheets/sheet1.xml"] = b"<made up to fail when parsed"
    with zipfile.ZipFile(path, "w") as book:
        for name, content in parts.items():
            book.writestr(name, content)
    write_workbook(f"{scratch}/two.xlsx", [("Data", [(0, ["c"])])])
    cells = read_cells(spark, scratch)
    data = sorted(tuple(r) for r in cells.where("_sheet = 'Data'").collect())
    assert data == [("a/one.xlsx", "Data", 1, 0, ["é"]), ("a/one.xlsx", "Data", 1, 4, [None, "b"]), ("two.xlsx", "Data", 0, 0, ["c"])]
    assert cells.where("_file = 'two.xlsx' AND _row = 0").count() == 1
    assert cells.where("_sheet_pos IN (1, 2) AND _row > 0").count() == 1


def test_large_workbooks_are_read_by_a_task_each(tmp_path):
    from panelspark.sources.workbook_source import WorkbookReader
    # Made-up contents: only the files' sizes count here.
    for name, size in (("a.xlsx", 1000), ("b.xlsx", 1000), ("c.xlsx", 3_000_000), ("d.xlsx", 3_000_000)):
        (tmp_path / name).write_bytes(b"x" * size)
    parts = WorkbookReader(str(tmp_path)).partitions()
    assert [[name for _, name in p.files] for p in parts] == [["a.xlsx", "b.xlsx"], ["c.xlsx"], ["d.xlsx"]]
