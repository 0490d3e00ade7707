"""Workbooks as a Spark data source: cell tables are read from and written to folders of .xlsx files.

``spark.read.format("workbooks").load(folder)`` gives one row per stored worksheet row. Filters on
``_file``, ``_sheet`` and ``_sheet_pos`` are pushed down: files and sheets that they exclude are not
parsed.
Writing a cell table makes one workbook for each ``_file``.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from panelspark.session import ship_package
from panelspark.sinks.staging import StagedWriter
from panelspark.sinks.storage import locate
from panelspark.sinks.xlsx_writer import WorkbookStream
from panelspark.sources.xlsx_reader import read_workbook

CELL_SCHEMA = "_file string, _sheet string, _sheet_pos int, _row bigint, cells array<string>"
_ARROW = pa.schema([("_file", pa.string()), ("_sheet", pa.string()), ("_sheet_pos", pa.int32()), ("_row", pa.int64()),
                    ("cells", pa.list_(pa.string()))])
# Decoding takes seconds for each megabyte, so only small workbooks share a task.
PARTITION_BYTES = 1 << 20
BATCH_ROWS = 5_000


@dataclass
class Workbooks(InputPartition):
    """(path, name within the folder) of the workbooks that one task reads."""
    files: list[tuple[str, str]]


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder
        self.allowed: dict[str, list[set]] = {"_file": [], "_sheet": [], "_sheet_pos": []}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in self.allowed:
                self.allowed[column].append({f.value} if isinstance(f, EqualTo) else set(f.value))
            else:
                yield f

    def _passes(self, column: str, value) -> bool:
        return all(value in values for values in self.allowed[column])

    def partitions(self) -> list[Workbooks]:
        system, root = locate(self.folder)
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        parts, size = [Workbooks([])], 0
        for info in sorted(found, key=lambda x: x.path):
            name = info.path[len(root.rstrip("/")):].lstrip("/")
            if info.is_file and name.lower().endswith(".xlsx") and not info.base_name.startswith("~$") and self._passes("_file", name):
                if size + info.size > PARTITION_BYTES and parts[-1].files:
                    parts.append(Workbooks([]))
                    size = 0
                parts[-1].files.append((info.path, name))
                size += info.size
        return parts

    def read(self, partition: Workbooks) -> Iterator[pa.RecordBatch]:
        system, _ = locate(self.folder)
        wanted = lambda sheet, pos: self._passes("_sheet", sheet) and self._passes("_sheet_pos", pos)
        rows: list[tuple] = []
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
        for path, name in partition.files:
            with system.open_input_file(path) as source:
                data = source.read()
            try:
                for row in read_workbook(data, wanted):
                    rows.append((name, *row))
                    if len(rows) == BATCH_ROWS:
                        yield table()
                        rows.clear()
            except (zipfile.BadZipFile, ET.ParseError, KeyError, ValueError):
                continue  # not a readable workbook
        if rows:
            yield table()


class _CellSheets:
    """Puts the rows of a cell table into a workbook."""

    def __init__(self, stream):
        self.book, self.sheet = WorkbookStream(stream), None

    def write(self, batch: pa.RecordBatch) -> None:
        columns = [batch.column(c).to_pylist() for c in ("_sheet_pos", "_sheet", "_row", "cells")]
        numbers = batch.column("numbers").to_pylist() if "numbers" in batch.schema.names else [None] * batch.num_rows
        for pos, sheet, row, cells, kinds in zip(*columns, numbers):
            if (pos, sheet) != self.sheet:
                self.sheet = (pos, sheet)
                self.book.begin_sheet(sheet)
            cells = [c or None for c in cells or []]
            for i, is_number in enumerate(kinds or []):
                if is_number and cells[i] is not None:
                    number = float(cells[i])
                    cells[i] = int(number) if number.is_integer() and abs(number) < 1e15 else number
            self.book.row(row, cells)

    def close(self) -> None:
        self.book.close()


class WorkbookWriter(StagedWriter):
    def begin(self, stream, first: pa.RecordBatch) -> _CellSheets:
        return _CellSheets(stream)


class WorkbookSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> str:
        return CELL_SCHEMA

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``workbooks`` format known to a session, and let Spark hand its filters to Python sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WorkbookSource)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cell table of all workbooks under ``folder``."""
    register(spark)
    return spark.read.format("workbooks").load(folder)


def write_cells(cells: DataFrame, folder: str) -> None:
    """Write a cell table as workbooks: one file for each ``_file``, a relative name under ``folder``.

    Sheets come in the order of ``_sheet_pos``. A row without cells only makes sure that its sheet
    exists. Null and empty cells are not stored. An optional column ``numbers array<boolean>`` tells
    which cells hold numbers; the others are text. All files appear together when the last is complete.
    """
    register(cells.sparkSession)
    (cells.repartition("_file").sortWithinPartitions("_file", "_sheet_pos", "_row")
     .write.format("workbooks").mode("append").save(folder))
