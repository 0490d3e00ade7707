"""Folders of workbooks as cell tables, decoded in parallel on executors.

``binaryFile`` lists the folder and packs files into partitions of about
``spark.sql.files.maxPartitionBytes``; ``mapInPandas`` decodes each file where it lands. A
workbook cannot be split, so parallelism is per file. Lock files (``~$`` names) and files that
are not valid workbooks are skipped without failing the job.
"""

from __future__ import annotations

import zipfile
import xml.etree.ElementTree as ET
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.text import base_name
from panelspark.session import ship_package

CELL_SCHEMA = "_file string, _sheet string, _sheet_pos int, _row bigint, cells array<string>"
# Matches .xlsx in any letter case; binaryFile's glob is case-sensitive.
XLSX_GLOB = "*.[xX][lL][sS][xX]"


def _relative(path: str, root: str) -> str:
    p = unquote(path)
    for prefix in (root, "file:" + root, "file://" + root):
        if p.startswith(prefix):
            return p[len(prefix):].lstrip("/")
    return p


def _decoder(root: str):
    from panelspark.sources.xlsx_reader import read_workbook

    def decode(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                name = _relative(path, root)
                try:
                    decoded = list(read_workbook(bytes(content)))
                except (zipfile.BadZipFile, ET.ParseError, KeyError, ValueError, OSError):
                    # Not a readable workbook (for example a lock file): skip the file.
                    continue
                out.extend((name, sheet, pos, row, cells) for sheet, pos, row, cells in decoded)
            yield pd.DataFrame(out, columns=["_file", "_sheet", "_sheet_pos", "_row", "cells"])
    return decode


def list_workbooks(spark: SparkSession, folder: str, glob: str = XLSX_GLOB) -> DataFrame:
    """Workbook files under ``folder`` (recursively): path, length; lock files excluded."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return files.where(~base_name("path").startswith("~$"))


def decode_workbooks(spark: SparkSession, folder: str, glob: str = XLSX_GLOB) -> DataFrame:
    """Cell table of every workbook under ``folder``: one row per stored row with a cell.

    ``_file`` is the path relative to ``folder``; ``_row`` is the row number written in the
    sheet, so blank rows keep their place.
    """
    ship_package(spark)
    root = folder[len("file:"):] if folder.startswith("file:") else folder
    root = root.rstrip("/") + "/"
    files = list_workbooks(spark, folder, glob).select("path", "content")
    return files.mapInPandas(_decoder(root), CELL_SCHEMA).select(
        "_file", "_sheet", "_sheet_pos", "_row", F.col("cells"))
