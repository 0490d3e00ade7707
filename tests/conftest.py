"""Shared fixtures: one local Spark session and the folder holding the scale-factor tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from panelspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A task may fail once before its job does.
    session = build_session(master="local[4, 2]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="panelspark-test-")


CELL_SCHEMA = "_file string, _sheet string, _sheet_pos int, _row bigint, cells array<string>"


def cell_table(spark, sheets):
    """Cell rows from {(file, sheet, sheet_pos): [cells of row 0, row 1, ...]} (None skips a row)."""
    rows = []
    for (file, sheet, pos), grid in sheets.items():
        for r, cells in enumerate(grid):
            if cells is not None:
                rows.append((file, sheet, pos, r, cells))
    return spark.createDataFrame(rows, CELL_SCHEMA)
