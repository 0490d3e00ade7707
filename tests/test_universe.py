"""ISIN universe cleaning, request batches, check digits and request manifests."""

from __future__ import annotations

import pytest

from panelspark.operators.checks import DataCheckError
from panelspark.plans import universe as u


def test_load_universe_fixture(spark):
    raw = spark.createDataFrame(
        [(" us0000000011 ", 0), ("US0000000011", 1), ("FI0000000022", 2), (None, 3),
         ("US000000001X", 4), ("US123", 5), ("\tDE000BAY0017 ", 6), ("", 7)],
        "raw_isin string, list_row long")
    got = sorted(tuple(r) for r in u.load_universe(raw).collect())
    assert got == [("DE000BAY0017", 6), ("FI0000000022", 2), ("US0000000011", 0)]


def test_empty_universe_fails(spark):
    raw = spark.createDataFrame([("bad", 0), (None, 1)], "raw_isin string, list_row long")
    with pytest.raises(DataCheckError):
        u.load_universe(raw)


def test_batches_of_twenty(spark):
    isins = spark.createDataFrame([(f"XS{i:09d}0", 100 - i) for i in range(45)],
                                  "isin string, first_row long")
    batches = u.batch_universe_requests(isins).orderBy("batch").collect()
    assert [b.keys for b in batches] == [20, 20, 5]
    flat = [x for b in batches for x in b.isins]
    assert flat == [f"XS{i:09d}0" for i in reversed(range(45))]
    assert batches[0].first_isin == flat[0] and batches[2].last_isin == flat[-1]


def test_manifest_keeps_repeats(spark):
    ids = spark.createDataFrame([("7", 0), ("8", 1), (" 7 ", 2), ("", 3), (None, 4), ("7.0", 5)],
                                "company_id string, list_row long")
    got = [tuple(r) for r in u.report_request_manifest(ids).orderBy("list_row").collect()]
    assert got == [(0, "7", "https://example.com/reports?id=7"),
                   (1, "8", "https://example.com/reports?id=8"),
                   (2, "7", "https://example.com/reports?id=7"),
                   (5, "7.0", "https://example.com/reports?id=7.0")]
