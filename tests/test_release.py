"""Releases that appear as a whole, and the regression against a plain least-squares fit."""

from __future__ import annotations

import os

import numpy as np
from panelspark.sinks.release import current_release, publish_tables, read_released


def test_a_release_is_published_whole_or_not_at_all(spark, scratch):
    good = spark.sql("SELECT * FROM VALUES (1, map('a', 1)), (NULL, map()), (3, NULL) AS t(n, m)")
    other = spark.range(5).withColumnRenamed("id", "n")
    out = publish_tables(spark, scratch, {"one": (["n", "m"], lambda: good), "two": (["n"], lambda: other)})
    assert sorted(tuple(r) for r in out.collect()) == [("one", 0, "n", 3, 1, True), ("one", 1, "m", 3, 2, True), ("two", 0, "n", 5, 0, True)]
    first = current_release(scratch)
    for bad in (lambda: other.limit(0), lambda: other.where("n < 0"), lambda: spark.table("no_such_table"), lambda: other.selectExpr("raise_error('x') AS n")):
        out = publish_tables(spark, scratch, {"one": (["n", "m"], lambda: good), "two": (["n"], bad)})
        assert [(r.rows, r.published) for r in out.orderBy("table_name", "position").collect()] == [(3, False), (3, False), (0, False)]
        assert current_release(scratch) == first and read_released(spark, scratch, "two").count() == 5
    assert len(os.listdir(scratch)) == 2  # the release and the list of releases
    publish_tables(spark, scratch, {"two": (["n"], lambda: other.limit(2))})
    assert current_release(scratch) != first and read_released(spark, scratch, "two").count() == 2


def fitted(rows):
    """(coefficient, clustered error) by least squares on all dummies."""
    isins, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x, y = (np.log([r[i] for r in rows]) for i in (2, 3))
    dummies = np.array([[r[0] == i for i in isins] + [r[1] == t for t in years] for r in rows], float)
    clean = lambda v: v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0]
    x, y = clean(x), clean(y)
    slope = (x @ y) / (x @ x)
    parts = [sum(a * b for a, b, r in zip(x, y - slope * x, rows) if r[0] == i) for i in isins]
    return slope, np.sqrt(np.sum(np.square(parts))) / (x @ x)
