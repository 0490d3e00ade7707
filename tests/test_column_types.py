"""The narrowest types of text columns, whatever the order of the files."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

from panelspark.operators.column_types import field_types, union_by_name


def test_union_gives_each_column_a_type_that_fits_all_files(spark):
    one = spark.createDataFrame([("1", "2020-01-31", "7", "", "x"), ("-20", None, " 8 ", None, "1")], "a string, `b.c` string, d string, e string, f string")
    two = spark.createDataFrame([("1/5/2021", "2.5", "2020-01-01")], "`b.c` string, d string, f string")
    three = spark.createDataFrame([("9", "n.a.")], "a string, g string")
    for tables in permutations([one, two, three]):
        rows = union_by_name(list(tables))
        assert dict(rows.dtypes) == {"a": "bigint", "b.c": "date", "d": "double", "e": "string", "f": "string", "g": "string"}
        got = {tuple(r[c] for c in ("a", "b.c", "d", "f", "g")) for r in rows.collect()}
        assert got == {(1, dt.date(2020, 1, 31), 7.0, "x", None), (-20, None, 8.0, "1", None), (None, dt.date(2021, 1, 5), 2.5, "2020-01-01", None),
                       (9, None, None, None, "n.a.")}


def test_field_types(spark):
    rows = spark.createDataFrame([("s", "f1", {"n": "1", "t": None, "m": "2020-01-01"}), ("s", "f2", {"n": "1e3", "t": " ", "m": "5"}), ("s", "f2", None)],
                                 "sheet string, source_file string, fields map<string,string>")
    got = {tuple(r) for r in field_types(rows, ["sheet"]).collect()}
    assert got == {("s", "n", "double", 2, 2), ("s", "t", "string", 0, 2), ("s", "m", "string", 2, 2)}
