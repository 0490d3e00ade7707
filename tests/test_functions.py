"""Column functions: trimming, numbers, years, dates, ISINs, labels and decimal rendering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelspark.functions import (clean_label, filename_token, isin_check_digit, parse_date_text,
                                  parse_number, parse_year,
                                  trim_edges)
from panelspark.plans.year_panel import plain_decimal


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_edges_removes_unicode_spaces(spark):
    got = one_col(spark, [" a ", "\tb ", "　c\n", None, "  "], trim_edges)
    assert got == ["a", "b", "c", None, ""]


def test_clean_label_collapses_whitespace(spark):
    got = one_col(spark, ["Company\nName", "  Year \n", None, "a  \t b"], clean_label)
    assert got == ["Company Name", "Year", "", "a b"]


def test_parse_number_accepts_plain_decimals_only(spark):
    values = ["1", " 2.5 ", "-3", "+4.", ".5", "1.2E+04", "12.0", "1,234", "NaN", "inf", "n.a.",
              "", None, "1d", "1e999", "0x10"]
    got = one_col(spark, values, parse_number)
    assert got == [1.0, 2.5, -3.0, 4.0, 0.5, 12000.0, 12.0, None, None, None, None, None, None,
                   None, None, None]


def test_parse_year_range_and_integer_text(spark):
    got = one_col(spark, ["2000", " 2024 ", "2000.0", "1999", "2025", "+2001", "x"], parse_year)
    assert got == [2000, 2024, None, None, None, 2001, None]


def test_parse_date_text_layouts(spark):
    values = ["2019-02-03", " 2019-02-03 10:11:12 ", "1/2/2019", "01/12/2019", "Jan-05-2019",
              "jan-05-2019", "Jan-5-2019", "2019-02-30", "Feb-29-2019", "n.a.", None,
              "2019-2-3", "13/1/2019"]
    got = one_col(spark, values, parse_date_text)
    d = dt.datetime
    assert got == [d(2019, 2, 3), d(2019, 2, 3, 10, 11, 12), d(2019, 1, 2), d(2019, 1, 12),
                   d(2019, 1, 5), None, None, None, None, None, None, None, None]


def test_parse_date_text_sixtieth_second(spark):
    got = one_col(spark, ["2019-12-31 23:59:60", "2019-12-31 23:60:60", "2019-12-31 23:59:61"], parse_date_text)
    assert got == [dt.datetime(2020, 1, 1), None, None]


def test_isin_check_digit_known_codes(spark):
    # Published ISINs with their check digits, and one with a changed last digit.
    got = one_col(spark, ["US0378331005", "DE000BAY0017", "GB0002634946", "US0378331006"],
                  lambda c: isin_check_digit(c))
    assert got == [5, 7, 6, 5]


def test_filename_token_keeps_extension(spark):
    got = one_col(spark, ["in/1_Acme_2020.xlsx", "in/2_Borg.xlsx", "in/Solo.xlsx",
                          "a/b/3_Big_Co_2019.XLSX"], filename_token)
    assert got == ["Acme", "Borg.xlsx", None, "Big"]


def test_plain_decimal_rendering(spark):
    values = [10000000.0, 2.5, 0.0001, -3.0, 0.0, 1e25, 123.456, -0.5, 1.5e-7]
    got = one_col(spark, values, plain_decimal, "double")
    assert got == ["10000000", "2.5", "0.0001", "-3", "0", "1" + "0" * 25, "123.456", "-0.5",
                   "0.00000015"]
    for text, v in zip(got, values):
        assert float(text) == v
