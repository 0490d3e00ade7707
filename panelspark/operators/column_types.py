"""Narrowest types of text columns, and unions of tables whose types differ by file.

Every value adds the kinds of its text to a set, kept as bits: integer, number, date or other text. Sets
are merged with a bitwise or, so one partial aggregate decides on all columns, in whatever order files
come: integer < number < text, date < text, and a column without values is text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.dates import parse_date_text
from panelspark.functions.numbers import NUMBER, parse_number
from panelspark.functions.text import trim_edges

INTEGER, DOUBLE, DATE, TEXT = 1, 2, 4, 8
_WHOLE = r"\A[+-]?[0-9]{1,18}\z"


def kinds(value: Column) -> Column:
    """The bits of a text; null for null and blank ones, which fit any type."""
    text = trim_edges(value)
    return (F.when(F.coalesce(text, F.lit("")) == "", F.lit(None)).when(text.rlike(_WHOLE), INTEGER).when(text.rlike(NUMBER), DOUBLE)
            .when(parse_date_text(value).isNotNull(), DATE).otherwise(TEXT).cast("int"))


def narrowest(bits: Column) -> Column:
    """The type that fits all values with these bits."""
    return (F.when(bits == INTEGER, "bigint").when(bits.isin(DOUBLE, INTEGER | DOUBLE), "double").when(bits == DATE, "date").otherwise("string"))


def typed(value: Column, kind: str) -> Column:
    """A text as a value of one of the types that ``narrowest`` names."""
    if kind == "date":
        return parse_date_text(value).cast("date")
    return {"string": value, "double": parse_number(value), "bigint": F.nullif(trim_edges(value), F.lit("")).cast("bigint")}[kind]


def union_by_name(tables: list[DataFrame]) -> DataFrame:
    """All rows of ``tables`` (text columns), columns by name, each with the narrowest type that fits all.

    Columns that a table lacks are null there. The tables are read twice, once for the types.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    quoted = {c: F.col(f"`{c.replace('`', '``')}`") for c in rows.columns}
    names = rows.agg(*[narrowest(F.bit_or(kinds(c))) for c in quoted.values()]).first()
    return rows.select(*[typed(c, kind).alias(name) for (name, c), kind in zip(quoted.items(), names)])


def field_types(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The narrowest type of each field by ``keys``: keys, column_name, type, filled, files.

    ``rows`` has source_file and a map ``fields`` of texts; filled counts values that are not blank.
    """
    long = rows.select(*keys, "source_file", F.explode("fields").alias("column_name", "value")).withColumn("kind", kinds(F.col("value")))
    return long.groupBy(*keys, "column_name").agg(
        narrowest(F.bit_or("kind")).alias("type"), F.count("kind").alias("filled"), F.count_distinct("source_file").alias("files"))
