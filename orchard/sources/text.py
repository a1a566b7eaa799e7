"""Readers for headerless delimited text files and for files of labelled numeric rows.

A file is scanned as lines and parsed with column expressions. Blank lines are skipped. A line
with a wrong number of fields, or with a field that is not of its type, fails the job, and the
message holds the line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.sources.tables import SCHEMAS

#: Separator of the fields of each table's lines, and that of the elements of its last field.
LAYOUTS = {"adjacency": ("\t", ","), "profiles": (",", None), "businesses": ("::", None), "reviews": ("::", None),
           "ratings": ("::", None), "movies": ("::", None), "item_vectors": (" ", " ")}
WHOLE = r"^[+-]?[0-9]+$"
REAL = r"^[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?|Infinity|NaN)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank lines of a text file or folder, as column ``value``."""
    return spark.read.text(path).where(F.col("value").rlike(r"\S"))


def _typed(field: Column, kind: T.DataType, line: Column) -> Column:
    """``field`` as ``kind``, null if empty; text stays as it is."""
    if isinstance(kind, T.StringType):
        return F.when(field != "", field)
    pattern = REAL if isinstance(kind, (T.DoubleType, T.FloatType)) else WHOLE
    value = F.when(field.rlike(pattern), field.try_cast(kind))
    wrong = F.raise_error(F.concat(F.lit(f"no {kind.simpleString()} in line: "), line)).cast(kind)
    return F.when(field != "", F.coalesce(value, wrong))


def read_text_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table from text in its layout, with its declared columns; empty fields and absent lists are null."""
    sep, inner = LAYOUTS[table]
    columns, line = SCHEMAS[table].fields, F.col("value")
    # A list is all that follows the first separator.
    parts = F.split(line, re.escape(sep), 2 if inner else -1)
    complete = F.size(parts) <= 2 if inner else F.size(parts) == len(columns)
    rows = read_lines(spark, path).select("value", F.when(complete, parts).otherwise(
        F.raise_error(F.concat(F.lit(f"wrong number of fields in {table} line: "), line))).alias("parts"))
    found = []
    for i, column in enumerate(columns):
        field = F.get("parts", i)
        if isinstance(column.dataType, T.ArrayType):
            kind = column.dataType.elementType
            elements = F.split(field, re.escape(inner), -1)
            value = F.when(field != "", F.transform(elements, lambda part: _typed(part, kind, line)))
        else:
            value = _typed(field, column.dataType, line)
        found.append(value.alias(column.name))
    return rows.select(*found)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Labelled rows from the folders ``set_id=<number>/sample=<train or test>`` below ``path``.

    Lines with an at-sign are headers. The last field of any other line is its class, the fields
    before it are numbers. Equal lines stay separate rows: ``row_id`` is unique, but it is only
    fixed once the rows are written.
    """
    line = F.col("value")
    parts = F.split(line, ",", -1)
    numbers = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.coalesce(
        _typed(part, T.DoubleType(), line), F.raise_error(F.concat(F.lit("empty number in line: "), line)).cast("double")))
    return read_lines(spark, path).where(~line.contains("@")).select(
        F.monotonically_increasing_id().alias("row_id"), F.col("set_id").cast("int").alias("set_id"),
        F.col("sample").cast("string").alias("sample"), numbers.alias("features"),
        F.element_at(parts, -1).alias("class_name"))
