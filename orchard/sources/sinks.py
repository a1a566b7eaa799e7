"""Writers: headerless delimited text and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_lines(df: DataFrame, sep: str = "\t", array_sep: str = ",") -> DataFrame:
    """One text column ``line``: the row's fields joined by ``sep``.

    Nulls become empty fields (so columns never shift) and arrays are joined by
    ``array_sep``.
    """
    fields = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if field.dataType.typeName() == "array":
            col = F.array_join(col, array_sep)
        fields.append(F.coalesce(col.cast("string"), F.lit("")))
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists",
                    single_file: bool = False, order_by: Sequence[str | Column] | None = None) -> None:
    """Write ``df`` as headerless ``sep``-separated text.

    ``mode`` is ``errorifexists`` (the default: fail when the folder exists) or
    ``overwrite``. ``single_file`` writes one part file, ordered by ``order_by``
    when given; it is meant for small, final results such as top-k lists.
    """
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
    elif order_by:
        df = df.orderBy(*order_by)
    to_lines(df, sep).write.mode(mode).text(path)


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                single_file: bool = False, order_by: Sequence[str | Column] | None = None) -> None:
    """Write a DataFrame with one string column ``line`` as text."""
    if single_file:
        lines = lines.repartition(1)
        if order_by:
            lines = lines.sortWithinPartitions(*order_by)
    lines.select("line").write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading the written table cuts the lineage: later actions scan the stored
    result instead of recomputing it.
    """
    df.write.mode(mode).parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path)
