"""Jobs that load text files into the tables that all other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.plans.common import output_dir, store
from orchard.sources.tables import table_path
from orchard.sources.text import LAYOUTS, read_labelled, read_text_table


def load_text_tables(spark: SparkSession, text_dir: str, output: str | None = None) -> DataFrame:
    """Write every table found as text in ``<text_dir>/<table>``, and report its rows and nulls by column."""
    out = output_dir(spark, "load_text_tables", output)
    reports = []
    for table in LAYOUTS:
        rows = store(read_text_table(spark, f"{text_dir}/{table}", table), table_path(out, table))
        counts = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.count_if(F.col(name).isNull()).alias("n_null"))
            for name in rows.columns]).alias("columns"))
        reports.append(counts.select(F.lit(table).alias("table_name"), "n_rows", F.explode("columns").alias("c"))
                       .select("table_name", "c.column_name", "n_rows", "c.n_null"))
    return reduce(DataFrame.unionByName, reports)


def load_labelled_text(spark: SparkSession, text_dir: str, output: str | None = None) -> DataFrame:
    """Write the labelled rows of a folder of text files as the table for the covariate-shift jobs."""
    out = output_dir(spark, "load_labelled_text", output)
    return store(read_labelled(spark, text_dir), table_path(out, "labelled_rows"))
