"""Helpers shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.session import run_dir
from orchard.sources.sinks import write_table


def output_dir(spark: SparkSession, job: str, output: str | None) -> str:
    """The job's output folder: the one given, or a fresh folder under the shared
    checkpoint folder."""
    return output.rstrip("/") if output else run_dir(spark, job)


def store(result: DataFrame, path: str) -> DataFrame:
    """Persist a result as Parquet and return it read back (lineage cut at the write)."""
    return write_table(result, path)
