"""Declared schemas of the Parquet tables the jobs read, and a strict loader.

Tables are read with their declared schema, so a job never infers types from
data, and a missing input fails the job at planning time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "adjacency": T.StructType([
        T.StructField("user_id", T.LongType(), False),
        T.StructField("friends", T.ArrayType(T.LongType()), True),
    ]),
    "profiles": T.StructType([
        T.StructField("user_id", T.LongType(), False),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("zip_code", T.StringType(), True),
        T.StructField("birth_date", T.StringType(), True),
    ]),
    "businesses": T.StructType([
        T.StructField("business_id", T.StringType(), False),
        T.StructField("address", T.StringType(), True),
        T.StructField("categories", T.StringType(), True),
    ]),
    "reviews": T.StructType([
        T.StructField("review_id", T.StringType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("business_id", T.StringType(), False),
        T.StructField("stars", T.DoubleType(), True),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.IntegerType(), False),
        T.StructField("item_id", T.IntegerType(), False),
        T.StructField("rating", T.FloatType(), False),
        T.StructField("ts", T.LongType(), False),
    ]),
    "movies": T.StructType([
        T.StructField("item_id", T.LongType(), False),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
    ]),
    "item_vectors": T.StructType([
        T.StructField("item_id", T.LongType(), False),
        T.StructField("features", T.ArrayType(T.DoubleType()), True),
    ]),
    "labelled_rows": T.StructType([
        T.StructField("row_id", T.LongType(), False),
        T.StructField("set_id", T.IntegerType(), False),
        T.StructField("sample", T.StringType(), False),
        T.StructField("features", T.ArrayType(T.DoubleType()), True),
        T.StructField("class_name", T.StringType(), True),
    ]),
    "posts": T.StructType([
        T.StructField("post_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("lang", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
    ]),
    "lexicon": T.StructType([
        T.StructField("token", T.StringType(), False),
        T.StructField("weight", T.IntegerType(), False),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Raises an ``AnalysisException`` when the input does not exist.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
