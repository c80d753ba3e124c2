"""Landed tables: one Parquet dataset per table name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Scan the current contents of a table by path, in any format Spark reads."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
