"""Read a whole Parquet table laid out over many files and subfolders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import types as T


def read_parquet_folder(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Every ``*.parquet`` file under ``path``, at any depth, each read once.

    Subfolders are plain folders, not ``column=value`` partitions, so
    partition discovery is off (``recursiveFileLookup``) and no column is
    invented from a folder name. A folder with no Parquet file raises instead
    of returning an empty table; the check uses the file listing Spark makes
    anyway, not a scan.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet"
    )
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise FileNotFoundError(f"no Parquet file under {path}") from exc
    if not df.inputFiles():
        raise FileNotFoundError(f"no Parquet file under {path}")
    return df
