"""The only source of a build: Parquet files read with the schema they carry."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class SourceError(ValueError):
    """Raised when a path holds no readable Parquet."""


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or a folder of Parquet files with its own schema, unchanged.

    Nothing is inferred from values; rows, nulls and repeats arrive as stored.  A path with
    no readable Parquet fails with the path named.
    """
    try:
        df = spark.read.parquet(path)
        if not df.columns:
            raise SourceError(f"no readable Parquet at {path}")
        return df
    except AnalysisException as exc:
        raise SourceError(f"no readable Parquet at {path}: {exc.getMessage() if hasattr(exc, 'getMessage') else exc}") from exc


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One named table of a folder of tables, ``<base>/<name>.parquet``."""
    return scan_parquet(spark, f"{base.rstrip('/')}/{name}.parquet")
