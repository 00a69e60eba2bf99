"""Access to the stored tables by name under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder) by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows stored under ``path``, none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a stored table.

    A table stored as a folder is used as is.  A table stored as a single file
    is given as a glob that matches exactly that file, because the stream
    source reads folders or globs, not single files."""
    if "://" in path or os.path.isdir(path):
        return path
    head, name = os.path.split(path.rstrip("/"))
    if not name:
        return path
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
