"""Folders that appear whole and once, for tables with several writers or readers at work.

A writer stores its rows in a staging folder, which readers skip, and then renames it to
its final place.  Of several writers that want the same place, one succeeds.  This needs a
file system with atomic renames, such as HDFS or a local disk."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm, jvm.org.apache.hadoop.fs.Path(path), spark.sparkContext._jsc.hadoopConfiguration()


def exists(spark: SparkSession, path: str) -> bool:
    _, target, conf = _hadoop(spark, path)
    return target.getFileSystem(conf).exists(target)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    _, target, conf = _hadoop(spark, path)
    files = target.getFileSystem(conf)
    if not files.exists(target):
        return []
    return [f.getPath().getName() for f in files.listStatus(target) if f.isDirectory()]


def _move(spark: SparkSession, staged: str, final: str) -> bool:
    """Rename a folder unless the new name is taken; of several calls for one name, one succeeds."""
    jvm, target, conf = _hadoop(spark, final)
    source = jvm.org.apache.hadoop.fs.Path(staged)
    files = target.getFileSystem(conf)
    files.mkdirs(target.getParent())
    if files.getUri().getScheme() == "file":
        try:  # fails if there is a folder with files of that name
            os.rename(source.toUri().getPath(), target.toUri().getPath())
            return True
        except OSError:
            if files.exists(target):
                return False
            raise
    option = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.NONE
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(source, target, options)
        return True
    except Exception:
        if files.exists(target):
            return False
        raise


def publish(rows: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Store ``rows`` as the folder ``name`` under ``root``; False if it is there already, which leaves it as it is."""
    spark, final = rows.sparkSession, os.path.join(root, name)
    if exists(spark, final):
        return False
    staged = os.path.join(root, "_staging", uuid.uuid4().hex)
    rows.write.partitionBy(*partition_by).parquet(staged)
    return _move(spark, staged, final)
