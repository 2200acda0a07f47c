"""Path helpers for file sources."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single
    local file as a glob that matches only itself (the source lists a folder
    or a glob, never a bare file)."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, in any file system that Spark reads; none if it is missing."""
    target, fs = _file_system(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(target)] if fs.exists(target) else []


def write_at_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers see whole or not at all."""
    target, fs = _file_system(spark, path)
    hidden = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}")
    out = fs.create(hidden, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(hidden, target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder or file.  Callers pass only what they made themselves in the same run."""
    target, fs = _file_system(spark, path)
    fs.delete(target, True)
