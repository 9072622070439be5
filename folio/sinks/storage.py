"""Storage that executors write to directly, named by the session's own file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Hadoop's scheme for a store, and the one that Arrow knows it by.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3",
                 "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; without one it belongs to the session's default file system.

    Raises ``ValueError`` for a store that executors could not write to, before any work is done.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(hpath).toString()
    scheme, rest = uri.split(":", 1)
    if scheme not in ARROW_SCHEMES:
        raise ValueError(f"documents cannot be written to {scheme!r} storage: {path}")
    return "file://" + rest if scheme == "file" and not rest.startswith("//") else uri


def arrow_filesystem(uri: str):
    """Arrow's file system for a full URI, and the path within it."""
    from pyarrow import fs as pafs

    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{rest}")
