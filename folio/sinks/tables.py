"""Catalogue tables: replaced as a whole, or written as immutable versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.session import path_exists


def materialize(df: DataFrame, database: str, table: str, location: str | None = None) -> DataFrame:
    """Replace ``database.table`` with ``df`` and return a scan of the written table.

    Creates the database if missing.  The write replaces the table as a
    whole (Parquet, overwrite), so a rerun gives the same rows.
    """
    spark = df.sparkSession
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})
    name = f"`{database}`.`{table}`"
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once to ``folder`` (Parquet) and return a scan of it.

    If a complete copy is already there (a restarted run) it is reused, so
    values drawn while computing ``df`` (such as minted ids) are fixed once.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def read_version(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)
