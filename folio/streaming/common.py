"""Shared pieces of the streaming jobs: sources, batch folders and runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import path_exists, read_marker, write_marker


def file_stream(spark: SparkSession, folder: str, schema: str, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally those matching ``pattern``).

    Adds ``_file`` and ``_row`` (the file's path and the row's index in it),
    which give the stored order of rows.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(folder)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_row", F.col("_metadata.row_index")))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:010d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's output, replacing a partial copy from an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every batch folder below ``root`` (empty if none yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).drop("batch")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_value(spark: SparkSession, path: str) -> str | None:
    text = read_marker(spark, path)
    return text.strip() if text is not None else None


def write_value(spark: SparkSession, path: str, value: str) -> None:
    write_marker(spark, path, value)
