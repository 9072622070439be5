"""Event-time lateness of landed rows, in stored order, as a stream.

For every row, ``max_before`` is the greatest ``fetched_at`` of all rows
stored before it (files by path, rows in file order).  Files can land in any
order, so the stream keeps four narrow columns of every row and lateness is
derived over all of them in stored order.  No task holds a whole file: each
file is cut into ranges of rows, and a row's maximum combines those of
earlier files, of earlier ranges of its file and of earlier rows of its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.dates import utc_hour_start
from folio.streaming.common import file_stream, read_batches, run_available, write_batch

LANDED_DDL = "id string, fetched_at timestamp, _file string, _row bigint"
RANGE_ROWS = 100_000


def with_max_before(landed: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``max_before`` to rows carrying ``_file``, ``_row`` and ``fetched_at``."""
    rows = landed.withColumn("_range", F.floor(F.col("_row") / range_rows))
    ranges = rows.groupBy("_file", "_range").agg(F.max("fetched_at").alias("newest"))
    files = ranges.groupBy("_file").agg(F.max("newest").alias("newest"))

    def earlier(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    files = files.select("_file", F.max("newest").over(earlier(Window.orderBy("_file"))).alias("files_before"))
    ranges = (ranges.withColumn("ranges_before", F.max("newest").over(
                  earlier(Window.partitionBy("_file").orderBy("_range"))))
              .join(files, "_file")
              .select("_file", "_range", F.greatest("files_before", "ranges_before").alias("__before")))
    in_range = F.max("fetched_at").over(earlier(Window.partitionBy("_file", "_range").orderBy("_row")))
    return (rows.withColumn("__in_range", in_range).join(ranges, ["_file", "_range"])
            .withColumn("max_before", F.greatest("__before", "__in_range"))
            .drop("__before", "__in_range", "_range"))


def late_flag(max_before, fetched_at, allowed_seconds: int):
    return F.coalesce(
        F.unix_micros(max_before) - F.unix_micros(fetched_at) > allowed_seconds * 1_000_000,
        F.lit(False))


def _landed(spark: SparkSession, source_folder: str, schema: str, target: str, pattern: str | None,
            files_per_batch: int | None) -> DataFrame:
    """Stream what has landed since the last run into ``target``; return all rows kept there."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("id", "fetched_at", "_file", "_row"), f"{target}/landed", batch_id)

    run_available(file_stream(spark, source_folder, schema, pattern, files_per_batch), keep,
                  f"{target}/checkpoint")
    return read_batches(spark, f"{target}/landed", LANDED_DDL)


def stream_late_rows(spark: SparkSession, source_folder: str, schema: str, target: str,
                     pattern: str | None = None, allowed_seconds: int = 3600,
                     files_per_batch: int | None = None) -> DataFrame:
    """Rows whose ``fetched_at`` is more than ``allowed_seconds`` before ``max_before``."""
    rows = with_max_before(_landed(spark, source_folder, schema, target, pattern, files_per_batch))
    lag = F.floor((F.unix_micros("max_before") - F.unix_micros("fetched_at")) / 1_000_000)
    return (rows.where(late_flag(F.col("max_before"), F.col("fetched_at"), allowed_seconds))
            .select("id", "fetched_at", "max_before", lag.cast("bigint").alias("lag_seconds")))


def stream_arrival_counts(spark: SparkSession, source_folder: str, schema: str, target: str,
                          pattern: str | None = None, allowed_seconds: int = 3600,
                          files_per_batch: int | None = None) -> DataFrame:
    """Hourly windows of ``fetched_at``: rows, distinct ids and late rows.

    Every row counts in its window whenever it arrives.
    """
    rows = with_max_before(_landed(spark, source_folder, schema, target, pattern, files_per_batch))
    late = late_flag(F.col("max_before"), F.col("fetched_at"), allowed_seconds)
    per_id = (rows.groupBy(utc_hour_start(F.col("fetched_at")).alias("window_start"), "id")
              .agg(F.count("*").alias("n"), F.count_if(late).alias("late")))
    return per_id.groupBy("window_start").agg(
        F.sum("n").alias("rows"), F.count("id").alias("distinct_ids"), F.sum("late").alias("late_rows"))
