"""Bulk-data manifests read as a stream: an event per new dump version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.sources.api import manifest_entries
from folio.streaming.common import file_stream, read_batches, run_available, write_batch

OBSERVATIONS_DDL = ("type string, updated_at string, download_uri string, response_id bigint, "
                    "fetched_at timestamp, pos int")


def stream_manifest_changes(spark: SparkSession, source_folder: str, schema: str, target: str,
                            pattern: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """One event per observation whose ``updated_at`` differs from the previous one of its type.

    Each micro-batch appends its manifest observations; because responses
    may land out of order, changes are derived over all observations in
    ``(fetched_at, response_id, pos)`` order per type.  Manifests are
    small and one per day, so the per-type window is small.
    """
    stream = file_stream(spark, source_folder, schema, pattern, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = manifest_entries(batch).where(F.col("type").isNotNull())
        write_batch(entries.select("type", "updated_at", "download_uri", "response_id",
                                   "fetched_at", "pos"), f"{target}/observations", batch_id)

    run_available(stream, handle, f"{target}/checkpoint")
    obs = read_batches(spark, f"{target}/observations", OBSERVATIONS_DDL)
    order = Window.partitionBy("type").orderBy("fetched_at", "response_id", "pos")
    previous = F.lag("updated_at").over(order)
    first = F.row_number().over(order) == 1
    return (obs.withColumn("__changed", first | ~F.col("updated_at").eqNullSafe(previous))
            .where("__changed")
            .select("type", "updated_at", "download_uri", "response_id", "fetched_at"))
