"""Streaming jobs over the landed tables of a catalogue folder.

Each job streams one table's Parquet files, whether the table is one file or
a folder of them, and returns the table it maintains once everything
available is processed.  A job given the ``target`` folder of an earlier run
goes on where that run stopped; without one it starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.schemas import (API_RESPONSES_DDL, FEED_CARDS_DDL, FEED_SETS_DDL,
                           SCRAPED_PAGES_DDL)
from folio.session import is_folder, new_run_dir
from folio.sources.tables import table_path
from folio.streaming.lateness import stream_arrival_counts as _arrivals
from folio.streaming.lateness import stream_late_rows as _late
from folio.streaming.manifests import stream_manifest_changes as _manifests
from folio.streaming.scraped import stream_scraped_rows as _scraped
from folio.streaming.upserts import upsert_latest


def _source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str]:
    """Folder to stream and the names of the table's files in it."""
    path = table_path(tables_dir, table)
    if is_folder(spark, path):
        return path, "*.parquet"
    return tables_dir, f"{table}.parquet"


def stream_card_upserts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current-state cards kept up to date from the landed card stream."""
    folder, pattern = _source(spark, tables_dir, "feed_cards")
    return upsert_latest(spark, folder, FEED_CARDS_DDL,
                         target or new_run_dir(spark, "stream_card_upserts"), pattern=pattern)


def stream_set_upserts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current-state sets kept up to date from the landed set stream."""
    folder, pattern = _source(spark, tables_dir, "feed_sets")
    return upsert_latest(spark, folder, FEED_SETS_DDL,
                         target or new_run_dir(spark, "stream_set_upserts"), pattern=pattern)


def stream_arrival_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Hourly landed-row counts of the card stream, late rows included."""
    folder, pattern = _source(spark, tables_dir, "feed_cards")
    return _arrivals(spark, folder, FEED_CARDS_DDL,
                     target or new_run_dir(spark, "stream_arrival_counts"), pattern=pattern)


def stream_late_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Card rows that landed more than an hour behind the feed's watermark."""
    folder, pattern = _source(spark, tables_dir, "feed_cards")
    return _late(spark, folder, FEED_CARDS_DDL, target or new_run_dir(spark, "stream_late_rows"),
                 pattern=pattern)


def stream_manifest_changes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """New dump versions announced by the streamed bulk-data manifests."""
    folder, pattern = _source(spark, tables_dir, "api_responses")
    return _manifests(spark, folder, API_RESPONSES_DDL,
                      target or new_run_dir(spark, "stream_manifest_changes"),
                      pattern=pattern)


def stream_scraped_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The raw scraped-cards table kept current from the streamed page fetches."""
    folder, pattern = _source(spark, tables_dir, "scraped_pages")
    return _scraped(spark, folder, SCRAPED_PAGES_DDL,
                    target or new_run_dir(spark, "stream_scraped_rows"), pattern=pattern)
