"""Staging: reconcile the feed with the last snapshot so ids survive.

The previous side is read from the published snapshot documents; the
upstream side is the feed, either every landed row (``reconcile_*``) or
its current state (``stage_*``).  Staged tables are written once per run
as immutable versions, which fixes every minted id for all later readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import upper_code
from folio.operators.identity import (CARD_COLUMNS, SET_COLUMNS, assert_unique_previous,
                                      conform_cards, conform_sets, mint_id, reconcile)
from folio.plans.feeds import latest_cards, latest_sets
from folio.session import new_run_dir
from folio.sinks.tables import write_version
from folio.sources.snapshots import snapshot_children, snapshot_parents
from folio.sources.tables import read_table

STATUSES = ["kept", "new", "removed"]


def snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_files", ["path", "body"])


def previous_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set fields of every readable snapshot document."""
    return snapshot_parents(snapshot_files(spark, tables_dir))


def previous_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card entry of every readable snapshot document, with its path."""
    return snapshot_children(snapshot_files(spark, tables_dir))


def reconcile_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous sets matched with every landed set row; repeats multiply."""
    prev = previous_sets(spark, tables_dir).select("id", "source_id")
    upstream = conform_sets(read_table(spark, tables_dir, "feed_sets", ["id", "code", "name"]))
    return reconcile(prev, upstream, SET_COLUMNS)


def reconcile_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous cards matched with every landed card row; repeats multiply."""
    prev = previous_cards(spark, tables_dir).select("id", "source_id")
    upstream = conform_cards(read_table(spark, tables_dir, "feed_cards",
                                        ["id", "set", "collector_number", "name"]))
    return reconcile(prev, upstream, CARD_COLUMNS)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A catalogue id for every current upstream card id: kept or newly minted."""
    prev = (previous_cards(spark, tables_dir)
            .select(F.col("id").alias("__prev_id"), F.col("source_id").alias("__key"),
                    F.lit(True).alias("__in_prev")))
    ids = (read_table(spark, tables_dir, "feed_cards", ["id"]).where(F.col("id").isNotNull())
           .distinct().select(F.col("id").alias("source_id")))
    joined = ids.join(prev, F.col("source_id") == F.col("__key"), "left")
    matched = F.col("__in_prev").isNotNull()
    return joined.select("source_id",
                         F.when(matched, F.col("__prev_id")).otherwise(mint_id()).alias("id"),
                         (~matched).alias("minted"))


def staged_sets_frame(spark: SparkSession, tables_dir: str, prev: DataFrame | None = None
                      ) -> DataFrame:
    prev = prev if prev is not None else previous_sets(spark, tables_dir).select("id", "source_id")
    assert_unique_previous(prev)
    upstream = conform_sets(latest_sets(spark, tables_dir, ["code", "name"]))
    return reconcile(prev, upstream, SET_COLUMNS)


def staged_cards_frame(spark: SparkSession, tables_dir: str, prev: DataFrame | None = None
                       ) -> DataFrame:
    prev = prev if prev is not None else previous_cards(spark, tables_dir).select("id",
                                                                                 "source_id")
    assert_unique_previous(prev)
    upstream = conform_cards(latest_cards(spark, tables_dir, ["set", "collector_number", "name"]))
    return reconcile(prev, upstream, CARD_COLUMNS)


def _stage(spark: SparkSession, tables_dir: str, run_dir: str, entity: str,
           files: DataFrame | None = None) -> DataFrame:
    """Write the narrow previous side once, then the staged table, for one entity.

    The snapshot documents are parsed once per run; the duplicate-key check
    and the reconciliation both read the written ``(id, source_id)`` table.
    """
    files = files if files is not None else snapshot_files(spark, tables_dir)
    if entity == "sets":
        prev, build = snapshot_parents(files).select("id", "source_id"), staged_sets_frame
    else:
        prev, build = snapshot_children(files).select("id", "source_id"), staged_cards_frame
    prev = write_version(prev, f"{run_dir}/previous_{entity}")
    return write_version(build(spark, tables_dir, prev), f"{run_dir}/staged_{entity}")


def write_staged(spark: SparkSession, tables_dir: str, run_dir: str,
                 files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write (or reuse) this run's staged sets and cards; returns scans of both.

    ``files(path, body)`` are the last published documents, by default
    those of the table ``snapshot_files``.
    """
    return (_stage(spark, tables_dir, run_dir, "sets", files),
            _stage(spark, tables_dir, run_dir, "cards", files))


def stage_sets(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The staged sets table of a refresh, written as a new version.

    Refuses a previous snapshot that holds one source id twice.
    """
    return _stage(spark, tables_dir, run_dir or new_run_dir(spark, "stage"), "sets")


def stage_cards(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The staged cards table of a refresh, written as a new version."""
    return _stage(spark, tables_dir, run_dir or new_run_dir(spark, "stage"), "cards")


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept, new and removed counts of sets and cards, zeros included."""
    sets_prev = previous_sets(spark, tables_dir).select("id", "source_id")
    cards_prev = previous_cards(spark, tables_dir).select("id", "source_id")
    sets = reconcile(sets_prev, conform_sets(latest_sets(spark, tables_dir, ["code", "name"])),
                     SET_COLUMNS).select(F.lit("sets").alias("entity"), "status")
    cards = reconcile(cards_prev, conform_cards(latest_cards(
        spark, tables_dir, ["set", "collector_number", "name"])), CARD_COLUMNS).select(
        F.lit("cards").alias("entity"), "status")
    counts = sets.unionByName(cards).groupBy("entity", "status").agg(
        F.count(F.lit(1)).alias("n"))
    # Every (entity, status) pair appears, with 0 where no row has it.
    grid = (F.inline(F.array(*[F.struct(F.lit(e).alias("entity"), F.lit(s).alias("status"))
                               for e in ("sets", "cards") for s in STATUSES])))
    frame = spark.range(1).select(grid)
    return (frame.join(counts, ["entity", "status"], "left")
            .select("entity", "status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _changes(pairs: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Rows ``(source_id, previous_id, field, old_value, new_value)`` for differing fields.

    The compared fields are exploded from one pass over the pairs.
    """
    compared = F.array(*[F.struct(F.lit(field).alias("field"), F.col(old).alias("old_value"),
                                  F.col(new).alias("new_value")) for field, old, new in fields])
    return (pairs.select("source_id", "previous_id", F.inline(compared))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def card_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For kept cards: which published fields the feed changed, old and new values."""
    prev = previous_cards(spark, tables_dir).select(
        F.col("source_id"), F.col("id").alias("previous_id"), F.col("set_code").alias("o_set"),
        F.col("collector_number").alias("o_num"), F.col("name").alias("o_name"))
    cur = latest_cards(spark, tables_dir, ["set", "collector_number", "name"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("set")).alias("n_set"),
        F.col("collector_number").alias("n_num"), F.col("name").alias("n_name"))
    pairs = prev.join(cur, "source_id")
    return _changes(pairs, [("set_code", "o_set", "n_set"), ("collector_number", "o_num", "n_num"),
                            ("name", "o_name", "n_name")])


def set_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For kept sets: which published fields the feed changed, old and new values."""
    prev = previous_sets(spark, tables_dir).select(
        "source_id", F.col("id").alias("previous_id"), F.col("code").alias("o_code"),
        F.col("name").alias("o_name"))
    cur = latest_sets(spark, tables_dir, ["code", "name"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("code")).alias("n_code"),
        F.col("name").alias("n_name"))
    pairs = prev.join(cur, "source_id")
    return _changes(pairs, [("code", "o_code", "n_code"), ("name", "o_name", "n_name")])


def lost_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous cards whose upstream id no longer arrives in the feed."""
    prev = previous_cards(spark, tables_dir)
    feed_ids = read_table(spark, tables_dir, "feed_cards", ["id"]).select(
        F.col("id").alias("source_id")).distinct()
    return prev.join(feed_ids, "source_id", "left_anti").select(
        "path", "id", "source_id", "set_code", "collector_number", "name")


# Expected results of these jobs as SQL (DuckDB, tables as views under their names).
LOST_IDS_SQL = """
WITH docs AS (
  SELECT path, body FROM snapshot_files
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
prev AS (
  SELECT path, c ->> 'id' AS id, c ->> 'source_id' AS source_id, c ->> 'set_code' AS set_code,
         c ->> 'collector_number' AS collector_number, c ->> 'name' AS name
  FROM (SELECT path, unnest(json_extract(body, '$.cards[*]')) AS c FROM docs
        WHERE json_type(body, '$.cards') = 'ARRAY'))
SELECT * FROM prev
WHERE source_id IS NULL OR source_id NOT IN (SELECT id FROM feed_cards WHERE id IS NOT NULL)
"""
