"""What the catalogue remembers beyond one refresh: card versions and lasting ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.text import upper_code
from folio.operators.identity import assert_unique_previous, mint_id
from folio.plans.feeds import latest_cards, latest_sets
from folio.plans.publishing import document_sets
from folio.plans.staging import previous_cards, previous_sets
from folio.session import new_run_dir
from folio.sinks.tables import write_version
from folio.sources.tables import read_table


def card_versions(cards: DataFrame) -> DataFrame:
    """Every version of each card with the time it was valid, from all landed rows.

    A version starts where any column but ``fetched_at`` differs from the
    row before it in time; a value that returns starts a new one.  Adds
    ``version``, ``valid_from``, ``valid_to`` (NULL for the current one) and
    ``changed`` (the columns that differ) to the card's own columns.  Rows
    without an id have no history.  One shuffle by id serves all windows.
    """
    compared = sorted(c for c in cards.columns if c not in ("id", "fetched_at"))
    in_time = Window.partitionBy("id").orderBy("fetched_at")
    rows = (cards.where("id IS NOT NULL")
            .withColumn("__row", F.struct(*compared))
            .withColumn("__before", F.lag("__row").over(in_time)))
    differs = F.array_compact(F.array(*[
        F.when(~F.col("__row")[c].eqNullSafe(F.col("__before")[c]), F.lit(c)) for c in compared]))
    first = F.col("__before").isNull()
    starts = (rows.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differs))
              .where(first | (F.size("changed") > 0)))
    return (starts.withColumn("version", F.row_number().over(in_time))
            .withColumn("valid_to", F.lead("fetched_at").over(in_time))
            .withColumnRenamed("fetched_at", "valid_from").drop("__row", "__before"))


def card_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all cards and return when each version was valid and what it changed."""
    history = write_version(card_versions(read_table(spark, tables_dir, "feed_cards")),
                            new_run_dir(spark, "card_history"))
    return history.select(F.col("id").alias("source_id"), "version", "valid_from", "valid_to", "changed")


def _in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(kind, source_id)`` of the sets and cards that a refresh publishes."""
    known = previous_sets(spark, tables_dir).select("source_id", F.lit("kept").alias("status")).distinct()
    sets = document_sets(
        latest_sets(spark, tables_dir, ["code", "name"])
        .select(F.col("id").alias("source_id"), upper_code(F.col("code")).alias("code"), "name",
                F.lit(None).cast("string").alias("id"))
        .join(known, "source_id", "left").withColumn("status", F.coalesce("status", F.lit("new"))))
    cards = latest_cards(spark, tables_dir, ["set"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("set")).alias("code"))
    return (sets.join(cards, "code", "left_semi").select(F.lit("set").alias("kind"), "source_id")
            .unionByName(cards.join(sets, "code", "left_semi").select(F.lit("card").alias("kind"), "source_id")))


def id_registry(spark: SparkSession, tables_dir: str, registry: str | None = None) -> DataFrame:
    """One lasting catalogue id for every set and card ever seen, written as a new version.

    ``registry`` is the folder of the last version, which the next run starts
    from; without it, ids come from the last published documents.  No row is
    dropped and no id changes, so an entity that returns has its old id.
    Refuses a previous side that holds one source id twice.
    """
    if registry:
        known = spark.read.parquet(registry).select("kind", "source_id", "id")
    else:
        known = (previous_sets(spark, tables_dir).select(F.lit("set").alias("kind"), "source_id", "id")
                 .unionByName(previous_cards(spark, tables_dir)
                              .select(F.lit("card").alias("kind"), "source_id", "id")))
    run = new_run_dir(spark, "id_registry")
    known = write_version(known.where("source_id IS NOT NULL"), f"{run}/previous")
    for kind in ("set", "card"):
        assert_unique_previous(known.where(F.col("kind") == kind))
    feed = None
    for kind, table in (("set", "feed_sets"), ("card", "feed_cards")):
        ids = (read_table(spark, tables_dir, table, ["id"]).where("id IS NOT NULL").distinct()
               .select(F.lit(kind).alias("kind"), F.col("id").alias("source_id")))
        feed = ids if feed is None else feed.unionByName(ids)
    key = ["kind", "source_id"]
    entries = (known.join(feed.withColumn("in_feed", F.lit(True)), key, "full_outer")
               .join(_in_documents(spark, tables_dir).withColumn("published", F.lit(True)), key, "left")
               .select(*key, F.coalesce("id", mint_id()).alias("id"),
                       *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_feed", "published")]))
    return write_version(entries, f"{run}/registry")
