"""The landed feeds: raw layer, current state, repeats and conformed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.identity import conform_cards as _conform_cards
from folio.operators.identity import conform_sets as _conform_sets
from folio.operators.latest import latest_by_key
from folio.schemas import FEED_CARDS_DDL, FEED_SETS_DDL, struct_of
from folio.session import new_run_dir
from folio.sinks.tables import materialize
from folio.sources.tables import read_table

KEY_COLUMNS = ["id", "set", "collector_number"]


def latest_cards(spark: SparkSession, tables_dir: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of every card id; ``id`` plus ``columns`` (all if omitted)."""
    cols = [c.name for c in struct_of(FEED_CARDS_DDL).fields] if columns is None \
        else ["id", *[c for c in columns if c != "id"]]
    scan = read_table(spark, tables_dir, "feed_cards", list(dict.fromkeys([*cols, "fetched_at"])))
    return latest_by_key(scan, "id", "fetched_at", cols)


def latest_sets(spark: SparkSession, tables_dir: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of every set id; ``id`` plus ``columns`` (all if omitted)."""
    cols = [c.name for c in struct_of(FEED_SETS_DDL).fields] if columns is None \
        else ["id", *[c for c in columns if c != "id"]]
    scan = read_table(spark, tables_dir, "feed_sets", list(dict.fromkeys([*cols, "fetched_at"])))
    return latest_by_key(scan, "id", "fetched_at", cols)


def latest_card_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every card; repeats and stale late versions dropped."""
    return latest_cards(spark, tables_dir)


def latest_set_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every set; a reissued set under a new id stays separate."""
    return latest_sets(spark, tables_dir)


def duplicate_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card ids that arrive more than once: rows, distinct versions, fetch span.

    A version is a distinct whole row; it is identified by a hash of every
    column, so the count of versions is a cheap distinct count per id.
    """
    cards = read_table(spark, tables_dir, "feed_cards").where(F.col("id").isNotNull())
    exact = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in cards.dtypes]
    row_hash = F.sha2(F.to_json(F.struct(*exact)), 256)   # JSON text would cut times to milliseconds
    return (cards.select("id", "fetched_at", row_hash.alias("__v"))
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("__v").alias("n_versions"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("n_rows") > 1))


def conform_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed card row as ``set_code, collector_number, name, source_id``."""
    return _conform_cards(read_table(spark, tables_dir, "feed_cards"))


def conform_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed set row as ``code, name, source_id``."""
    return _conform_sets(read_table(spark, tables_dir, "feed_sets"))


def split_by_keys(cards: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Rows with every key present, and the rest with the first missing key as ``reason``."""
    complete = F.lit(True)
    reason = None
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    for k in reversed(keys):
        reason = F.when(F.col(k).isNull(), F.lit(k)) if reason is None \
            else F.when(F.col(k).isNull(), F.lit(k)).otherwise(reason)
    return cards.where(complete), cards.where(~complete).withColumn("reason", reason)


def ingest_card_feed(spark: SparkSession, tables_dir: str, database: str = "raw_catalogue",
                     table: str = "cards", location: str | None = None) -> DataFrame:
    """Land the card feed as the raw cards table, with a fixed schema.

    Rows missing ``id``, ``set`` or ``collector_number`` go to the
    ``<table>_quarantine`` table with the first missing column as reason.
    Both tables are replaced as a whole; the raw table is returned.
    """
    cards = read_table(spark, tables_dir, "feed_cards", fixed_schema=True)
    good, bad = split_by_keys(cards)
    base = location or new_run_dir(spark, "raw_catalogue")
    materialize(bad, database, f"{table}_quarantine", f"{base}/{table}_quarantine")
    return materialize(good, database, table, f"{base}/{table}")


# Expected results of these jobs as SQL (DuckDB, tables as views under their names).
LATEST_SET_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
  FROM feed_sets WHERE id IS NOT NULL)
WHERE rn = 1
"""

CONFORM_SETS_SQL = "SELECT upper(code) AS code, name, id AS source_id FROM feed_sets"

CONFORM_CARDS_SQL = """
SELECT upper("set") AS set_code, collector_number, name, id AS source_id FROM feed_cards
"""

DUPLICATE_FEED_KEYS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT to_json(c)) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM feed_cards c WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
