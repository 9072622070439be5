"""Incremental refresh: newly fetched rows change only the documents that they touch.

Below its root a published catalogue is a log of releases.  Each holds what
it added, as Parquet tables: feed rows that became current, the documents it
wrote with a digest of the rows behind each, the ids in them, and which
documents went away.  The newest row of each key is the current state, so no
release rewrites an earlier one and a stopped run changes nothing: a release
counts from the moment its manifest exists.

New rows name the sets they touch, before and after.  Only these sets are
reconciled and compared, and only documents whose digest changes are written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import upper_code
from folio.operators.identity import CARD_COLUMNS, SET_COLUMNS, assert_unique_previous, reconcile
from folio.operators.latest import latest_by_key
from folio.plans.publishing import document_sets, set_document_path, write_set_snapshot
from folio.plans.staging import snapshot_files
from folio.session import new_run_dir
from folio.sinks.layers import commit_version, current_version
from folio.sinks.tables import write_version
from folio.sources.snapshots import read_document_files, snapshot_children, snapshot_parents
from folio.sources.tables import read_table

TABLES = {
    "sets": "code string, name string, source_id string, fetched_at timestamp, before string",
    "cards": "set_code string, collector_number string, name string, source_id string, fetched_at timestamp, "
             "before string",
    "documents": "code string, path string, digest string, release int",
    "ids": "code string, release int, kind string, id string, source_id string",
}


def _logged(spark: SparkSession, releases: list[dict], table: str) -> DataFrame:
    """All rows that the releases hold of one table."""
    schema = TABLES[table]
    if not releases:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{r['folder']}/{table}" for r in releases])


def _current_documents(spark: SparkSession, releases: list[dict]) -> DataFrame:
    """``(code, path, digest, release)`` of every published document; each code has one at most."""
    return latest_by_key(_logged(spark, releases, "documents"), "code", "release").where("path IS NOT NULL")


def _newer(current: DataFrame, landed: DataFrame, code: str) -> DataFrame:
    """Landed rows that replace the current ones, with the set code ``before`` of the row that each replaces."""
    old = current.select("source_id", F.col(code).alias("before"), F.col("fetched_at").alias("__at"))
    return (latest_by_key(landed, "source_id", "fetched_at").join(old, "source_id", "left")
            .where("__at IS NULL OR fetched_at > __at").select(*landed.columns, "before"))


def _digests(sets: DataFrame, cards: DataFrame) -> DataFrame:
    """``(code, path, digest)`` of the document of every set with cards, from the rows it is made of.

    The order of cards follows from their fields, so the sums of two hashes
    of each card stand for the whole list; they add up before the shuffle.
    """
    fields = ["id", "set_code", "collector_number", "name", "source_id"]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), F.to_json(F.struct(*fields))).cast("decimal(38,0)"))
    content = cards.where("status != 'removed'").groupBy(F.col("set_code").alias("code")).agg(
        F.count(F.lit(1)).alias("n"), total(1).alias("a"), total(2).alias("b"))
    return document_sets(sets).join(content, "code").select(
        "code", set_document_path(F.col("code"), F.col("name")).alias("path"),
        F.sha2(F.to_json(F.struct("id", "code", "name", "source_id", "n", "a", "b")), 256).alias("digest"))


def publish_increment(root: str, landed_sets: DataFrame, landed_cards: DataFrame,
                      previous: DataFrame | None = None) -> DataFrame:
    """Add landed feed rows to the catalogue below ``root`` and publish what they change.

    ``landed_sets`` and ``landed_cards`` need only hold rows that no earlier
    increment has seen; older and repeated ones change nothing.  The first
    increment takes over the ids in the documents ``previous(path, body)``.
    Ids survive as in a full refresh, and the documents equal those that it
    would make.  A repeated path refuses the whole increment; it can only
    repeat among the documents written, as a slug never holds the underscore
    that ends a set's code.

    Returns ``(path, action, bytes)`` for every document added, changed or removed.
    """
    spark = landed_sets.sparkSession
    number, manifest = current_version(spark, root)
    releases = manifest.get("releases", [])
    release, folder = number + 1, f"{root}/releases/{uuid.uuid4().hex}"
    work = f"{folder}/work"

    landed = {
        "sets": landed_sets.select(upper_code(F.col("code")).alias("code"), "name", F.col("id").alias("source_id"),
                                   "fetched_at"),
        "cards": landed_cards.select(upper_code(F.col("set")).alias("set_code"), "collector_number", "name",
                                     F.col("id").alias("source_id"), "fetched_at")}
    current, touched = {}, None
    for table, code in (("sets", "code"), ("cards", "set_code")):
        logged = _logged(spark, releases, table)
        before = latest_by_key(logged, "source_id", "fetched_at")
        newer = write_version(_newer(before, landed[table], code), f"{folder}/{table}")
        codes = newer.select(F.explode(F.array(code, "before")).alias("code"))
        touched = codes if touched is None else touched.unionByName(codes)
        current[table] = latest_by_key(logged.unionByName(newer), "source_id", "fetched_at")
    touched = write_version(touched.where("code IS NOT NULL").distinct(), f"{work}/touched")

    documents = _current_documents(spark, releases)
    if releases:
        published = documents.join(touched, "code", "left_semi").select("code", "release")
        known = _logged(spark, releases, "ids").join(published, ["code", "release"])
    else:
        known = spark.createDataFrame([], TABLES["ids"])
        if previous is not None:
            known = snapshot_parents(previous).select(F.lit("set").alias("kind"), "id", "source_id").unionByName(
                snapshot_children(previous).select(F.lit("card").alias("kind"), "id", "source_id"))
    known = write_version(known.select("kind", "id", "source_id"), f"{work}/known")
    staged = {}
    for table, kind, code, columns in (("sets", "set", "code", SET_COLUMNS), ("cards", "card", "set_code", CARD_COLUMNS)):
        ids = known.where(F.col("kind") == kind)
        assert_unique_previous(ids)
        rows = current[table].join(touched.select(F.col("code").alias(code)), code, "left_semi")
        staged[table] = write_version(reconcile(ids, rows, columns), f"{work}/staged_{table}")

    made = write_version(_digests(staged["sets"], staged["cards"]), f"{work}/made")
    old = documents.join(touched, "code", "left_semi").select(
        "code", F.col("path").alias("old_path"), F.col("digest").alias("old_digest"))
    differing = write_version(made.join(old, "code", "full_outer").where(
        "NOT (path <=> old_path AND digest <=> old_digest)"), f"{work}/differing")
    (differing.select("code", "path", "digest", F.lit(release).alias("release")).write.parquet(f"{folder}/documents"))

    codes = differing.where("path IS NOT NULL").select("code")
    sets = staged["sets"].join(codes, "code", "left_semi")
    cards = staged["cards"].join(codes.withColumnRenamed("code", "set_code"), "set_code", "left_semi")
    write_set_snapshot(sets, cards, f"{folder}/files")
    in_use = document_sets(sets).select("code", F.lit("set").alias("kind"), "id", "source_id").unionByName(
        cards.where("status != 'removed'").select(F.col("set_code").alias("code"), F.lit("card").alias("kind"), "id",
                                                  "source_id"))
    (in_use.withColumn("release", F.lit(release)).select("code", "release", "kind", "id", "source_id")
     .write.parquet(f"{folder}/ids"))
    until = landed["sets"].select("fetched_at").unionByName(landed["cards"].select("fetched_at")).agg(F.max("fetched_at"))
    seen = [str(t) for t in (until.first()[0], manifest.get("fetched_until")) if t]
    commit_version(spark, root, release, {"releases": [*releases, {"release": release, "folder": folder}],
                                          "fetched_until": max(seen, default=None)})

    new = read_document_files(spark, f"{folder}/files").select("path", F.octet_length("body").cast("long").alias("bytes"))
    replaced = differing.where("old_path IS NOT NULL").select(F.col("old_path").alias("path"), F.lit(True).alias("__old"))
    action = F.when(F.col("__old").isNull(), "added").when(F.col("bytes").isNull(), "removed").otherwise("changed")
    return new.join(replaced, "path", "full_outer").select("path", action.alias("action"), "bytes")


def published_documents(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue below ``root`` as ``(path, body)``, each document from the release that last wrote it."""
    _, manifest = current_version(spark, root)
    releases = manifest.get("releases", [])
    current = _current_documents(spark, releases).select("path", "release")
    files = spark.createDataFrame([], "path string, body string, release int")
    for r in releases:
        files = files.unionByName(read_document_files(spark, f"{r['folder']}/files").withColumn("release", F.lit(r["release"])))
    return files.join(current, ["path", "release"], "left_semi").select("path", "body")


def incremental_refresh(spark: SparkSession, tables_dir: str, since: str = "2026-12-31 00:00:00",
                        root: str | None = None) -> DataFrame:
    """Bring a catalogue built from the rows fetched before ``since`` up to date with the others.

    A catalogue that already lies below ``root`` is not built again.
    """
    root = root or new_run_dir(spark, "increments")
    sets = read_table(spark, tables_dir, "feed_sets", ["id", "code", "name", "fetched_at"])
    cards = read_table(spark, tables_dir, "feed_cards", ["id", "set", "collector_number", "name", "fetched_at"])
    older = F.col("fetched_at") < F.lit(since).cast("timestamp")
    if not current_version(spark, root)[1]:
        publish_increment(root, sets.where(older), cards.where(older), snapshot_files(spark, tables_dir))
    return publish_increment(root, sets.where(~older), cards.where(~older))
