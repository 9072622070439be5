"""Publishing: nested set documents, flat documents, the refresh and its audits.

A refresh never writes where it reads: every run writes a new version
folder below the checkpoint root (or a folder the caller names).  Staged
tables are written first, so minted ids are fixed once; documents are then
written by executors, checked for colliding or unsafe paths before the
first byte, and ``_SUCCESS`` marks a complete snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.codes import natural_order_columns, pad_code
from folio.functions.json_text import json_string, render_object
from folio.functions.text import slug, upper_code
from folio.operators.audit import compare_folders, fingerprint
from folio.operators.audit import folder_digests as _folder_digests
from folio.operators.nesting import attach_children as _attach
from folio.operators.nesting import nest_children
from folio.operators.ranking import group_positions
from folio.plans.feeds import latest_cards, latest_sets
from folio.plans.staging import snapshot_files, stage_cards, stage_sets, write_staged
from folio.schemas import DOCUMENT_CARD_FIELDS, DOCUMENT_SET_FIELDS
from folio.session import checkpoint_root, new_run_dir, path_exists
from folio.sinks.documents import SUCCESS, duplicate_paths as _duplicate_paths
from folio.sinks.documents import write_documents, write_nested_documents
from folio.sinks.tables import materialize, write_version
from folio.sources.snapshots import (read_document_files, read_named_documents, snapshot_children, snapshot_parents,
                                     snapshot_summary, unreadable)
from folio.sources.tables import read_table


def set_document_path(code: Column, name: Column, folder: str = "") -> Column:
    """``[folder/]CODE_slug-of-name.json``; NULL when the code is NULL."""
    return F.concat(F.lit(folder), code, F.lit("_"), slug(name), F.lit(".json"))


def nest_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cards collected per upper-case set code."""
    cards = latest_cards(spark, tables_dir, ["set", "collector_number", "name", "lang"]).select(
        upper_code(F.col("set")).alias("set_code"), F.col("id").alias("source_id"),
        "collector_number", "name", "lang")
    return nest_children(cards, "set_code", "cards",
                         ["source_id", "collector_number", "name", "lang"])


def attach_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sets joined with their card groups; unmatched sides drop out."""
    sets = latest_sets(spark, tables_dir, ["code", "name"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("code")).alias("code"), "name")
    groups = (latest_cards(spark, tables_dir, ["set"])
              .groupBy(upper_code(F.col("set")).alias("set_code"))
              .agg(F.count(F.lit(1)).alias("n_cards")))
    return _attach(sets, groups, "code", "set_code").select("source_id", "code", "name", "n_cards")


def order_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current card's position in the natural collector-number order of its set."""
    cards = latest_cards(spark, tables_dir, ["set", "collector_number"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("set")).alias("set_code"),
        "collector_number")
    order = natural_order_columns(F.col("collector_number"), F.col("source_id"))
    return group_positions(cards, ["set_code"], order).select(
        "source_id", "set_code", "collector_number", "position")


def pad_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct collector numbers with their zero-padded file-name form."""
    nums = (read_table(spark, tables_dir, "feed_cards", ["collector_number"])
            .where(F.col("collector_number").isNotNull()).distinct())
    return nums.select("collector_number", pad_code(F.col("collector_number")).alias("padded"))


def document_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current set's document file name."""
    sets = latest_sets(spark, tables_dir, ["code", "name"])
    return sets.select(F.col("id").alias("source_id"),
                       set_document_path(upper_code(F.col("code")), F.col("name")).alias("path"))


def duplicate_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document paths claimed by two or more current sets."""
    paths = document_paths(spark, tables_dir).where(F.col("path").isNotNull())
    return _duplicate_paths(paths, "source_id").select("path", "n", "source_ids")


def flat_set_body(members: list[str], indent: int = 2, newline: bool = True) -> Column:
    body = render_object([(m, json_string(F.col(m))) for m in sorted(members)], indent)
    return F.concat(body, F.lit("\n")) if newline else body


def render_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sets as ``(path, body)``: sorted keys, indent 2, final newline."""
    sets = latest_sets(spark, tables_dir, ["code", "name"]).select(
        upper_code(F.col("code")).alias("code"), "name", F.col("id").alias("source_id"))
    return sets.select(set_document_path(F.col("code"), F.col("name"), "sets/").alias("path"),
                       flat_set_body(["code", "name", "source_id"]).alias("body"))


def document_sets(staged_sets: DataFrame) -> DataFrame:
    """For each code, the staged set that the cards of that code belong to."""
    return (staged_sets.where((F.col("status") != "removed") & F.col("code").isNotNull())
            .groupBy("code").agg(F.min(F.struct("status", "source_id", "id", "name")).alias("first"))
            .select("code", "first.*"))


def write_set_snapshot(staged_sets: DataFrame, staged_cards: DataFrame, out_dir: str) -> int:
    """Write one document per staged set that has staged cards; returns their number.

    Body keys: id, code, name, source_id, then ``cards`` in natural
    collector-number order, each card with id, set_code, collector_number,
    name, source_id; indent 2 and a final newline.  Where staged sets share a
    code (a reissued set), the cards go to one of them: a kept one before a
    new one, then the smallest source id.  Cards stream into their document,
    so a set may be of any size.
    """
    cards = staged_cards.where(F.col("status") != "removed").select(*DOCUMENT_CARD_FIELDS)
    filled = cards.select(F.col("set_code").alias("code")).distinct()
    sets = document_sets(staged_sets).join(filled, "code", "left_semi").select(
        set_document_path(F.col("code"), F.col("name")).alias("path"), *DOCUMENT_SET_FIELDS)
    around = render_object([(f, json_string(F.col(f))) for f in DOCUMENT_SET_FIELDS] + [("cards", F.lit("[\n"))])
    frames = sets.select("path", F.regexp_replace(around, r"\n\}$", "").alias("opening"),
                         F.lit("\n  ]\n}\n").alias("closing"))
    card = render_object([(f, json_string(F.col(f))) for f in DOCUMENT_CARD_FIELDS], indent=2, level=2)
    order = natural_order_columns(F.col("collector_number"), F.col("source_id"))
    names = [f"__order{i}" for i in range(len(order) + 1)]
    items = cards.join(sets.select(F.col("code").alias("set_code"), "path"), "set_code").select(
        "path", F.concat(F.lit("    "), card).alias("body"),
        *[c.alias(n) for c, n in zip([*order, F.struct(*DOCUMENT_CARD_FIELDS)], names)])
    return write_nested_documents(frames, items, names, out_dir)


def set_documents(staged_sets: DataFrame, with_source_id: bool = False) -> DataFrame:
    """Flat documents ``sets/CODE_slug.json`` of staged sets, sorted keys, indent 2.

    ``with_source_id`` ends each name with ``_source-id``, which keeps apart
    sets that share code and name.
    """
    sets = staged_sets.where(F.col("status") != "removed")
    path = set_document_path(F.col("code"), F.col("name"), "sets/")
    if with_source_id:
        path = F.concat(F.regexp_replace(path, r"\.json$", "_"), F.col("source_id"), F.lit(".json"))
    return sets.select(path.alias("path"),
                       flat_set_body(["code", "id", "name", "source_id"]).alias("body"), "status")


def card_documents(staged_cards: DataFrame) -> DataFrame:
    """Flat documents ``cards/SET/padded_slug_source-id.json``: sorted keys, indent 4, no final newline.

    The source id keeps apart printings that share set, number and name,
    such as translations.
    """
    cards = staged_cards.where(F.col("status") != "removed")
    path = F.concat(F.lit("cards/"), F.col("set_code"), F.lit("/"),
                    pad_code(F.col("collector_number")), F.lit("_"), slug(F.col("name")),
                    F.lit("_"), F.col("source_id"), F.lit(".json"))
    body = flat_set_body(["collector_number", "id", "name", "set_code", "source_id"], indent=4,
                         newline=False)
    return cards.select(path.alias("path"), body.alias("body"), "status")


def _published(spark: SparkSession, docs: DataFrame, run: str) -> DataFrame:
    write_documents(docs, f"{run}/documents")
    return read_named_documents(docs, f"{run}/documents")


def publish_nested_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, then publish one nested document per set with cards; returns the files."""
    run = new_run_dir(spark, "publish_nested")
    write_set_snapshot(*write_staged(spark, tables_dir, run), f"{run}/documents")
    return read_document_files(spark, f"{run}/documents")


def publish_set_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, then publish one flat document per staged set; returns the files."""
    run = new_run_dir(spark, "publish_sets")
    return _published(spark, set_documents(stage_sets(spark, tables_dir, run)), run)


def publish_card_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, then publish one flat document per staged card; returns the files."""
    run = new_run_dir(spark, "publish_cards")
    return _published(spark, card_documents(stage_cards(spark, tables_dir, run)), run)


def refresh(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
            previous: str | None = None) -> dict:
    """The whole refresh: last snapshot plus today's feed give the next snapshot.

    ``previous`` is the folder of the last published documents, such as the
    ``snapshot`` of an earlier refresh; without it they come from the table
    ``snapshot_files``.

    Steps: quarantine unreadable snapshot files; stage sets and cards
    (ids kept, minted ids written once); refuse colliding paths; write the
    documents into ``run_dir/snapshot``; record the new snapshot's
    fingerprint.  Rerunning with the same ``run_dir`` after a stop reuses
    the staged tables and the documents once they are complete.  Returns the
    folders written.
    """
    run = run_dir or new_run_dir(spark, "refresh")
    files = read_document_files(spark, previous) if previous else snapshot_files(spark, tables_dir)
    write_version(unreadable(files), f"{run}/quarantine")
    sets, cards = write_staged(spark, tables_dir, run, files)
    out = f"{run}/snapshot"
    if not path_exists(spark, f"{out}/{SUCCESS}"):
        write_set_snapshot(sets, cards, out)
    if not path_exists(spark, f"{run}/fingerprint/_SUCCESS"):
        fingerprint(read_document_files(spark, out)).write.mode("overwrite").json(
            f"{run}/fingerprint")
    return {"run": run, "snapshot": out, "fingerprint": f"{run}/fingerprint"}


def refresh_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a refresh and return the published snapshot as ``(path, body)``."""
    folders = refresh(spark, tables_dir)
    return read_document_files(spark, folders["snapshot"])


def snapshot_file_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a refresh adds, removes, changes or leaves byte-identical."""
    folders = refresh(spark, tables_dir)
    new = read_document_files(spark, folders["snapshot"]).select(
        "path", F.col("body").alias("new_body"))
    old = snapshot_files(spark, tables_dir).select("path", F.col("body").alias("old_body"))
    both = old.join(new, "path", "full_outer")
    status = (F.when(F.col("old_body").isNull(), "added")
              .when(F.col("new_body").isNull(), "removed")
              .when(F.col("old_body") == F.col("new_body"), "same")
              .otherwise("changed"))
    return both.select("path", status.alias("status"),
                       F.octet_length("old_body").cast("bigint").alias("old_bytes"),
                       F.octet_length("new_body").cast("bigint").alias("new_bytes"))


def read_snapshot_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card entry of every readable snapshot document."""
    return snapshot_children(snapshot_files(spark, tables_dir))


def read_snapshot_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set part of every readable snapshot document."""
    return snapshot_parents(snapshot_files(spark, tables_dir))


def fingerprint_snapshot(spark: SparkSession, tables_dir: str,
                         previous_digest: str | None = None) -> DataFrame:
    """One digest over all snapshot files, with counts and a change flag."""
    return fingerprint(snapshot_files(spark, tables_dir), previous_digest)


def folder_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which folders of card documents this refresh changes, by one digest for each folder.

    The old documents are those of the cards in the last snapshot; cards that
    lack a field have none.  Both runs' digests are kept as tables, and the
    new run digests only folders that differ.
    """
    run = new_run_dir(spark, "folder_digests")
    cards = snapshot_children(snapshot_files(spark, tables_dir)).dropna(subset=DOCUMENT_CARD_FIELDS)
    old = write_version(_folder_digests(card_documents(cards.withColumn("status", F.lit("kept")))), f"{run}/old")
    new = card_documents(stage_cards(spark, tables_dir, run))
    return compare_folders(old, write_version(_folder_digests(new, old), f"{run}/new"))


def recycle(spark: SparkSession, files: DataFrame, out_dir: str) -> dict:
    """Turn snapshot files into previous-set and previous-card tables.

    Output lands in ``out_dir/<digest>``: ``sets``, ``cards`` and
    ``quarantine`` (unreadable files with their size).  A snapshot whose
    fingerprint already has a complete folder is not rewritten.
    """
    digest = fingerprint(files).first()["digest"]
    target = f"{out_dir}/{digest}"
    skipped = path_exists(spark, f"{target}/{SUCCESS}")
    if not skipped:
        write_version(unreadable(files), f"{target}/quarantine")
        write_version(snapshot_summary(files), f"{target}/sets")
        write_version(snapshot_children(files), f"{target}/cards")
        from folio.session import write_marker
        write_marker(spark, f"{target}/{SUCCESS}", digest + "\n")
    return {"digest": digest, "folder": target, "skipped": skipped}


def recycle_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recycle the snapshot and return the previous-sets table."""
    out_dir = out_dir or f"{checkpoint_root(spark)}/recycled"
    result = recycle(spark, snapshot_files(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{result['folder']}/sets")


def materialize_set_cards(spark: SparkSession, tables_dir: str, set_code: str = "arc",
                          database: str = "catalogue", table: str = "set_cards") -> DataFrame:
    """Replace ``database.table`` with the current cards of one set; return a scan.

    The set code is a bound parameter of the SQL text, compared in upper
    case on both sides.
    """
    cards = latest_cards(spark, tables_dir, ["set", "collector_number", "name", "lang"])
    query = spark.sql(
        "SELECT id AS source_id, upper(`set`) AS set_code, collector_number, name, lang "
        "FROM {cards} WHERE upper(`set`) = upper(:code)",
        args={"code": set_code}, cards=cards)
    location = f"{new_run_dir(spark, 'tables')}/{table}"
    return materialize(query, database, table, location)


# Expected results of these jobs as SQL (DuckDB, tables as views under their names).
PAD_CODES_SQL = """
SELECT collector_number, replace(
  CASE WHEN NOT regexp_matches(collector_number, '[0-9]') THEN collector_number || '00000'
       ELSE regexp_extract(collector_number, '^([^0-9]*)', 1)
            || lpad(regexp_extract(collector_number, '^[^0-9]*([0-9]*)', 1),
                    CAST(greatest(5, length(regexp_extract(collector_number, '^[^0-9]*([0-9]*)',
                                                           1))) AS INTEGER),
                    '0')
            || regexp_extract(collector_number, '(?s)^[^0-9]*[0-9]*(.*)$', 1) END,
  '*', '★') AS padded
FROM (SELECT DISTINCT collector_number FROM feed_cards WHERE collector_number IS NOT NULL)
"""

FINGERPRINT_SNAPSHOT_SQL = """
SELECT md5(string_agg(md5(body) || '  ' || path || chr(10), '' ORDER BY path)) AS digest,
       count(*) AS n_files, CAST(sum(strlen(body)) AS BIGINT) AS total_bytes, true AS changed
FROM snapshot_files
"""

ATTACH_CHILDREN_SQL = """
WITH latest_sets AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                 FROM feed_sets WHERE id IS NOT NULL) WHERE rn = 1),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                 FROM feed_cards WHERE id IS NOT NULL) WHERE rn = 1),
groups AS (SELECT upper("set") AS set_code, count(*) AS n_cards FROM latest GROUP BY 1)
SELECT s.id AS source_id, upper(s.code) AS code, s.name, g.n_cards
FROM latest_sets s JOIN groups g ON upper(s.code) = g.set_code
"""

_READABLE_SNAPSHOT_CTE = """
WITH docs AS (
  SELECT path, body FROM snapshot_files
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
"""

READ_SNAPSHOT_PARENTS_SQL = _READABLE_SNAPSHOT_CTE + """
SELECT path, body ->> 'id' AS id, body ->> 'code' AS code, body ->> 'name' AS name,
       body ->> 'source_id' AS source_id
FROM docs
"""

READ_SNAPSHOT_CHILDREN_SQL = _READABLE_SNAPSHOT_CTE + """
SELECT path, CAST(i - 1 AS INTEGER) AS pos, c ->> 'id' AS id, c ->> 'set_code' AS set_code,
       c ->> 'collector_number' AS collector_number, c ->> 'name' AS name,
       c ->> 'source_id' AS source_id
FROM (SELECT path, unnest(json_extract(body, '$.cards[*]')) AS c,
             generate_subscripts(json_extract(body, '$.cards[*]'), 1) AS i
      FROM docs WHERE json_type(body, '$.cards') = 'ARRAY')
"""
