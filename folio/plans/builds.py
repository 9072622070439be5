"""The whole build: one refresh, every document folder, and promotion for the next build."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.audit import schema_table
from folio.plans.publishing import (card_documents, document_sets, refresh, set_document_path,
                                    set_documents)
from folio.plans.staging import write_staged
from folio.session import path_exists, read_marker, write_marker
from folio.sinks.documents import SUCCESS, write_documents
from folio.sinks.tables import write_version
from folio.sources.snapshots import read_document_files

CURRENT = "_current"


def promoted_folder(spark: SparkSession, root: str) -> str | None:
    """The nested documents that the last complete build below ``root`` promoted."""
    return read_marker(spark, f"{root}/{CURRENT}")


def build_dataset(spark: SparkSession, tables_dir: str, root: str, previous: str | None = None,
                  run_dir: str | None = None) -> DataFrame:
    """Build every published document from the last published folder and today's feed.

    The previous documents are those in the folder ``previous``, by default
    the ones promoted below ``root``, or the table ``snapshot_files`` in a
    first build.  A build writes to a new folder: quarantined and staged
    tables, their schemas, one document per set with its cards
    (``snapshot``) and one per staged set and card (``json_split``).  A
    repeated path stops it.  Last, a marker in ``root`` is replaced, which
    promotes the nested documents as a whole; no earlier folder is changed.
    The same ``run_dir`` resumes a stopped build.

    Returns a row per published file: ``folder``, ``path``, ``bytes`` and
    ``minted`` (whether the build gave out an id in it).
    """
    run = run_dir or f"{root}/builds/{uuid.uuid4().hex}"
    nested = refresh(spark, tables_dir, run, previous or promoted_folder(spark, root))["snapshot"]
    sets, cards = write_staged(spark, tables_dir, run)
    write_version(schema_table(spark, {"staged_sets": sets.schema, "staged_cards": cards.schema}), f"{run}/schemas")
    flat = write_version(set_documents(sets, with_source_id=True).unionByName(card_documents(cards)),
                         f"{run}/rendered")  # paths and bodies are read three times
    if not path_exists(spark, f"{run}/json_split/{SUCCESS}"):
        write_documents(flat, f"{run}/json_split")
    write_marker(spark, f"{root}/{CURRENT}", nested)

    new_cards = cards.where("status = 'new'").select(F.col("set_code").alias("code")).distinct()
    minted = (document_sets(sets).join(new_cards.withColumn("new_card", F.lit(True)), "code", "left")
              .where("status = 'new' OR new_card")
              .select(set_document_path(F.col("code"), F.col("name")).alias("path"), F.lit(True).alias("minted")))
    files = (read_document_files(spark, nested).join(minted, "path", "left")
             .select(F.lit("json_nested").alias("folder"), "path", "body", F.coalesce("minted", F.lit(False)).alias("minted")))
    return (files.unionByName(flat.select(F.lit("json_split").alias("folder"), "path", "body",
                                          (F.col("status") == "new").alias("minted")))
            .select("folder", "path", F.octet_length("body").cast("bigint").alias("bytes"), "minted"))
