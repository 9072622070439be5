import os

import pytest
from pyspark.sql import functions as F

from folio.plans.publishing import refresh, write_set_snapshot
from folio.plans.staging import snapshot_files
from folio.sources.snapshots import read_document_files, snapshot_children, snapshot_parents


def test_rendering_reproduces_published_documents(spark, sf01, tmp_path):
    """Documents rebuilt from a published snapshot's own rows are byte-identical,
    except where two cards tie on collector number (the published order of
    ties was arbitrary)."""
    files = snapshot_files(spark, sf01)
    sets = snapshot_parents(files).withColumn("status", F.lit("kept"))
    cards = snapshot_children(files).withColumn("status", F.lit("kept"))
    tied = (cards.groupBy("path", "collector_number").count().where("count > 1")
            .select("path").distinct())
    write_set_snapshot(sets, cards, str(tmp_path / "out"))
    mine = read_document_files(spark, str(tmp_path / "out")).withColumnRenamed("body", "mine")
    joined = files.join(mine, "path").join(tied, "path", "left_anti")
    assert joined.count() > 0
    assert joined.where("body != mine").count() == 0


def test_refresh_is_repeatable(spark, sf001, tmp_path):
    run = str(tmp_path / "run")
    first = refresh(spark, sf001, run)
    before = {r.path: r.body for r in read_document_files(spark, first["snapshot"]).collect()}
    again = refresh(spark, sf001, run)  # a restart of the same run rewrites nothing new
    after = {r.path: r.body for r in read_document_files(spark, again["snapshot"]).collect()}
    assert before == after and len(before) > 0
