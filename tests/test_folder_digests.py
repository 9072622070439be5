"""Folder digests against hashlib, and on the real card documents."""

import hashlib

from pyspark.sql import functions as F
from folio.plans import publishing

OLD = [("a/1.json", "x"), ("a/é.json", "y"), ("a/B.json", None), ("a/b/1.json", "x"), ("top.json", "z"), ("gone/1", "")]


def files(spark, rows):
    return spark.createDataFrame([*rows, (None, "no path")], "path string, body string")


def brute_force(rows):
    lines = {}
    for path, body in sorted(rows, key=lambda r: r[0].encode()):
        line = f"{hashlib.md5((body or '').encode()).hexdigest()}  {path}\n"
        lines.setdefault(path.rpartition("/")[0], []).append(line)
    return {folder: (len(own), hashlib.md5("".join(own).encode()).hexdigest()) for folder, own in lines.items()}


def test_folders_of_card_documents(spark, sf001):
    got = {r.folder: r for r in publishing.folder_digests(spark, sf001).collect()}
    cards = publishing.read_snapshot_children(spark, sf001).dropna(subset=publishing.DOCUMENT_CARD_FIELDS)
    old = publishing.card_documents(cards.withColumn("status", F.lit("kept"))).collect()
    expected = brute_force([(r.path, r.body) for r in old])
    assert {f: (r.old_files, r.old_digest) for f, r in got.items() if r.old_files} == expected
    staged = publishing.latest_cards(spark, sf001, ["set"]).groupBy(F.upper("set").alias("code")).count().collect()
    assert {f: r.new_files for f, r in got.items() if r.new_files} == {f"cards/{r.code}": r["count"] for r in staged}
