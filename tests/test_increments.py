"""Increments against full refreshes of the same catalogue."""

import os
import re
from datetime import datetime, timedelta

from folio.plans.increments import incremental_refresh, publish_increment, published_documents

START = datetime(2026, 11, 1)


def feeds(spark, sets, cards):
    """Made-up feed rows ``(id, code, name, day)`` and ``(id, set, number, name, day)``."""
    day = lambda rows: [(*r[:-1], START + timedelta(days=r[-1])) for r in rows]
    return (spark.createDataFrame(day(sets), "id string, code string, name string, fetched_at timestamp"),
            spark.createDataFrame(day(cards), "id string, set string, collector_number string, name string, "
                                              "fetched_at timestamp"))


def bodies(spark, root):
    return {r.path: r.body for r in published_documents(spark, root).collect()}


def actions(changes):
    return sorted((r.path, r.action) for r in changes.collect())


def test_only_touched_documents_change(spark, tmp_path):
    root = str(tmp_path / "catalogue")
    publish = lambda sets, cards: actions(publish_increment(root, *feeds(spark, sets, cards)))
    assert publish([("s1", "aa", "First", 1), ("s2", "bb", "Second", 1), ("s3", "cc", "Empty", 1)],
                   [("c1", "aa", "1", "One", 1), ("c2", "aa", "2", "Two", 1), ("c3", "bb", "1", "Three", 1)]
                   ) == [("AA_first.json", "added"), ("BB_second.json", "added")]
    first = bodies(spark, root)

    # One set renamed, one card moved to a set without cards; a stale and an unchanged row.
    assert publish([("s2", "bb", "Other", 2)],
                   [("c1", "cc", "1", "One", 2), ("c2", "aa", "2", "Two", 3), ("c3", "bb", "1", "Stale", 0)]
                   ) == [("AA_first.json", "changed"), ("BB_other.json", "added"), ("BB_second.json", "removed"),
                         ("CC_empty.json", "added")]
    second = bodies(spark, root)
    assert second["BB_other.json"] == first["BB_second.json"].replace("Second", "Other")
    moved = re.search(r'"id": "([^"]+)",\s+"set_code": "AA",\s+"collector_number": "1"', first["AA_first.json"])[1]
    assert moved in second["CC_empty.json"] and moved not in second["AA_first.json"]

    assert publish([], [("c1", "aa", "1", "One", 5)]) == [("AA_first.json", "changed"), ("CC_empty.json", "removed")]
    third = bodies(spark, root)
    assert third == {"AA_first.json": first["AA_first.json"], "BB_other.json": second["BB_other.json"]}
    newest = max(os.scandir(f"{root}/releases"), key=lambda f: f.stat().st_mtime)
    assert [n for n in os.listdir(f"{newest.path}/files") if n.endswith(".json")] == ["AA_first.json"]
