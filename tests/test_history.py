"""Card versions, lasting ids and builds that start from the last one's result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.plans.builds import build_dataset, promoted_folder
from folio.plans.history import card_versions, id_registry
from folio.sources.snapshots import read_document_files


def day(n):
    return dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


def test_a_returning_value_is_a_new_version(spark):
    cards = spark.createDataFrame(
        [("a", "X", ["r"], day(1)), ("a", "X", ["r"], day(1)), ("a", "X", ["r"], day(2)),
         ("a", None, ["r", "g"], day(4)), ("a", "X", ["r"], day(5)), ("a", "X", ["r"], day(3)),
         ("b", None, None, day(1)), ("b", None, None, day(9)), (None, "n", None, day(1))],
        "id string, name string, colors array<string>, fetched_at timestamp")
    got = card_versions(cards).orderBy("id", "version").select(
        "id", "version", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "changed", "name").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, 1, 4, [], "X"), ("a", 2, 4, 5, ["colors", "name"], None),
        ("a", 3, 5, None, ["colors", "name"], "X"), ("b", 1, 1, None, [], None)]


def test_ids_outlast_the_feed(spark, sf001, tmp_path):
    first = id_registry(spark, sf001)
    again = id_registry(spark, sf001, first.inputFiles()[0].rsplit("/", 1)[0])
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    assert first.select("kind", "source_id").distinct().count() == first.count()
    assert first.select("id").distinct().count() == first.count()

    gone = spark.createDataFrame([("card", "left long ago", "its-id")], "kind string, source_id string, id string")
    gone.write.parquet(str(tmp_path / "last"))
    kept = id_registry(spark, sf001, str(tmp_path / "last")).where("source_id = 'left long ago'").first()
    assert (kept.id, kept.in_feed, kept.published) == ("its-id", False, False)
    gone.unionAll(gone).write.parquet(str(tmp_path / "doubled"))
    with pytest.raises(ValueError, match="more than once"):
        id_registry(spark, sf001, str(tmp_path / "doubled"))


def test_a_build_on_its_own_result_changes_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "root")
    build_dataset(spark, sf001, root)
    before = read_document_files(spark, promoted_folder(spark, root)).collect()
    listing = build_dataset(spark, sf001, root).collect()
    after = read_document_files(spark, promoted_folder(spark, root)).collect()
    assert sorted(before) == sorted(after) and len(before) > 0
    nested = [r for r in listing if r.folder == "json_nested"]
    assert len(nested) == len(before) and not any(r.minted for r in nested)
    published = {r.source_id for r in id_registry(spark, sf001).where("published AND kind = 'card'").collect()}
    flat = {r.path.rsplit("_", 1)[1][:-5]: r.minted for r in listing if r.path.startswith("cards/")}
    assert published == {key for key, minted in flat.items() if not minted}
