import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from folio.operators.latest import latest_by_key
from folio.streaming.lateness import stream_arrival_counts, stream_late_rows, with_max_before
from folio.streaming.upserts import current_table, upsert_latest

DDL = "id string, x string, fetched_at timestamp"


def _land(spark, folder, name, rows):
    """Land one flat Parquet file, as a feed delivery would."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"id": [r[0] for r in rows], "x": [r[1] for r in rows],
                      "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us", "UTC"))})
    pq.write_table(table, f"{folder}/{name}.parquet")


def t(hours):
    return dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def test_upserts_survive_restart(spark, tmp_path):
    src, target = str(tmp_path / "src"), str(tmp_path / "target")
    _land(spark, src, "part1", [("a", "v1", t(1)), ("b", "v1", t(1)), (None, "no key", t(1))])
    _land(spark, src, "part2", [("a", "v3", t(3)), ("a", "v3", t(3))])
    first = upsert_latest(spark, src, DDL, target, files_per_batch=1).collect()
    assert {r.id: r.x for r in first} == {"a": "v3", "b": "v1"}
    # A stale late version and a new key land after a stop; the rerun resumes.
    _land(spark, src, "part3", [("a", "v2-stale", t(2)), ("c", "v1", t(4))])
    second = upsert_latest(spark, src, DDL, target, files_per_batch=1)
    everything = spark.read.schema(DDL).parquet(src)
    assert sorted(map(tuple, second.collect())) == sorted(
        map(tuple, latest_by_key(everything, "id", "fetched_at").collect()))
    assert spark.read.parquet(f"{target}/quarantine").count() == 1


def test_a_batch_rewrites_only_the_parts_it_touches(spark, tmp_path):
    src, target = str(tmp_path / "src"), str(tmp_path / "target")
    _land(spark, src, "part1", [(f"k{i}", "v1", t(1)) for i in range(40)])
    upsert_latest(spark, src, DDL, target)
    before = {r[0] for r in current_table(spark, target, DDL).select("_metadata.file_path").distinct().collect()}
    _land(spark, src, "part2", [("k7", "v2", t(2))])
    table = upsert_latest(spark, src, DDL, target)
    after = {r[0] for r in table.select("_metadata.file_path").distinct().collect()}
    assert len(before - after) == len(after - before) == 1 and len(before) > 10
    assert {r.id: r.x for r in table.collect()} == {f"k{i}": "v2" if i == 7 else "v1" for i in range(40)}


def _late(rows):
    """Rows more than an hour behind the greatest time before them, and by how much."""
    newest, late = None, []
    for key, _, at in rows:
        if newest and newest - at > dt.timedelta(hours=1):
            late.append((key, int((newest - at).total_seconds())))
        newest = max(newest or at, at)
    return sorted(late)


def test_lateness_follows_paths_whatever_lands_first(spark, tmp_path):
    src, target = str(tmp_path / "src"), str(tmp_path / "target")
    first = [("a", "", t(5)), ("b", "", t(3)), ("a", "", t(9)), ("c", "", t(7.5))]
    second = [("d", "", t(8.5)), ("e", "", t(1)), ("e", "", t(1.25))]
    _land(spark, src, "p2", second)
    assert stream_late_rows(spark, src, DDL, target).count() == 2
    _land(spark, src, "p1", first)
    got = stream_late_rows(spark, src, DDL, target)
    assert sorted((r.id, r.lag_seconds) for r in got.collect()) == _late(first + second)
    counts = stream_arrival_counts(spark, src, DDL, str(tmp_path / "counts"), files_per_batch=1).collect()
    assert sum(r.late_rows for r in counts) == len(_late(first + second))
    assert {r.distinct_ids for r in counts if r.rows == 2} == {1}


def test_running_maximum_crosses_ranges_of_one_file(spark):
    times = [(i * 37) % 50 for i in range(50)]
    rows = spark.createDataFrame([("f", i, t(h)) for i, h in enumerate(times)],
                                 "_file string, _row bigint, fetched_at timestamp")
    got = with_max_before(rows, range_rows=7).orderBy("_row").select(
        (F.unix_seconds("max_before") - int(t(0).timestamp())) / 3600).collect()
    assert [r[0] for r in got] == [max(times[:i], default=None) for i in range(50)]


def test_late_rows_in_stored_order(spark, tmp_path):
    src, target = str(tmp_path / "src"), str(tmp_path / "target")
    _land(spark, src, "p1", [("a", "", t(5)), ("b", "", t(3)), ("c", "", t(4.5))])
    _land(spark, src, "p2", [("d", "", t(1)), ("e", "", t(6)), ("f", "", t(5.5))])
    got = sorted((r.id, r.lag_seconds) for r in
                 stream_late_rows(spark, src, DDL, target, files_per_batch=1).collect())
    assert got == [("b", 7200), ("d", 14400)]
