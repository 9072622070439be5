"""Readers and writers on inputs that are easy to get wrong; all rows are made up for the tests."""

from pyspark.sql import functions as F

from folio.functions.codes import natural_order_columns
from folio.functions.text import terms
from folio.plans import streams
from folio.sources.json_text import digits_to_bigint, is_json_object


def test_streams_read_folder_tables_and_resume(spark, sf001, tmp_path):
    sets = spark.read.parquet(f"{sf001}/feed_sets.parquet")
    expected = streams.stream_set_upserts(spark, sf001)
    parts = sets.randomSplit([0.5, 0.5], seed=1)
    target, folder = str(tmp_path / "target"), str(tmp_path / "feed_sets.parquet")
    for part in parts:
        part.repartition(2).write.mode("append").parquet(folder)
        got = streams.stream_set_upserts(spark, str(tmp_path), target)
    assert expected.count() > 0
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in expected.collect())


def test_long_digits(spark):
    df = spark.createDataFrame([("1234567890123456789",), ("99999999999999999999",)], "t string")
    assert [r[0] for r in df.select(digits_to_bigint(F.col("t"))).collect()] == [1234567890123456789, None]
    codes = ["9" * 40, "1" + "0" * 40, "7", "007a"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    assert [r.c for r in df.orderBy(*natural_order_columns(F.col("c"), F.col("c"))).collect()] == [
        "7", "007a", "9" * 40, "1" + "0" * 40]


def test_one_object_only(spark):
    df = spark.createDataFrame([('{"a":1} {"b":2}',), (' {"a":[1,{"b":2}]} ',), ('{"a":1},{"b":2}',), (None,)], "t string")
    assert [r[0] for r in df.select(is_json_object(F.col("t"))).collect()] == [False, True, False, False]


def test_terms_keep_dotted_capitals_whole(spark):
    assert len(spark.createDataFrame([("İstanbul II",)], "t string").select(terms(F.col("t"))).first()[0]) == 2
