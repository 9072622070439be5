"""Jobs whose memory and storage stay small however large their input is."""

import random
import tracemalloc

from pyspark.sql import functions as F

from folio.operators.similarity import best_matches, char_ngrams
from folio.plans import profiles
from folio.sources.snapshots import read_document_files


def grams(text):
    padded = f" {text} "
    return frozenset(padded[i:i + 3] for i in range(len(padded) - 2))


def test_best_matches_against_brute_force(spark):
    rnd = random.Random(3)
    words = ["ember", "drake", "sigil", "tithe", "vault", "surge", "omen", "pact"]
    feed = [(f"{rnd.choice(words)} {rnd.choice(words)}", f"o{i:02d}") for i in range(40)]
    # Made-up names: some copied, some misspelt, one unlike all others.
    wanted = [feed[0][0], feed[1][0], feed[2][0][:-1] + "x", feed[3][0] + "s", "qqqq zzzz"]

    def terms(rows, columns):
        return spark.createDataFrame(rows, columns).withColumn("terms", F.array_sort(char_ngrams(F.col("t"))))

    left = terms([(t,) for t in wanted * 2], "t string")
    got = {frozenset(r.terms): (r.label, r.jaccard)
           for r in best_matches(left, terms(feed, "t string, label string"), 0.6).collect()}
    expected = {}
    for text in wanted:
        own = grams(text)
        score, label = min((-len(own & grams(t)) / len(own | grams(t)), label) for t, label in feed)
        if -score >= 0.6:
            expected[own] = (label, -score)
    assert got == expected and len(got) == 4


def test_image_files_are_counted_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    kinds = profiles.CARD_IMAGE_KINDS
    uris = "struct<" + ",".join(f"{k}:string" for k in kinds) + ">"
    schema = (f"id string, fetched_at timestamp_ntz, image_uris {uris}, "
              "card_faces array<struct<image_uris:struct<small:string,large:string>>>")
    rows = spark.createDataFrame(
        [("a", None, ("s", None, None, None, None, None), [(("s", "l"),), (("s", None),)]),
         ("b", None, ("s", None, None, None, None, None), None),
         ("c", None, None, None)], schema).withColumn("fetched_at", F.timestamp_seconds(F.lit(0)))
    rows.write.parquet(f"{tmp_path}/feed_cards.parquet")
    monkeypatch.setattr(profiles, "CARDS_A_PART", 1)
    files = profiles.image_download_list(spark, str(tmp_path))
    assert sorted(map(tuple, files.collect())) == [("l", "large", 1), ("s", "small", 2)]
    assert files.rdd.getNumPartitions() == 4


def test_document_files_are_read_without_a_scan_of_each(spark, tmp_path):
    """Names are listed once; hidden files and folders are left out, and broken characters don't stop the read."""
    for name, body in (("a.json", b"{}"), ("b c%20+.json", b"\xc3"), ("d/e.json", b""), (".f.json", b"1"),
                       ("_g/h.json", b"2"), ("i.txt", b"3")):  # made-up files, one cut within a character
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body)
    files = read_document_files(spark, str(tmp_path))
    assert "FileScan" not in files._jdf.queryExecution().executedPlan().toString()
    assert {(r.path, r.size) for r in files.selectExpr("path", "octet_length(body) AS size").collect()} == {
        ("a.json", 2), ("b c%20+.json", 1), ("d/e.json", 0)}
