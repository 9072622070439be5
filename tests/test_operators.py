import random

import pytest
from pyspark.sql import functions as F

from folio.functions.codes import natural_order_columns
from folio.operators.graph import connected_components, resolve_roots
from folio.operators.identity import (CARD_COLUMNS, SET_COLUMNS, assert_unique_previous,
                                      reconcile)
from folio.operators.latest import latest_by_key
from folio.operators.ranking import group_positions, sample_per_group
from folio.operators.similarity import near_duplicate_pairs

UUID_RE = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def test_reconcile_vector(spark):
    prev = spark.createDataFrame(
        [("i1", "s1"), ("i2", "s2"), ("i4", "s4"), ("i5", None)], "id string, source_id string")
    up = spark.createDataFrame(
        [("AAA", "Renamed", "s1"), ("BBB", None, "s2"), ("CCC", "Fresh", "s3"),
         ("DDD", "No key", None)], "code string, name string, source_id string")
    out = reconcile(prev, up, SET_COLUMNS).collect()
    rows = {(r.code, r.source_id, r.status): r for r in out}
    assert rows[("AAA", "s1", "kept")].id == "i1"
    assert rows[("BBB", "s2", "kept")].name is None and rows[("BBB", "s2", "kept")].id == "i2"
    removed = sorted(r.id for r in out if r.status == "removed")
    assert removed == ["i4", "i5"]
    assert all(r.code is None and r.source_id is None for r in out if r.status == "removed")
    new = [r for r in out if r.status == "new"]
    assert sorted(r.code for r in new) == ["CCC", "DDD"]
    ids = spark.createDataFrame([(r.id,) for r in new], "id string")
    assert ids.where(F.col("id").rlike(UUID_RE)).count() == 2


def test_reconcile_repeats_multiply_and_empty_previous(spark):
    prev = spark.createDataFrame([("i1", "s1"), ("i1b", "s1")], "id string, source_id string")
    up = spark.createDataFrame([("A", "1", "n", "s1"), ("A", "1", "n", "s1")],
                               "set_code string, collector_number string, name string, "
                               "source_id string")
    assert reconcile(prev, up, CARD_COLUMNS).count() == 4
    with pytest.raises(ValueError):
        assert_unique_previous(prev)
    empty = spark.createDataFrame([], "id string, source_id string")
    out = reconcile(empty, up, CARD_COLUMNS).collect()
    assert {r.status for r in out} == {"new"} and len({r.id for r in out}) == 2


def test_latest_by_key_ignores_order_and_stale_rows(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 2, "stale-late"), ("a", 3, "new"),
            ("b", 5, "only"), (None, 9, "no key")]
    df = spark.createDataFrame(rows, "id string, v int, x string")
    out = {r.id: r.x for r in latest_by_key(df, "id", "v").collect()}
    assert out == {"a": "new", "b": "only"}
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(3)
    assert {r.id: r.x for r in latest_by_key(shuffled, "id", "v").collect()} == out


def test_natural_order_of_collector_numbers(spark):
    codes = ["10", "2", "1a", "A1", "1", "2016EU", "2016NA", "2018A", "2018NA", "abc", "*36",
             "1★"]
    df = spark.createDataFrame([("S", c, f"id{i}") for i, c in enumerate(codes)],
                               "set_code string, collector_number string, source_id string")
    order = natural_order_columns(F.col("collector_number"), F.col("source_id"))
    got = [r.collector_number for r in df.orderBy(*order).collect()]
    assert got == ["1", "1★", "1a", "2", "10", "2016NA", "2016EU", "2018NA", "2018A", "*36", "A1", "abc"]


def test_group_positions_matches_a_sort(spark):
    rnd = random.Random(7)
    # One hot group holds most rows; NULL group key included.
    rows = [("HOT" if rnd.random() < 0.7 else rnd.choice(["A", "B", None]),
             str(rnd.randint(1, 50)) + rnd.choice(["", "a", "★"]), f"id{i:04d}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, c string, id string").repartition(5)
    got = {r.id: r.position for r in group_positions(
        df, ["g"], natural_order_columns(F.col("c"), F.col("id"))).collect()}
    expected = {}
    ranked = df.withColumn("__k", F.struct(*natural_order_columns(F.col("c"), F.col("id"))))
    by_group = {}
    for r in ranked.collect():
        by_group.setdefault(r.g, []).append((r["__k"], r.id))
    for members in by_group.values():
        for pos, (_, ident) in enumerate(sorted(members, key=lambda m: _sortable(m[0])), 1):
            expected[ident] = pos
    assert got == expected


def _sortable(key):
    return tuple((v is not None, v) for v in key)


def test_sample_per_group_sizes_and_repeatability(spark):
    rows = [("HOT", f"h{i}") for i in range(300)] + [("S", "s1"), ("S", "s2")]
    df = spark.createDataFrame(rows, "g string, id string")
    a = sample_per_group(df, ["g"], "id", 5, seed=1, salts=8).collect()
    b = sample_per_group(df, ["g"], "id", 5, seed=1, salts=8).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sizes = {}
    for r in a:
        sizes[r.g] = sizes.get(r.g, 0) + 1
    assert sizes == {"HOT": 5, "S": 2}


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_connected_components_brute_force(spark):
    rnd = random.Random(3)
    verts = [f"v{i:03d}" for i in range(120)]
    edges = [(rnd.choice(verts), rnd.choice(verts)) for _ in range(90)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    edges += [("hub", f"v{i:03d}") for i in range(0, 120, 3)]   # a high-degree vertex
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_resolve_roots_with_cycle(spark):
    parents = spark.createDataFrame(
        [("A", None), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "E"), ("F", "ZZZ"),
         ("X", "Y"), ("Y", "X"), ("W", "X")], "node string, parent string")
    got = {r.node: (r.root, r.depth) for r in resolve_roots(parents).collect()}
    assert got == {"A": ("A", 0), "B": ("A", 1), "C": ("A", 2), "D": ("A", 3), "E": ("E", 0),
                   "F": ("F", 0), "X": (None, None), "Y": (None, None), "W": (None, None)}


def test_near_duplicates_against_brute_force(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(60)]
    base = [rnd.sample(vocab, 20) for _ in range(15)]
    docs = []
    for i in range(60):
        terms = list(base[i % 15])
        for _ in range(rnd.choice([0, 1, 2, 4, 8])):
            terms[rnd.randrange(len(terms))] = rnd.choice(vocab)
        docs.append((f"d{i:03d}", sorted(set(terms))))
    df = spark.createDataFrame(docs, "doc string, terms array<string>")
    got = {(r.a, r.b): r.jaccard for r in near_duplicate_pairs(df, 0.8).collect()}
    expected = {}
    for i, (a, ta) in enumerate(docs):
        for b, tb in docs[i + 1:]:
            j = len(set(ta) & set(tb)) / len(set(ta) | set(tb))
            if j >= 0.8:
                expected[(min(a, b), max(a, b))] = j
    assert set(got) <= set(expected)
    assert len(got) >= 0.9 * len(expected)
    for k, v in got.items():
        assert v == pytest.approx(expected[k])


def test_similar_across_against_brute_force(spark):
    from folio.operators.similarity import char_ngrams, similar_across
    rnd = random.Random(5)
    words = ["ember", "drake", "sigil", "tithe", "vault", "surge", "omen", "pact", "wyrm"]
    feed = [f"{rnd.choice(words)} {rnd.choice(words)} {rnd.choice(words)}" for _ in range(40)]
    # Made-up scraped names: copies of feed names with one or two typing errors.
    scraped = []
    for i in range(40):
        name = list(rnd.choice(feed))
        for _ in range(rnd.choice([0, 1, 2])):
            name[rnd.randrange(len(name))] = rnd.choice("abcdefghij")
        scraped.append("".join(name))
    left = spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(scraped)], "doc string, t string")
    right = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(feed)], "doc string, t string")
    lt = left.select("doc", char_ngrams(F.col("t")).alias("terms"))
    rt = right.select("doc", char_ngrams(F.col("t")).alias("terms"))
    got = {(r.left_doc, r.right_doc) for r in similar_across(lt, rt, 0.5).collect()}

    def grams(t):
        p = f" {t} "
        return {p[i:i + 3] for i in range(len(p) - 2)}
    expected = set()
    for i, a in enumerate(scraped):
        for j, b in enumerate(feed):
            ga, gb = grams(a), grams(b)
            if len(ga & gb) / len(ga | gb) >= 0.5:
                expected.add((f"s{i}", f"f{j}"))
    assert got <= expected
    assert len(got) >= 0.9 * len(expected)
