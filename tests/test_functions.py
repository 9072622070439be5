import json
from pyspark.sql import functions as F

from folio.functions.codes import natural_order_key, pad_code
from folio.functions.text import fold_name, slug, terms

CODE_VECTORS = [
    # code, natural key (prefix, number, suffix), padded form
    ("1", ("", 1, ""), "00001"),
    ("1a", ("", 1, "a"), "00001a"),
    ("1★", ("", 1, "*"), "00001★"),
    ("10*", ("", 10, "*"), "00010★"),
    ("*36", ("*", 36, ""), "★00036"),
    ("7†", ("", 7, "†"), "00007†"),
    ("A1", ("A", 1, ""), "A00001"),
    ("2016NA", ("", 2016, "A"), "02016NA"),
    ("2016EU", ("", 2016, "U"), "02016EU"),
    ("2018A", ("", 2018, "A"), "02018A"),
    ("1N03", ("", 103, "N03"), "00001N03"),
    ("2019-1", ("", 20191, "-1"), "02019-1"),
    ("a1 2007", ("a", 12007, " 2007"), "a00001 2007"),
    ("123456", ("", 123456, ""), "123456"),
    ("abc", ("abc", None, ""), "abc00000"),
    ("", ("", None, ""), "00000"),
]


def test_code_vectors(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CODE_VECTORS], "c string")
    rows = df.select("c", natural_order_key(F.col("c")).alias("k"),
                     pad_code(F.col("c")).alias("p")).collect()
    got = {r.c: (r.k.prefix, r.k.number, r.k.suffix, r.p) for r in rows}
    for code, (prefix, number, suffix), padded in CODE_VECTORS:
        g = got[code]
        assert (g[0], g[2], g[3]) == (prefix, suffix, padded), code
        assert (None if g[1] is None else int(g[1].digits or 0)) == (
            None if number is None else int(number)), code


DATE_VECTORS = [
    ("2004-07-15", "2004-07-15"), ("2004-07-15 x", "2004-07-15"), ("2004-7-5", "2004-07-05"),
    ("2004-07", "2004-07-01"), ("2004-07-??", "2004-07-01"), ("2004-02-30", "2004-02-01"),
    ("2004", "2004-01-01"), ("2004-13-01", "2004-01-01"), ("2004/07/15", "2004-01-01"),
    ("2004-7-5 x", "2004-01-01"), ("July 2004", None), ("98", None), ("0000", None), ("", None),
    (None, None),
]


SLUG_VECTORS = [
    ("Commander's Arsenal", "commander-s-arsenal"),
    ("From the Vault: Dragons", "from-the-vault-dragons"),
    ("URL/Convention Promos", "url-convention-promos"),
    ("10,000 Bolts", "10000-bolts"),
    ("Séance Æther", "seance-aether"),
    ("Œuvre Straße Łódź Ørn", "oeuvre-strasse-lodz-orn"),
    ("  --Ünïcödé--  ", "unicode"),
    ("Tokyo 東京 Night", "tokyo-night"),
    (None, ""),
]


def test_slugs(spark):
    df = spark.createDataFrame(SLUG_VECTORS, "t string, want string")
    for r in df.select("want", slug(F.col("t")).alias("got")).collect():
        assert r.got == r.want


def expected_escape(text):
    """JSON string as the documents need it: json.dumps with ASCII escapes, but
    every control other than newline and tab as \\u00XX."""
    out = json.dumps(text, ensure_ascii=True)
    for short, code in (("\\b", "\\u0008"), ("\\f", "\\u000c"), ("\\r", "\\u000d")):
        out = out.replace(short, code)
    return out


def test_fold_name_and_terms(spark):
    df = spark.createDataFrame([("Café  Noir X",)], "t string")
    row = df.select(fold_name(F.col("t")).alias("n"), terms(F.col("t")).alias("w")).first()
    assert row.n == "café noir x"
    assert row.w[0] == "cafe"
