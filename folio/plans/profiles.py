"""Profiles of the current feed: counts, distributions and data-quality reports.

Every job starts from the current state of the feed (newest row per id)
pruned to the columns it needs, so the Parquet scan reads only those.
Aggregations are combinable (counts, min/max, ``min_by``) or Spark's
distinct aggregation, which dedupes map-side before the key shuffle, so a
hot set or artist does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.dates import partial_date
from folio.functions.text import fold_name, squeeze_lower, terms, upper_code
from folio.operators.ranking import sample_per_group
from folio.plans.feeds import latest_cards, latest_sets
from folio.sources.tables import read_table

FORMATS = ["standard", "pioneer", "modern", "legacy", "vintage", "commander", "pauper"]
COLOURS = ["W", "U", "B", "R", "G"]  # colour letters in the customary WUBRG order
CARD_IMAGE_KINDS = ["small", "normal", "large", "png", "art_crop", "border_crop"]
FACE_IMAGE_KINDS = ["small", "large"]
#: Cards whose image files are counted in one task.
CARDS_A_PART = 20_000


def printings_per_oracle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card identity: its most frequent name, printings, sets and languages."""
    cards = latest_cards(spark, tables_dir, ["oracle_id", "name", "set", "lang"]) \
        .where(F.col("oracle_id").isNotNull())
    # One pass: the deterministic mode breaks frequency ties by the lowest name.
    return cards.groupBy("oracle_id").agg(
        F.mode("name", deterministic=True).alias("name"),
        F.count(F.lit(1)).alias("n_printings"),
        F.countDistinct(upper_code(F.col("set"))).alias("n_sets"),
        F.countDistinct("lang").alias("n_langs"))


def first_printing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card identity, its earliest printing (undated printings last)."""
    cards = latest_cards(spark, tables_dir, ["oracle_id", "set", "collector_number",
                                             "released_at"]).where(F.col("oracle_id").isNotNull())
    released = partial_date(F.col("released_at"))
    set_code = upper_code(F.col("set"))
    order = F.struct(released.isNull(), released, set_code, F.col("collector_number"), F.col("id"))
    best = F.min_by(F.struct(F.col("id").alias("source_id"), set_code.alias("set_code"),
                             released.alias("released")), order)
    return (cards.groupBy("oracle_id").agg(best.alias("b"))
            .select("oracle_id", "b.source_id", "b.set_code", "b.released"))


def legality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set, format and legality status: the number of cards."""
    cards = latest_cards(spark, tables_dir, ["set", "legalities"])
    per_format = F.array(*[F.struct(F.lit(f).alias("format"),
                                    F.col("legalities").getField(f).alias("status"))
                           for f in FORMATS])
    return (cards.select(upper_code(F.col("set")).alias("set_code"),
                         F.inline(per_format))
            .groupBy("set_code", "format", "status").agg(F.count(F.lit(1)).alias("n")))


def colour_identity(col) -> "F.Column":
    """The distinct W, U, B, R, G letters of an array, written in WUBRG order."""
    letters = F.array(*[F.lit(c) for c in COLOURS])
    present = F.filter(letters, lambda c: F.coalesce(F.array_contains(col, c), F.lit(False)))
    return F.array_join(present, "")


def color_identity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English cards per colour-identity combination, with distinct identities."""
    cards = latest_cards(spark, tables_dir, ["lang", "color_identity", "oracle_id"]) \
        .where(F.col("lang") == "en")
    return (cards.select(colour_identity(F.col("color_identity")).alias("identity"), "oracle_id")
            .groupBy("identity")
            .agg(F.count(F.lit(1)).alias("n_cards"),
                 F.countDistinct("oracle_id").alias("n_oracle")))


def face_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per face of two-faced, split and adventure cards."""
    cards = latest_cards(spark, tables_dir, ["card_faces"])
    faces = cards.select(F.col("id").alias("source_id"),
                         F.posexplode("card_faces").alias("face_no", "f"))
    return faces.select("source_id", F.col("face_no").cast("int").alias("face_no"),
                        "f.name", "f.mana_cost", "f.type_line", "f.oracle_text", "f.colors",
                        F.col("f.image_uris.small").alias("image_small"),
                        F.col("f.image_uris.large").alias("image_large"))


def multiverse_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup from each multiverse id to the printings carrying it."""
    cards = latest_cards(spark, tables_dir, ["multiverse_ids"])
    return (cards.select(F.explode("multiverse_ids").alias("multiverse_id"),
                         F.col("id").alias("source_id"))
            .where(F.col("multiverse_id").isNotNull()).distinct())


def multiverse_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiverse ids claimed by two or more printings."""
    return (multiverse_index(spark, tables_dir).groupBy("multiverse_id")
            .agg(F.count(F.lit(1)).alias("n_cards"),
                 F.array_sort(F.collect_list("source_id")).alias("source_ids"))
            .where(F.col("n_cards") >= 2))


def image_download_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct image files with their kind and how many printings use each."""
    cards = latest_cards(spark, tables_dir, ["image_uris", "card_faces"])
    own = F.array(*[F.struct(F.col("image_uris").getField(k).alias("uri"),
                             F.lit(k).alias("kind")) for k in CARD_IMAGE_KINDS])
    faces = F.flatten(F.transform(
        F.coalesce(F.col("card_faces"), F.array().cast(cards.schema["card_faces"].dataType)),
        lambda f: F.array(*[F.struct(f.getField("image_uris").getField(k).alias("uri"),
                                     F.lit(k).alias("kind")) for k in FACE_IMAGE_KINDS])))
    # A card is one row here, so its distinct references are simply counted.
    refs = cards.select(F.inline(F.array_distinct(F.concat(own, faces)))).where(F.col("uri").isNotNull())
    # Nearly every file has one card: the counts take memory for each of them, so parts grow in number, not in size.
    parts = 1 + read_table(spark, tables_dir, "feed_cards", ["id"]).count() // CARDS_A_PART
    return refs.repartition(parts, "uri", "kind").groupBy("uri", "kind").agg(F.count(F.lit(1)).alias("n_cards"))


def language_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and language: printings and distinct collector numbers."""
    cards = latest_cards(spark, tables_dir, ["set", "lang", "collector_number"])
    return (cards.groupBy(upper_code(F.col("set")).alias("set_code"), "lang")
            .agg(F.count(F.lit(1)).alias("n_cards"),
                 F.countDistinct("collector_number").alias("n_numbers")))


def cards_per_code(spark: SparkSession, tables_dir: str, english_only: bool = False) -> DataFrame:
    """``(code, n)``: latest cards per upper-case set code."""
    cards = latest_cards(spark, tables_dir, ["set", "lang"])
    if english_only:
        cards = cards.where(F.col("lang") == "en")
    return cards.groupBy(upper_code(F.col("set")).alias("code")).agg(
        F.count(F.lit(1)).alias("n"))


def release_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of release: sets released and the cards they hold."""
    sets = latest_sets(spark, tables_dir, ["code", "released_at"]).select(
        upper_code(F.col("code")).alias("code"),
        F.trunc(partial_date(F.col("released_at")), "month").alias("month"))
    counts = cards_per_code(spark, tables_dir)
    return (sets.join(counts, "code", "left")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_sets"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_cards")))


def block_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block: its sets, release span and the cards of its set codes."""
    sets = latest_sets(spark, tables_dir, ["block", "code", "released_at"]) \
        .where(F.col("block").isNotNull())
    released = partial_date(F.col("released_at"))
    spans = sets.groupBy("block").agg(F.count(F.lit(1)).alias("n_sets"),
                                      F.min(released).alias("first_release"),
                                      F.max(released).alias("last_release"))
    codes = sets.select("block", upper_code(F.col("code")).alias("code")).distinct()
    cards = (codes.join(cards_per_code(spark, tables_dir), "code")
             .groupBy("block").agg(F.sum("n").cast("bigint").alias("n_cards")))
    return (spans.join(cards, "block", "left")
            .select("block", "n_sets", "first_release", "last_release",
                    F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards")))


def _artist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = latest_cards(spark, tables_dir, ["artist"])
    artist = F.trim(F.col("artist"))
    return (cards.select(artist.alias("artist")).where(F.col("artist") != "")
            .groupBy("artist").agg(F.count(F.lit(1)).alias("n_cards")))


def top_artists(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` artists credited on the most printings, ranked 1..n."""
    top = _artist_counts(spark, tables_dir).orderBy(F.col("n_cards").desc(), "artist").limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n_cards").desc(), "artist"))
    return top.select(rank.cast("int").alias("rank"), "artist", "n_cards")


def approx_top_artists(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Artists credited on at least ``share`` of printings, with their counts.

    The per-artist count is a combinable aggregation (one pass, map-side
    partial counts), so it is exact at the price of a sketch; ``N`` is one
    scalar brought to the driver.
    """
    counts = _artist_counts(spark, tables_dir)
    total = counts.agg(F.sum("n_cards")).first()[0] or 0
    return (counts.where(F.col("n_cards") >= F.lit(share * total))
            .select("artist", F.col("n_cards").cast("double").alias("n_est")))


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist credits that differ only by letter case or spacing."""
    cards = latest_cards(spark, tables_dir, ["artist"]).where(F.col("artist").isNotNull())
    return (cards.groupBy(squeeze_lower(F.col("artist")).alias("norm_artist"))
            .agg(F.array_sort(F.collect_set("artist")).alias("variants"),
                 F.count(F.lit(1)).alias("n_cards"))
            .where(F.size("variants") >= 2))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card names written in several ways (case, spacing, Unicode form)."""
    cards = latest_cards(spark, tables_dir, ["name"]).where(F.col("name").isNotNull())
    return (cards.groupBy(fold_name(F.col("name")).alias("norm_name"))
            .agg(F.array_sort(F.collect_set("name")).alias("variants"),
                 F.count(F.lit(1)).alias("n_cards"))
            .where(F.size("variants") >= 2))


def collector_number_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector numbers without a digit, or repeated within a set and language."""
    cards = latest_cards(spark, tables_dir, ["set", "lang", "collector_number"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("set")).alias("set_code"), "lang",
        "collector_number")
    no_digit = (cards.where(~F.coalesce(F.col("collector_number").rlike("[0-9]"), F.lit(False)))
                .withColumn("reason", F.lit("no_digit")))
    keys = ["set_code", "lang", "collector_number"]
    repeated_keys = (cards.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1).drop("n"))
    repeated = cards.join(repeated_keys, keys, "left_semi").withColumn("reason", F.lit("repeated"))
    return no_digit.unionByName(repeated).select("source_id", "set_code", "lang",
                                                 "collector_number", "reason")


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related-card links between printings; ``dangling`` when the target is absent."""
    cards = latest_cards(spark, tables_dir, ["all_parts"])
    links = (cards.select(F.col("id").alias("source_id"), F.explode("all_parts").alias("p"))
             .select("source_id", F.col("p.id").alias("related_id"),
                     F.col("p.component").alias("component"))
             .where(F.col("related_id").isNotNull()
                    & (F.col("related_id") != F.col("source_id")))
             .distinct())
    present = cards.select(F.col("id").alias("related_id"), F.lit(False).alias("dangling"))
    return (links.join(present, "related_id", "left")
            .select("source_id", "related_id", "component",
                    F.coalesce("dangling", F.lit(True)).alias("dangling")))


def oracle_text_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index of rules text: per term, identities and printings using it."""
    cards = latest_cards(spark, tables_dir, ["lang", "oracle_text", "oracle_id"]) \
        .where((F.col("lang") == "en") & F.col("oracle_text").isNotNull())
    postings = cards.select("id", "oracle_id",
                            F.explode(F.array_distinct(terms(F.col("oracle_text")))).alias("term"))
    return postings.groupBy("term").agg(F.countDistinct("oracle_id").alias("n_oracle"),
                                        F.count(F.lit(1)).alias("n_cards"))


def reprint_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set, the share of printings reprinting an identity seen earlier."""
    cards = latest_cards(spark, tables_dir, ["set", "oracle_id", "released_at"]).select(
        upper_code(F.col("set")).alias("set_code"), "oracle_id",
        partial_date(F.col("released_at")).alias("released"))
    first = (cards.where(F.col("oracle_id").isNotNull()).groupBy("oracle_id")
             .agg(F.min("released").alias("first_released")))
    flagged = cards.join(first, "oracle_id", "left").withColumn(
        "reprint", F.coalesce(F.col("released") > F.col("first_released"), F.lit(False)))
    return (flagged.groupBy("set_code")
            .agg(F.count(F.lit(1)).alias("n_cards"),
                 F.sum(F.col("reprint").cast("bigint")).alias("n_reprints"))
            .select("set_code", "n_cards", "n_reprints",
                    (F.col("n_reprints") / F.col("n_cards")).cast("double").alias("share")))


def orphan_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose set code matches no set of the feed."""
    cards = latest_cards(spark, tables_dir, ["set", "collector_number", "name"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("set")).alias("set_code"),
        "collector_number", "name")
    codes = latest_sets(spark, tables_dir, ["code"]).select(
        upper_code(F.col("code")).alias("set_code"))
    return cards.join(codes, "set_code", "left_anti").select(
        "source_id", "set_code", "collector_number", "name")


def childless_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of the feed that no card points to."""
    sets = latest_sets(spark, tables_dir, ["code", "name", "set_type"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("code")).alias("code"), "name",
        "set_type")
    used = latest_cards(spark, tables_dir, ["set"]).select(upper_code(F.col("set")).alias("code"))
    return sets.join(used, "code", "left_anti").select("source_id", "code", "name", "set_type")


def set_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets whose declared card count differs from the English cards delivered."""
    sets = latest_sets(spark, tables_dir, ["code", "card_count"]).select(
        F.col("id").alias("source_id"), upper_code(F.col("code")).alias("code"),
        F.col("card_count").alias("declared"))
    actual = cards_per_code(spark, tables_dir, english_only=True)
    joined = sets.join(actual, "code", "left").withColumn(
        "actual", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    return (joined.where(F.col("declared").isNull() | (F.col("declared") != F.col("actual")))
            .select("source_id", "code", "declared", "actual",
                    (F.col("actual") - F.col("declared")).alias("difference")))


def approx_distinct_names(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per set: exact card count and a HyperLogLog++ estimate of distinct identities."""
    cards = latest_cards(spark, tables_dir, ["set", "oracle_id"])
    return (cards.groupBy(upper_code(F.col("set")).alias("set_code"))
            .agg(F.count(F.lit(1)).alias("n_cards"),
                 F.approx_count_distinct("oracle_id", rsd).cast("double").alias("n_oracle_est")))


def approx_cmc_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of mana value per set type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    a group of any size costs bounded memory; the rank error is at most
    ``n / accuracy``.
    """
    cards = latest_cards(spark, tables_dir, ["lang", "cmc", "set_type"]) \
        .where((F.col("lang") == "en") & F.col("cmc").isNotNull())
    q = F.percentile_approx("cmc", [0.5, 0.9, 0.99], accuracy)
    return (cards.groupBy("set_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("set_type", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def sample_cards_per_set(spark: SparkSession, tables_dir: str, k: int = 5,
                         seed: int = 20260901) -> DataFrame:
    """A reproducible uniform sample of up to ``k`` printings per set."""
    cards = latest_cards(spark, tables_dir, ["set"]).select(
        upper_code(F.col("set")).alias("set_code"), F.col("id").alias("source_id"))
    return sample_per_group(cards, ["set_code"], "source_id", k, seed).select("set_code",
                                                                              "source_id")


# Expected results of these jobs as SQL (DuckDB, tables as views under their names).
_LATEST_CARDS_CTE = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
    FROM feed_cards WHERE id IS NOT NULL)
  WHERE rn = 1),
latest_sets AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
    FROM feed_sets WHERE id IS NOT NULL)
  WHERE rn = 1)
"""

LANGUAGE_COVERAGE_SQL = _LATEST_CARDS_CTE + """
SELECT upper("set") AS set_code, lang, count(*) AS n_cards,
       count(DISTINCT collector_number) AS n_numbers
FROM latest GROUP BY ALL
"""

LEGALITY_COUNTS_SQL = _LATEST_CARDS_CTE + """
SELECT set_code, format, status, count(*) AS n FROM (
""" + "\n  UNION ALL\n".join(
    f"  SELECT upper(\"set\") AS set_code, '{f}' AS format, legalities.{f} AS status FROM latest"
    for f in FORMATS) + """
) GROUP BY ALL
"""

COLOR_IDENTITY_COUNTS_SQL = _LATEST_CARDS_CTE + """
SELECT concat_ws('', """ + ", ".join(
    f"CASE WHEN list_contains(color_identity, '{c}') THEN '{c}' END" for c in COLOURS) + """
       ) AS identity,
       count(*) AS n_cards, count(DISTINCT oracle_id) AS n_oracle
FROM latest WHERE lang = 'en' GROUP BY 1
"""

TOP_ARTISTS_SQL = _LATEST_CARDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_cards DESC, artist) AS INTEGER) AS rank,
       artist, n_cards
FROM (SELECT trim(artist) AS artist, count(*) AS n_cards FROM latest
      WHERE trim(artist) <> '' GROUP BY 1)
ORDER BY n_cards DESC, artist LIMIT 10
"""

MULTIVERSE_INDEX_SQL = _LATEST_CARDS_CTE + """
SELECT DISTINCT multiverse_id, source_id FROM (
  SELECT unnest(multiverse_ids) AS multiverse_id, id AS source_id FROM latest)
WHERE multiverse_id IS NOT NULL
"""

ORPHAN_CARDS_SQL = _LATEST_CARDS_CTE + """
SELECT id AS source_id, upper("set") AS set_code, collector_number, name FROM latest c
WHERE NOT EXISTS (SELECT 1 FROM latest_sets s WHERE upper(s.code) = upper(c."set"))
"""

CHILDLESS_SETS_SQL = _LATEST_CARDS_CTE + """
SELECT id AS source_id, upper(code) AS code, name, set_type FROM latest_sets s
WHERE NOT EXISTS (SELECT 1 FROM latest c WHERE upper(c."set") = upper(s.code))
"""

SET_COUNT_MISMATCH_SQL = _LATEST_CARDS_CTE + """
SELECT s.id AS source_id, upper(s.code) AS code, s.card_count AS declared,
       coalesce(a.n, 0) AS actual, coalesce(a.n, 0) - s.card_count AS difference
FROM latest_sets s
LEFT JOIN (SELECT upper("set") AS code, count(*) AS n FROM latest WHERE lang = 'en'
           GROUP BY 1) a ON a.code = upper(s.code)
WHERE s.card_count IS NULL OR s.card_count <> coalesce(a.n, 0)
"""

PRINTINGS_PER_ORACLE_SQL = _LATEST_CARDS_CTE + """,
names AS (SELECT oracle_id, name, count(*) AS n FROM latest
          WHERE oracle_id IS NOT NULL GROUP BY ALL),
best AS (SELECT oracle_id, name FROM (
           SELECT *, row_number() OVER (PARTITION BY oracle_id ORDER BY n DESC, name) AS r
           FROM names) WHERE r = 1)
SELECT l.oracle_id, b.name, count(*) AS n_printings, count(DISTINCT upper(l."set")) AS n_sets,
       count(DISTINCT l.lang) AS n_langs
FROM latest l JOIN best b USING (oracle_id) GROUP BY l.oracle_id, b.name
"""

TOKEN_LINKS_SQL = _LATEST_CARDS_CTE + """,
links AS (SELECT DISTINCT id AS source_id, p.id AS related_id, p.component AS component
          FROM (SELECT id, unnest(all_parts) AS p FROM latest)
          WHERE p.id IS NOT NULL AND p.id <> id)
SELECT source_id, related_id, component,
       NOT EXISTS (SELECT 1 FROM latest c WHERE c.id = links.related_id) AS dangling
FROM links
"""

MULTIVERSE_ID_CONFLICTS_SQL = _LATEST_CARDS_CTE + """
SELECT multiverse_id, count(*) AS n_cards, list_sort(list(source_id)) AS source_ids
FROM (SELECT DISTINCT unnest(multiverse_ids) AS multiverse_id, id AS source_id FROM latest)
WHERE multiverse_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

FACE_ROWS_SQL = _LATEST_CARDS_CTE + """
SELECT id AS source_id, CAST(i - 1 AS INTEGER) AS face_no, f.name, f.mana_cost, f.type_line,
       f.oracle_text, f.colors, f.image_uris.small AS image_small,
       f.image_uris.large AS image_large
FROM (SELECT id, unnest(card_faces) AS f, generate_subscripts(card_faces, 1) AS i FROM latest)
"""

IMAGE_DOWNLOAD_LIST_SQL = _LATEST_CARDS_CTE + """,
refs AS (
""" + "\n  UNION ALL\n".join(
    [f"  SELECT id, image_uris.{k} AS uri, '{k}' AS kind FROM latest" for k in CARD_IMAGE_KINDS]
    + [f"  SELECT id, f.image_uris.{k} AS uri, '{k}' AS kind "
       f"FROM (SELECT id, unnest(card_faces) AS f FROM latest)" for k in FACE_IMAGE_KINDS]) + """)
SELECT uri, kind, count(DISTINCT id) AS n_cards FROM refs WHERE uri IS NOT NULL GROUP BY ALL
"""

COLLECTOR_NUMBER_ANOMALIES_SQL = _LATEST_CARDS_CTE + """,
c AS (SELECT id AS source_id, upper("set") AS set_code, lang, collector_number FROM latest)
SELECT source_id, set_code, lang, collector_number, 'no_digit' AS reason FROM c
WHERE NOT regexp_matches(collector_number, '[0-9]')
UNION ALL
SELECT source_id, set_code, lang, collector_number, 'repeated' AS reason FROM c
WHERE (set_code, lang, collector_number) IN (
  SELECT (set_code, lang, collector_number) FROM c GROUP BY ALL HAVING count(*) > 1)
"""
