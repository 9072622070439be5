"""Benchmark passages in documents, found with spaced seeds.

A seed hashes the words at a few fixed offsets and ignores those between, so
a replaced word spoils only the seeds that look at it.  Seeds of the
benchmark items are joined with the seeds of every position of every
document.  Around each hit the item is laid over the document word by word,
and the pair counts as a leak when some run of 13 words (the whole item, if
shorter) agrees in four fifths of its words.  Everything is a DataFrame
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.session import broadcast_if_small, settle

#: Word offsets that each mask looks at.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 3, 4, 5))
SPAN = 8
RUN_WORDS = 13
AGREEMENT = 0.8


def words_of(text) -> Column:
    """Lower-case runs of letters and digits; a NULL text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(rows: DataFrame, *keep: str) -> DataFrame:
    """One row ``(*keep, at, seed)`` for each mask at each position of ``words``."""
    placed = (rows.where(F.size("words") >= SPAN)
              .select(*keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias("at")))
    hashes = [F.xxhash64(F.lit(m), *[F.get("words", F.col("at") + off) for off in mask])
              for m, mask in enumerate(MASKS)]
    return placed.select(*keep, "at", F.explode(F.array(*hashes)).alias("seed"))


def leaked_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Pairs of documents and the ``benchmark(item_id, text)`` items they hold.

    Returns ``(doc_id, item_id, start_word, matched_words, item_words, doc_key)``,
    one row per pair: the best place, how many of the item's words agree
    there, and a hash of id and text that names the document even if its id
    is NULL or repeated.  Items of fewer than 8 words are too common to
    prove a leak and match nothing, as do NULL and empty texts.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.xxhash64(id_column, text_column).alias("doc_key"))
    items = settle(benchmark.select("item_id", words_of(F.col("text")).alias("words"))
                   .where(F.size("words") >= SPAN)
                   .withColumn("item", F.xxhash64("item_id", "words")), "benchmark_items")
    seeds = settle(_seeds(items, "item").select("seed", "item", F.col("at").alias("item_at")).distinct(),
                   "benchmark_seeds")
    hits = settle(_seeds(docs.select("doc_key", words_of(F.col("text")).alias("words")), "doc_key")
                  .join(broadcast_if_small(seeds), "seed")
                  .select("doc_key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct(),
                  "seed_hits")
    places = hits.groupBy("doc_key").agg(F.collect_set(F.struct("item", "shift")).alias("places"))
    found = (docs.join(broadcast_if_small(settle(hits.select("doc_key").distinct(), "hit_documents")),
                       "doc_key", "left_semi")
             .dropDuplicates(["doc_key"]).join(places, "doc_key")
             .select("doc_key", "doc_id", words_of(F.col("text")).alias("words"), "places")
             .select("doc_key", "doc_id", "words", F.explode("places").alias("place"))
             .select("doc_key", "doc_id", "words", "place.item", "place.shift"))
    laid = (found.join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
            .withColumn("same", F.transform("item_words", lambda w, i: F.when(
                F.col("shift") + i >= 0, F.get("words", F.greatest(F.col("shift") + i, F.lit(0))) == w)
                .otherwise(False)))
            .withColumn("same", F.transform("same", lambda s: F.coalesce(s, F.lit(False)).cast("int"))))
    run = F.least(F.size("same"), F.lit(RUN_WORDS))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("same") - run + 1),
        lambda i: F.aggregate(F.slice("same", i, run), F.lit(0), lambda total, s: total + s)))
    total = F.aggregate("same", F.lit(0), lambda total, s: total + s)
    return (laid.where(best >= F.ceil(run * AGREEMENT))
            .select("doc_key", "doc_id", "item_id", "shift", total.alias("matched"),
                    F.size("item_words").alias("item_words"))
            .groupBy("doc_key", "item_id")
            .agg(F.first("doc_id").alias("doc_id"),
                 F.max(F.struct("matched", (-F.col("shift")).alias("before"), "item_words")).alias("best"))
            .select("doc_id", "item_id", F.greatest(-F.col("best.before"), F.lit(0)).alias("start_word"),
                    F.col("best.matched").alias("matched_words"), "best.item_words", "doc_key"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage; columns and other rows are unchanged."""
    leaks = settle(leaked_passages(docs, benchmark, id_column, text_column)
                   .select(F.col("doc_key").alias("__leak")).distinct(), "leaky_documents")
    return docs.join(broadcast_if_small(leaks), F.xxhash64(id_column, text_column) == F.col("__leak"),
                     "left_anti")


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage and its place."""
    return leaked_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("doc_key")
