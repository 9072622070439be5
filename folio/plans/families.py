"""Families of cards and sets: link components, parent chains, near-duplicate texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import terms, upper_code
from folio.operators.graph import connected_components, resolve_roots
from folio.operators.similarity import near_duplicate_pairs
from folio.plans.feeds import latest_cards, latest_sets


def related_card_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printings connected through related-card links, transitively.

    Vertices are current card ids; an undirected edge joins a card and each
    related id that is also a current card.  Each card of a component of
    two or more gets the smallest id of its component and the size.
    """
    cards = latest_cards(spark, tables_dir, ["all_parts"])
    ids = cards.select(F.col("id").alias("dst"))
    edges = (cards.select(F.col("id").alias("src"), F.explode("all_parts.id").alias("dst"))
             .where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
             .join(ids, "dst", "left_semi"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("source_id"), F.col("component").alias("group_id"), "group_size")


def set_hierarchy_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each set code's root along its parent chain, with the number of steps.

    Codes on or leading into a cycle get NULL root and depth.
    """
    sets = latest_sets(spark, tables_dir, ["code", "parent_set_code"]).where(
        F.col("code").isNotNull())
    parents = sets.groupBy(upper_code(F.col("code")).alias("node")).agg(
        F.min(upper_code(F.col("parent_set_code"))).alias("parent"))
    return resolve_roots(parents).select(F.col("node").alias("code"),
                                         F.col("root").alias("root_code"), "depth")


def near_duplicate_texts(spark: SparkSession, tables_dir: str, threshold: float = 0.8,
                         min_terms: int = 8) -> DataFrame:
    """Pairs of card identities whose rules texts have Jaccard >= ``threshold``.

    An identity's text is that of its English printing with the smallest
    id; texts with fewer than ``min_terms`` distinct terms are left out.
    """
    cards = latest_cards(spark, tables_dir, ["lang", "oracle_id", "oracle_text"]).where(
        (F.col("lang") == "en") & F.col("oracle_text").isNotNull()
        & F.col("oracle_id").isNotNull())
    texts = cards.groupBy("oracle_id").agg(F.min_by("oracle_text", "id").alias("text"))
    docs = (texts.select(F.col("oracle_id").alias("doc"),
                         F.array_distinct(terms(F.col("text"))).alias("terms"))
            .where(F.size("terms") >= min_terms))
    return near_duplicate_pairs(docs, threshold).select(
        F.col("a").alias("oracle_a"), F.col("b").alias("oracle_b"), "jaccard")
