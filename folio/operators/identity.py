"""Conforming upstream rows and keeping catalogue ids across refreshes.

Reconciliation is a full outer equi-join of the previous snapshot's
``(id, source_id)`` pairs with upstream rows on ``source_id = id``:

=============  ===========  ================================
key is in      ``id``       other columns
=============  ===========  ================================
both sides     previous id  upstream values, even NULL ones
upstream only  minted id    upstream values
previous only  previous id  NULL (``status`` = removed)
=============  ===========  ================================

NULL keys never pair and repeated keys multiply rows, as in SQL.  The
previous side is reduced to two narrow columns before the join, so the
shuffle carries ids, not documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import upper_code

CARD_COLUMNS = ["set_code", "collector_number", "name", "source_id"]
SET_COLUMNS = ["code", "name", "source_id"]


def conform_cards(feed_cards: DataFrame) -> DataFrame:
    """Upstream card columns the catalogue keeps, set codes upper-cased."""
    return feed_cards.select(upper_code(F.col("set")).alias("set_code"), "collector_number",
                             "name", F.col("id").alias("source_id"))


def conform_sets(feed_sets: DataFrame) -> DataFrame:
    """Upstream set columns the catalogue keeps, codes upper-cased."""
    return feed_sets.select(upper_code(F.col("code")).alias("code"), "name",
                            F.col("id").alias("source_id"))


def mint_id() -> Column:
    """A new random version-4 UUID, lower-case 8-4-4-4-12 text.

    ``uuid()`` is seeded per partition, so a retried task mints the same
    ids for the same input; callers still materialise minted ids once so
    that every later reader sees the same value.
    """
    return F.expr("uuid()")


def reconcile(previous: DataFrame, upstream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full outer match of ``previous(id, source_id)`` and conformed ``upstream``.

    ``upstream`` holds ``columns`` (``source_id`` among them).  Returns
    ``id`` followed by ``columns`` and ``status`` (kept, new, removed).
    """
    prev = previous.select(F.col("id").alias("__prev_id"),
                           F.col("source_id").alias("__prev_key"),
                           F.lit(True).alias("__in_prev"))
    up = upstream.select(*columns, F.lit(True).alias("__in_up"))
    joined = prev.join(up, F.col("__prev_key") == F.col("source_id"), "full_outer")
    in_prev = F.col("__in_prev").isNotNull()
    in_up = F.col("__in_up").isNotNull()
    status = (F.when(in_prev & in_up, F.lit("kept"))
              .when(in_up, F.lit("new"))
              .otherwise(F.lit("removed")))
    ident = F.when(in_prev, F.col("__prev_id")).otherwise(mint_id())
    return joined.select(ident.alias("id"), *columns, status.alias("status"))


def duplicated_keys(previous: DataFrame, key: str = "source_id") -> DataFrame:
    """Non-NULL keys held by more than one previous row."""
    return (previous.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1))


def assert_unique_previous(previous: DataFrame, key: str = "source_id") -> None:
    """Refuse a previous side holding one key twice: two rows would share an id."""
    dup = duplicated_keys(previous, key).limit(1).collect()
    if dup:
        raise ValueError(f"previous snapshot holds {key} {dup[0][0]!r} more than once")
