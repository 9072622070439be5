"""Current state of a landed feed: the newest version of every key.

The feed lands repeats, re-fetches and stale late versions.  The newest
row per key is chosen with ``max_by`` in one aggregation, so Spark combines
map-side before the shuffle: a key repeated a million times costs one row
per map task, not a million rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str = "id", version: str = "fetched_at",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be equal in every column (the feed
    promises this), so the result does not depend on input order.  Output
    columns keep their input order; ``columns`` narrows them.
    """
    cols = list(columns) if columns is not None else df.columns
    payload = [c for c in cols if c != key]
    if version not in payload:
        payload_struct = F.struct(*payload, F.col(version).alias("__version"))
    else:
        payload_struct = F.struct(*payload)
    newest = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(payload_struct, F.col(version)).alias("__row")))
    return newest.select(*[F.col(key) if c == key else F.col("__row").getField(c).alias(c)
                           for c in cols])


def latest_group_version(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Rows of the newest version of each key group (many rows per group).

    The newest version per group is found by a combinable aggregation, then
    joined back on ``keys + version``.
    """
    newest = (df.groupBy(*keys)
              .agg(F.max(F.struct(*version)).alias("__v"))
              .select(*keys, *[F.col("__v").getField(v).alias(v) for v in version]))
    return df.join(newest, on=list(keys) + list(version), how="left_semi")
