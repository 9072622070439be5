"""Positions and samples within groups that stay balanced under skew.

A window ``partitionBy(group)`` sends a whole group to one task; one set
holding a tenth of all cards would then sort a tenth of the data in one
task.  The operators here split hot groups across tasks instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import checkpoint_root


def group_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position within each group in ``order_cols`` order.

    ``order_cols`` must make the order total (end with a unique column).
    The rows are range-partitioned and sorted on ``group_cols + order_cols``
    (a hot group spans several partitions), numbered inside each partition,
    and each (group, partition) slice is shifted by the sizes of the same
    group's slices in earlier partitions.  The numbered rows are
    checkpointed so both uses below see the same partitioning.
    """
    checkpoint_root(df.sparkSession)
    group_cols = list(group_cols)
    sort_cols = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    marked = (df.orderBy(*sort_cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__idx", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    slices = (marked.groupBy(*group_cols, "__pid")
              .agg(F.min("__idx").alias("__first"), F.count(F.lit(1)).alias("__n")))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
               .select(*group_cols, "__pid", "__first", "__offset"))
    offsets = offsets.select(*[F.col(c).alias(f"__g_{c}") for c in group_cols],
                             F.col("__pid").alias("__g_pid"), "__first", "__offset")
    cond = F.col("__pid") == F.col("__g_pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__g_{c}"))
    joined = marked.join(offsets, cond, "inner")
    position = (F.col("__offset") + (F.col("__idx") - F.col("__first")) + 1).cast("int")
    return joined.select(*df.columns, position.alias(name))


def sample_per_group(df: DataFrame, group_cols: Sequence[str], id_col: str, k: int,
                     seed: int, salts: int = 64) -> DataFrame:
    """A uniform random sample of ``min(k, n)`` rows per group, without replacement.

    Each row gets a pseudo-random key ``xxhash64(seed, id)``; the sample is
    the ``k`` smallest keys of its group, which makes every subset of that
    size equally likely and the result reproducible for a seed.  The top-k
    is taken first inside ``salts`` slices of every group, so a hot group is
    cut down in parallel before the final per-group pick.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    salt = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(salts))
    keyed = df.withColumn("__key", key).withColumn("__salt", salt)
    first = Window.partitionBy(*group_cols, "__salt").orderBy("__key", id_col)
    candidates = (keyed.withColumn("__rn", F.row_number().over(first))
                  .where(F.col("__rn") <= k))
    final = Window.partitionBy(*group_cols).orderBy("__key", id_col)
    return (candidates.withColumn("__rn", F.row_number().over(final))
            .where(F.col("__rn") <= k).drop("__key", "__salt", "__rn"))
