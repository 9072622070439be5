"""Graph jobs on DataFrames: connected components and parent chains.

Both iterate joins and aggregations until a fixed point and store the
working table every round, so lineage (and the plan) stays short however
many rounds a graph needs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import checkpoint_root, settle


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(big, small)``, self-loops and repeats removed."""
    return (edges.select(F.greatest("src", "dst").alias("big"),
                         F.least("src", "dst").alias("small"))
            .where(F.col("big") != F.col("small"))
            .distinct())


def _lookup(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the vertex in ``column`` by its root; vertices without one stay."""
    table = roots.select(F.col("vertex").alias(column), F.col("root").alias("__root"))
    return (rows.join(table, column, "left")
            .withColumn(column, F.coalesce("__root", column)).drop("__root"))


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each vertex of an undirected graph with its component's smallest vertex.

    ``edges(src, dst)`` may repeat and point either way; an edge with a NULL
    end links nothing.  Each round gives the vertices a random order, points
    every vertex at its first neighbour, follows the pointers and contracts
    the edges to what is left.  Only pairs can point at each other, so every
    vertex with an edge merges and a logarithmic number of rounds is enough.
    First neighbours are combined before the shuffle, and the joins have a
    busy vertex on one side only, which Spark splits when it is skewed, so a
    vertex with very many neighbours never fills one task.  Returns
    ``(vertex, component)`` for every vertex of an edge, loops included.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    labels = (edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
              .select("vertex", F.col("vertex").alias("component")))
    links = settle(_canonical(edges), "graph")
    for turn in range(max_rounds):
        if links.isEmpty():
            break
        place = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("place"), F.col(c).alias("id"))
        both = links.select(F.col("big").alias("vertex"), F.col("small").alias("next")).unionByName(
            links.select(F.col("small").alias("vertex"), F.col("big").alias("next")))
        first = settle(both.groupBy("vertex").agg(F.min(place("next"))["id"].alias("root")), "graph")
        after = first.select(F.col("vertex").alias("root"), F.col("root").alias("second"))
        roots = settle(first.join(after, "root").select("vertex", F.when(
            F.col("second") == F.col("vertex"), F.least(place("vertex"), place("root"))["id"])
            .otherwise(F.col("second")).alias("root")), "graph")
        roots = settle(_lookup(roots, "root", roots), "graph")
        labels = _lookup(labels, "component", roots)
        links = settle(_canonical(_lookup(_lookup(links, "big", roots), "small", roots)
                                  .select(F.col("big").alias("src"), F.col("small").alias("dst"))), "graph")
    else:
        raise RuntimeError("connected components did not converge")
    labels = settle(labels.select("vertex", "component"), "graph")
    least = labels.groupBy("component").agg(F.min("vertex").alias("__least"))
    return settle(labels.join(settle(least, "graph"), "component")
                  .select("vertex", F.col("__least").alias("component")), "graph")


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parents(node, parent)`` chains to their roots by pointer doubling.

    A node whose parent is NULL, itself or not a node is a root.  After
    ``ceil(log2(n)) + 1`` doublings every node that leads to a root points
    at it; nodes on or leading into a cycle never do and get NULL.
    Returns ``(node, root, depth)``.
    """
    spark = parents.sparkSession
    checkpoint_root(spark)
    nodes = parents.select("node").distinct()
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("__known"))
    step = (parents.join(known, "parent", "left")
            .select("node",
                    F.when(F.col("__known").isNull() | (F.col("parent") == F.col("node")),
                           F.col("node")).otherwise(F.col("parent")).alias("ptr"),
                    F.when(F.col("__known").isNull() | (F.col("parent") == F.col("node")),
                           F.lit(0)).otherwise(F.lit(1)).alias("dist"))
            .checkpoint(eager=True))
    n = step.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        hop = step.select(F.col("node").alias("ptr"), F.col("ptr").alias("__next"),
                          F.col("dist").alias("__more"))
        step = (step.join(hop, "ptr", "left")
                .select("node", F.coalesce("__next", "ptr").alias("ptr"),
                        (F.col("dist") + F.coalesce("__more", F.lit(0))).alias("dist"))
                .checkpoint(eager=True))
        unresolved = step.alias("a").join(step.alias("b"), F.col("a.ptr") == F.col("b.node")) \
            .where(F.col("b.dist") > 0).limit(1).count()
        if unresolved == 0:
            break
    is_root = step.select(F.col("node").alias("ptr"), (F.col("dist") == 0).alias("__root"))
    final = step.join(is_root, "ptr", "left")
    ok = F.coalesce(F.col("__root"), F.lit(False))
    return final.select("node", F.when(ok, F.col("ptr")).alias("root"),
                        F.when(ok, F.col("dist")).cast("int").alias("depth"))
