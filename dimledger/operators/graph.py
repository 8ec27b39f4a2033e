"""Graph algorithms that converge in a logarithmic number of iterations, even on long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.operators.joins import lookup_join
from dimledger.scratch import materialize


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by transitively following its single ``target``.

    Returns the ``root``, the minimum number of ``hops`` to it, and ``via_ring``. If a path enters
    a cycle, its root is the smallest node in that cycle.
    """
    paths = _run_pointer_jumping(pointers)
    resolved = _select_roots(paths.where("ended"), via_ring=False)
    cyclic = paths.where("NOT ended")
    if cyclic.isEmpty():
        return resolved
    is_cycle_root = F.col("lowest") == F.col("node")
    cycle_roots = cyclic.where(is_cycle_root).withColumns(
        {"ahead": F.col("node"), "hops": F.lit(0)}
    )
    paths_to_root = _run_pointer_jumping(cyclic.where(~is_cycle_root))
    return resolved.unionByName(
        _select_roots(paths_to_root.unionByName(cycle_roots), via_ring=True)
    )


def _select_roots(paths: DataFrame, via_ring: bool) -> DataFrame:
    return paths.select(
        "node", F.col("ahead").alias("root"), "hops", F.lit(via_ring).alias("via_ring")
    )


def _run_pointer_jumping(pointers: DataFrame) -> DataFrame:
    """Double each node's path length until the path terminates or its ``lowest`` node converges."""
    paths = pointers.select(
        "node",
        "target",
        F.col("target").alias("ahead"),
        F.col("target").alias("lowest"),
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    while True:
        paths = materialize(_pointer_jump_step(paths))
        if paths.where("advanced").isEmpty():
            return paths


def _pointer_jump_step(paths: DataFrame) -> DataFrame:
    successors = paths.select(
        F.col("node").alias("ahead"),
        F.struct("ahead", "lowest", "hops", "ended").alias("next"),
    )
    reached_root = F.coalesce("next.ended", F.lit(True))
    doubled = lookup_join(paths.where("NOT ended"), successors, ["ahead"]).select(
        "node",
        "target",
        F.coalesce("next.ahead", "ahead").alias("ahead"),
        F.least("lowest", "next.lowest").alias("lowest"),
        (F.col("hops") + F.zeroifnull("next.hops")).alias("hops"),
        reached_root.alias("ended"),
        (reached_root | (F.col("next.lowest") < F.col("lowest"))).alias("advanced"),
    )
    return doubled.unionByName(
        paths.where("ended").withColumn("advanced", F.lit(False))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its smallest connected node.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The number of edges never grows.
    """
    edges = edges.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return leaves.unionByName(roots.distinct())


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, _lowest_neighbours(edges), ["high"], "inner").select(
        relinked.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    return degrees.where("hangs = 1 AND degree > 1").isEmpty()
