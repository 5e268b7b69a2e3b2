"""Graphs of accounts linked by transfers.

Connected components use the alternating large-star / small-star algorithm
of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC
2014): every round is one aggregation and one join over the edge list and
the number of rounds grows with the logarithm of the graph size, not its
diameter.  Each round's edges are written to the session's shared folder,
which cuts lineage and survives the loss of an executor.

Reachability within a few hops is a breadth-first search: each hop joins
the current frontier with the edge list (adaptive execution broadcasts the
frontier only when its measured size allows) and checkpoints the accounts
reached so far, so nothing is held in executor memory between hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import checkpoint_root, stored


def _both_ways(links: DataFrame) -> DataFrame:
    """Every link in both directions from one pass, self-links and repeats
    removed."""
    return links.where(F.col("a") != F.col("b")).select(F.inline(F.array(
        F.struct(F.col("a"), F.col("b")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star round: link the larger neighbours of every vertex (or else
    the vertex and its smaller neighbours) to its neighbourhood's minimum.

    The minima are written before the join.  Both sides are then plain scans,
    so that adaptive execution can split the neighbours of a hub."""
    minima = stored(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "component-minima")
    side = edges.where(F.col("b") > F.col("a")) if larger else edges.where(F.col("b") < F.col("a"))
    links = side.join(minima, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        links = links.unionByName(minima.select("a", F.col("m").alias("b")))
    return stored(_both_ways(links), "component-edges")


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for a frame of links ``a, b`` (direction
    ignored; NULL ends dropped).  ``component`` is the smallest vertex of
    the component; a vertex linked only to itself is its own component."""
    clean = stored(links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
                   .select("a", "b").distinct(), "component-links")
    edges = stored(_both_ways(clean), "component-edges")
    previous, current = None, _fingerprint(edges)
    while current != previous:
        edges = _star(_star(edges, larger=True), larger=False)
        previous, current = current, _fingerprint(edges)
    centre = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component"))
    alone = clean.where(F.col("a") == F.col("b")).select("a").distinct().join(centre, "a", "left_anti")
    return centre.unionByName(alone.withColumn("component", F.col("a"))).withColumnRenamed("a", "vertex")


def reach_within(links: DataFrame, start: str, max_hops: int = 3) -> DataFrame:
    """``account, hops``: every vertex other than ``start`` reachable along
    directed links ``a -> b`` in at most ``max_hops`` steps, with the fewest
    steps needed."""
    spark = links.sparkSession
    checkpoint_root(spark)
    edges = links.where(F.col("a").isNotNull() & F.col("b").isNotNull()) \
        .select("a", "b").distinct().checkpoint()
    seen = spark.createDataFrame([(start, 0)], "account string, hops int")
    frontier = seen.select(F.col("account").alias("a"))
    for hop in range(1, max_hops + 1):
        # the frontier is broadcast by adaptive execution only if measured small
        step = edges.join(frontier, "a").select(F.col("b").alias("account")).distinct()
        new = step.join(seen.select("account"), "account", "left_anti") \
            .withColumn("hops", F.lit(hop))
        seen = seen.unionByName(new).checkpoint()
        frontier = seen.where(F.col("hops") == hop).select(F.col("account").alias("a"))
    return seen.where(F.col("hops") > 0)
