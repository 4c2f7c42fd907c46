"""Cycles in a self-referencing table (e.g. account -> referrer), found with joins only.

1. Edges: distinct (node, parent) pairs whose parent exists; a null or orphan parent ends a chain.
2. Nodes with one parent follow it in steps of 1, 2, 4, ... parents, one join per doubling. Chains that
   end drop out; what still moves after as many steps as there are nodes has come round on a cycle.
3. Only nodes whose chain meets a node with several parents (a repeated key) are left: they are trimmed
   to the paths that can return, then searched breadth first, keeping each (start, node) pair once at
   its shortest distance. The shortest return gives the cycle's length and the smallest id on it.

Intermediate sets are checkpointed to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import checkpoint_root


def reference_edges(df: DataFrame, node: str, parent: str) -> DataFrame:
    nodes = df.select(F.col(node).alias("dst")).where(F.col("dst").isNotNull()).distinct()
    edges = df.select(F.col(node).alias("src"), F.col(parent).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    return edges.join(nodes, "dst", "left_semi").select("src", "dst")


def follow_parents(edges: DataFrame) -> DataFrame:
    """Nodes whose chain of parents never ends: node, at, least, forks.

    ``forks`` marks chains that meet a node with several parents. The others lead into a cycle: ``at`` is a
    node on it, and ``least`` the smallest id passed on the way.
    """
    nodes = edges.groupBy("src").agg(F.min("dst").alias("at"), (F.count(F.lit(1)) > 1).alias("forks")).select(
        F.col("src").alias("node"), "at", F.col("src").alias("least"), "forks").checkpoint()
    steps, moving = 1, nodes.where(~F.col("forks")).count()
    while moving:
        last = steps >= moving  # a chain that ends can't be twice as long as the number of nodes still moving
        ahead = nodes.select(F.col("node").alias("at"), F.col("at").alias("_at"), F.col("least").alias("_least"), F.col("forks").alias("_forks"))
        moved = nodes.where(~F.col("forks")).join(ahead, "at").select(
            "node", F.col("_at").alias("at"), F.least("least", "_least").alias("least"), F.col("_forks").alias("forks"))
        nodes = nodes.where("forks").unionByName(moved).checkpoint()
        steps, moving = 2 * steps, nodes.where(~F.col("forks")).count()
        if last:
            break
    return nodes


def trim_to_core(edges: DataFrame) -> DataFrame:
    """Drop edges out of nodes that nobody points to and into nodes that point nowhere, until none is left."""
    current = edges.checkpoint()
    count = current.count()
    while count:
        has_in = current.select(F.col("dst").alias("src")).distinct()
        has_out = current.select(F.col("src").alias("dst")).distinct()
        current = current.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi").select("src", "dst").checkpoint()
        left = current.count()
        if left == count:
            break
        count = left
    return current


def search_cycles(edges: DataFrame) -> DataFrame:
    """(node, cycle_length, cycle_min_id) of nodes on a cycle, where nodes may have several parents."""
    core = trim_to_core(edges)
    frontier = core.select(F.col("src").alias("start"), F.col("dst").alias("cur"), F.lit(1).alias("len"),
                           F.least("src", "dst").alias("mn")).checkpoint()
    visited = frontier.select("start", "cur")
    found = frontier.where(F.col("start") == F.col("cur"))
    while True:
        live = frontier.where(F.col("start") != F.col("cur"))
        if live.isEmpty():
            break
        step = live.join(core.withColumnRenamed("src", "cur"), "cur").select(
            "start", F.col("dst").alias("cur"), (F.col("len") + 1).alias("len"), F.least("mn", "dst").alias("mn"))
        step = step.groupBy("start", "cur").agg(F.min("len").alias("len"), F.min("mn").alias("mn"))
        frontier = step.join(visited, ["start", "cur"], "left_anti").checkpoint()
        found = found.unionByName(frontier.where(F.col("start") == F.col("cur")))
        visited = visited.unionByName(frontier.select("start", "cur")).checkpoint()
    best = found.groupBy("start").agg(F.min(F.struct("len", "mn")).alias("b"))
    return best.select(F.col("start").alias("node"), F.col("b.len").cast("int").alias("cycle_length"),
                       F.col("b.mn").alias("cycle_min_id"))


def cycle_members(edges: DataFrame) -> DataFrame:
    """(node, cycle_length, cycle_min_id) for every node that lies on a directed cycle."""
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    nodes = follow_parents(edges)
    round_trips = nodes.where(~F.col("forks"))
    on_cycle = round_trips.join(round_trips.select(F.col("at").alias("node")).distinct(), "node", "left_semi")
    lengths = on_cycle.groupBy("least").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    simple = on_cycle.join(lengths, "least").select("node", "cycle_length", F.col("least").alias("cycle_min_id"))
    forking = nodes.where("forks").select(F.col("node").alias("src"))
    rest = edges.join(forking, "src", "left_semi").join(forking.withColumnRenamed("src", "dst"), "dst", "left_semi")
    return simple.unionByName(search_cycles(rest.select("src", "dst")))
