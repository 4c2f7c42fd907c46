"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: id, component. ``links`` has columns a and b.

    In every round each id points to its smallest neighbour, pointers are followed twice, and links shrink
    to links between the ids pointed to. Groupings are pre-aggregated minima, so an id with very many links
    needs no large task.
    """
    links = written(links.where("a != b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
        parents = written(parents, "parents")
        for _ in range(2):
            up = parents.select(F.col("id").alias("component"), F.col("component").alias("next"))
            parents = parents.join(up, "component").select("id", F.col("next").alias("component"))
        parents = written(parents, "parents")
        at = {c: parents.select(F.col("id").alias(c), F.col("component").alias(f"to_{c}")) for c in "ab"}
        links = links.join(at["a"], "a").join(at["b"], "b").where("to_a != to_b")
        links = written(links.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        if labels is None:
            labels = parents
        else:
            up = parents.select(F.col("id").alias("component"), F.col("component").alias("next"))
            labels = labels.join(up, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) if labels is None else labels
