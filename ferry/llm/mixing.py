"""Mixing overlapping sources to target weights by a minimum-cost flow.

A document may belong to several sources. Documents are summed up by their set of sources (their
pattern); words then flow from patterns to sources, each source up to its target. Taking a text again
costs more each time, so repeats appear only where fresh text runs out. The flow says how many words
of a pattern each source gets; documents are then picked in a seeded order until that is met.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.tables import written

MAX_PATTERNS = 20_000  # the flow is solved in the driver; more patterns than this are refused


def share_targets(sizes: dict, total: float, weights: Sequence[float], most_times: float) -> dict:
    """Split ``total`` over sources by repeating weights in code point order, null last.

    No target exceeds ``most_times`` the source's size; what a capped source leaves is shared again
    among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    open_to = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets = {}
    while open_to:
        unit = (total - sum(targets.values())) / sum(open_to.values())
        full = [s for s, w in open_to.items() if w * unit > most_times * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in open_to.items()}
        targets |= {s: float(most_times * sizes[s]) for s in full}
        for s in full:
            del open_to[s]
    return targets


def route(capacity: dict[tuple, int], quota: dict, most_times: int) -> dict[tuple, dict]:
    """Words that flow from each pattern to each of its sources, at the least cost of repeats.

    The k-th use of a pattern's words costs k - 1 a word. As only the patterns' own supply has a cost,
    filling all quotas from first uses, then second uses, and so on is optimal; within a level,
    breadth-first augmenting paths reroute earlier flow where a pattern's sources are full.
    """
    flow = {p: dict.fromkeys(p, 0) for p in capacity}
    used, left = dict.fromkeys(capacity, 0), dict(quota)
    members: dict = {}
    for p in capacity:
        for s in p:
            members.setdefault(s, []).append(p)
    for level in range(1, most_times + 1):
        for start in capacity:
            while (spare := capacity[start] * level - used[start]) > 0:
                came = {start: None}
                queue, end = deque([start]), None
                while queue and end is None:
                    p = queue.popleft()
                    for s in p:
                        if ("source", s) in came:
                            continue
                        came["source", s] = p
                        if left[s] > 0:
                            end = s
                            break
                        for q in members[s]:
                            if q not in came and flow[q][s] > 0:
                                came[q] = ("source", s)
                                queue.append(q)
                if end is None:
                    break
                path, node = [], ("source", end)
                while node is not None:
                    path.append(node)
                    node = came[node]
                back = [flow[path[i]][path[i + 1][1]] for i in range(1, len(path) - 1, 2)]
                amount = min([spare, left[end], *back])
                for i in range(0, len(path) - 1, 2):
                    flow[path[i + 1]][path[i][1]] += amount
                for i in range(1, len(path) - 1, 2):
                    flow[path[i]][path[i + 1][1]] -= amount
                used[start] += amount
                left[end] -= amount
    return flow


def pick_documents(rows: DataFrame, quotas: DataFrame, seed: int, rows_per_bucket: int = 5_000) -> DataFrame:
    """Add ``times``, how often each row is taken, so that each pattern's words come near what flows from it.

    All rows are taken as often as the flow covers the whole pattern (``whole``). For the rest of the flow
    (``rest``), rows are taken in the order of a seeded hash. Rows longer than what is missing are left out, and
    the pass is repeated until no row fits any more; then comes the one other row whose words are closest to what
    is missing. Running sums go over buckets of the hash first and inside a bucket second, so a pattern that holds
    most rows is spread over many tasks.
    """
    buckets = max(1, -(-rows.count() // rows_per_bucket))
    rows = rows.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = rows.withColumn("bucket", F.pmod(F.shiftright(F.col("place"), 20), F.lit(buckets)))
    before = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("pattern", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(F.broadcast(quotas.withColumnRenamed("rest", "gap")), "pattern")
    parts = []
    while not parts or not rows.isEmpty():
        rows = rows.withColumn("counted", F.when(F.col("words") <= F.col("gap"), F.col("words")).otherwise(0))
        starts = (
            rows.groupBy("pattern", "bucket").agg(F.sum("counted").alias("sum"))
            .withColumn("start", F.coalesce(F.sum("sum").over(before), F.lit(0))).drop("sum")
        )
        fits = (F.col("words") <= F.col("gap")) & (F.col("start") + F.col("upto") <= F.col("gap"))
        ordered = written(
            rows.withColumn("upto", F.sum("counted").over(inside)).join(starts, ["pattern", "bucket"])
            .withColumn("fits", fits).drop("counted", "upto", "start"), "mix-order")
        gaps = written(ordered.groupBy("pattern").agg(
            (F.first("gap") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("words"))), F.lit(0))).alias("gap")), "mix-gaps")
        ordered = ordered.drop("gap").join(F.broadcast(gaps), "pattern")
        again = ~F.col("fits") & (F.col("words") > 0) & (F.col("words") <= F.col("gap"))
        parts.append(ordered.where(~again))
        rows = ordered.where(again).drop("fits")
    ordered = reduce(DataFrame.unionByName, parts)
    gaps = ordered.groupBy("pattern").agg(F.min("gap").alias("gap"))
    last = ordered.drop("gap").where("not fits and words > 0").join(F.broadcast(gaps), "pattern").groupBy("pattern", "gap").agg(
        F.min(F.struct(F.abs(F.col("words") - F.col("gap")).alias("off"), F.col("doc_id").alias("id"), F.col("size").alias("of"))).alias("last"))
    last = last.where("last.off < gap").select("pattern", "last.id", "last.of")
    more = F.col("fits") | (F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("size") == F.col("of")))
    return ordered.join(F.broadcast(last), "pattern", "left").select(
        "doc_id", "size", "pattern", "rows", (F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")).alias("times"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_times: int = 3, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that each source's words come near its target.

    ``docs`` has doc_id, size (long) and sources (array of names, null allowed as a name; repeats count
    once). Returns the documents (doc_id, size, pattern, rows, times) and the sources (source, source_size,
    target). Rows that repeat id, size and sources are one document, counted in ``rows``, and all taken the
    same number of ``times``. Documents of size 0 fill no quota. A source's size counts all documents that
    belong to it. An empty table gives two empty results. Patterns are collected to the driver; more than
    ``MAX_PATTERNS`` raise an error.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("size").cast("long").alias("size"), F.sort_array(F.array_distinct("sources")).alias("pattern"))
    rows = rows.groupBy("doc_id", "size", "pattern").agg(F.count(F.lit(1)).alias("rows"))
    rows = written(rows.withColumn("words", F.col("size") * F.col("rows")), "mix")
    sums = rows.groupBy("pattern").agg(F.sum("words").alias("words")).limit(MAX_PATTERNS + 1).collect()
    if len(sums) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources; group small sources first")
    capacity = {tuple(r["pattern"]): r["words"] for r in sorted(sums, key=lambda r: str(r["pattern"]))}
    sizes: dict = {}
    for pattern, size in capacity.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + size
    targets = share_targets(sizes, sum(capacity.values()), weights, most_times)
    flow = route(capacity, {s: round(t) for s, t in targets.items()}, most_times)
    taken = [(list(p), *(divmod(sum(flow[p].values()), capacity[p])[::-1] if capacity[p] else (0, 0))) for p in capacity]
    quotas = spark.createDataFrame(taken, "pattern array<string>, rest long, whole long")
    sources = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "source string, source_size long, target double")
    return pick_documents(rows, quotas, seed), sources


def mixed_documents(docs: DataFrame, size, weights: Sequence[float] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The documents of a mix with their own columns, one row each time that a document is taken.

    ``docs`` has doc_id and source; ``size`` is the column expression of a document's words.
    """
    rows = docs.select("doc_id", "source", size.alias("size"), F.struct("*").alias("row"))
    taken, _ = mix_sources(rows.select("doc_id", "size", F.array("source").alias("sources")), weights, seed=seed)
    taken = taken.where("times > 0").select(
        F.col("doc_id").alias("id"), F.col("size").alias("of"), F.element_at("pattern", 1).alias("name"), "times")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("size") == F.col("of")) & F.col("source").eqNullSafe(F.col("name"))
    return rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select("row.*")
