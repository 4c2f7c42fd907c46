"""Near-duplicate documents by a chosen-path similarity join over minwise hashes.

A document is the set of its word shingles; equal sets are joined first. In each of several independent
trees a document descends into the node named by one of its minwise hashes. Nodes that are still large
branch again by further hashes; small ones are compared exhaustively. What the estimates bring together
is then compared on the full sets, so a link always rests on the exact similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.tables import written
from ferry.llm.words import chunks, mix, word_hashes

HASHES = 64  # minwise hashes of a document
TREES = 8  # a pair at similarity 0.8 misses all of them with a chance of 0.2 ** 8
LOOSE = 0.2  # how far an estimate may fall below the wanted similarity: four standard errors
GROUP = 5_000  # documents compared in one task
PIVOTS = 8  # documents that all parts of a larger group share
FEW = 100  # members of a group that is compared in one call with others
CALL_SKETCHES, CALL_SHINGLES = 1_000, 250_000  # what such a call holds on average
BROADCAST_IDS = 2_000_000
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(13).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, an empty one has none."""
    hashes, starts = word_hashes(texts)
    n = max(0, len(hashes) - words + 1)
    shingles = mix(sum((hashes[k:k + n] * _PLACES[k] for k in range(words)), np.zeros(n, np.uint64)))
    for first, end in zip(starts[:-1], starts[1:]):
        if end - first >= words:
            yield np.unique(shingles[first:end - words + 1])
        else:
            short = hashes[first:end]
            yield mix(np.atleast_1d((short * _PLACES[:len(short)]).sum() + np.uint64(len(short))))[:len(short)]


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles under each of HASHES orders, shortened to 32 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 8_192):
        np.minimum(least, (shingles[first:first + 8_192] * _FACTORS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def _each_text(docs: DataFrame, words: int, columns: str, make: Callable[[np.ndarray], tuple]) -> DataFrame:
    """Rows of the other columns and what ``make`` returns for a text's shingle set."""
    others = [c for c in docs.columns if c != "text"]
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            for rows in chunks(np.array([len(t) for t in texts], np.int64)):
                made = pd.DataFrame([make(s) for s in shingle_sets(texts[rows], words)], columns=names)
                yield pd.concat([batch[others].iloc[rows].reset_index(drop=True), made], axis=1)

    schema = ", ".join([f"{c} {docs.schema[c].dataType.simpleString()}" for c in others] + [columns])
    return docs.withColumn("text", F.col("text").cast("binary")).mapInPandas(run, schema)


def _sum(shingles: np.ndarray) -> bytes:
    """128 bits that tell a set from others."""
    return np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles)) if len(shingles) else 0], np.uint64).tobytes()


def _sketch(shingles: np.ndarray) -> tuple[int, bytes, bytes]:
    return len(shingles), _sum(shingles), minwise(shingles).tobytes() if len(shingles) else b""


def _spread(near: Callable[[int, np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Root of each of n members when links are followed from member to member.

    ``near(i, others)`` tells which others are linked to i. Members that are reached leave the comparison, so
    a group of copies costs one pass and not all its pairs.
    """
    root, left = np.arange(n), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            hit = near(queue.pop(), left)
            root[left[hit]] = start
            queue.extend(left[hit])
            left = left[~hit]
    return root


def _in_calls(members: DataFrame, group: str, calls: int) -> DataFrame:
    """Name in ``call`` the Python call that compares each row's group.

    Most groups have two or three members, and a call takes longer than their comparison. So groups of up to FEW members
    share ``calls`` calls, and a larger one has its own.
    """
    place = F.xxhash64(group)
    return members.withColumn("call", F.when(F.col("members") <= FEW, F.pmod(place, F.lit(calls))).otherwise(place))


def _links_in_groups(call: pd.DataFrame, group: str, near: Callable[[int, np.ndarray], np.ndarray]) -> pd.DataFrame:
    """Links (a, b) that join the members of each group in a call. ``near(i, others)`` tells which other rows are linked to row i."""
    ids, root = call["id"].to_numpy(), np.arange(len(call))
    for rows in call.groupby(group).indices.values():
        root[rows] = rows[_spread(lambda i, others: near(rows[i], rows[others]), len(rows))]
    return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(ids))]


def _links_in_nodes(members: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join the members of each node whose sketches agree in a share of ``least``."""
    def compare(call: pd.DataFrame) -> pd.DataFrame:
        sketches = np.frombuffer(b"".join(call["sketch"]), "<u4").reshape(len(call), HASHES)
        return _links_in_groups(call, "node", lambda i, others: (sketches[others] == sketches[i]).mean(axis=1) >= least)

    return members.select("call", "part", "node", "id", "sketch").groupBy("call", "part").applyInPandas(compare, "a long, b long")


def _in_parts(members: DataFrame, group: str, count: str) -> DataFrame:
    """Deal groups above GROUP members out in parts that share the members with the smallest hashes."""
    parts = F.ceil(F.col(count) / GROUP).cast("int")
    place = F.xxhash64("id", F.col(group))
    one = F.pmod(place, parts)
    first = F.pmod(F.shiftright(place, 33), F.col(count)) < PIVOTS
    return members.withColumn("part", F.explode(F.when((parts > 1) & first, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(one.cast("int")))))


def _value(k: str) -> F.Column:
    """The minwise hash of a sketch that k picks."""
    return F.substring("sketch", 1 + 4 * F.pmod(k, F.lit(HASHES)).cast("int"), F.lit(4))


def _in_children(placed: DataFrame, large: DataFrame) -> DataFrame:
    """Members of the ``large`` nodes, with their sketches, in the children of these nodes.

    There is at most one such node for every GROUP members, so Spark can send the nodes to the sketches and not the
    other way round.
    """
    # A node chooses two of the hashes for its children: more than 1 / similarity, so close pairs stay together.
    picks = F.array(*[F.struct(F.xxhash64("node", F.lit(k)).alias("k")) for k in range(2)])
    return placed.join(large, "node", "left_semi").select("id", "sketch", "node", F.explode(picks).alias("at")).select(
        "id", "sketch", F.xxhash64("node", "at.k", _value("at.k")).alias("node"))


def _candidates(sets: DataFrame, similarity: float, levels: int = 4) -> DataFrame:
    """Links between documents that may be similar, from the small nodes of all trees."""
    rows = sets.select("id", "sketch")
    placed = rows.select("id", "sketch", F.explode(F.array(*[F.struct(F.lit(k * (HASHES // TREES)).alias("k")) for k in range(TREES)])).alias("at"))
    placed = placed.select("id", "sketch", F.xxhash64("at.k", _value("at.k")).alias("node"))
    links = None
    for level in range(levels + 1):
        nodes = written(placed.select("id", "node"), "nodes")
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        shared = written(nodes.join(sizes, "node"), "nodes")
        small = shared if level == levels else shared.where(F.col("members") <= GROUP)
        calls = small.where(F.col("members") <= FEW).count() // CALL_SKETCHES + 1
        dealt = _in_calls(_in_parts(small, "node", "members"), "node", calls)
        found = _links_in_nodes(dealt.join(rows, "id"), similarity - LOOSE)
        links = found if links is None else links.unionByName(found)
        if level == levels:
            return links
        large = written(shared.where(F.col("members") > GROUP).select("node").distinct(), "large-nodes")
        if large.isEmpty():
            return links
        placed = _in_children(placed, large)
    return links


def _exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the members of each part through pairs with 100 * common >= percent * all shingles."""
    def compare(call: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, "<u8") for s in call["shingles"]]
        sizes = np.array([len(s) for s in sets])

        def near(i: int, others: np.ndarray) -> np.ndarray:
            hit = np.zeros(len(others), bool)
            own, n = sets[i], sizes[i]
            fits = np.flatnonzero((100 * np.minimum(sizes[others], n) >= percent * np.maximum(sizes[others], n)))
            for part in np.array_split(fits, max(1, len(fits) // 1_000)):
                if len(part):
                    flat = np.concatenate([sets[k] for k in others[part]])
                    at = np.minimum(np.searchsorted(own, flat), n - 1)
                    ends = np.cumsum(sizes[others[part]])
                    common = np.add.reduceat(own[at] == flat, ends - sizes[others[part]], dtype=np.int64)
                    hit[part] = 100 * common >= percent * (n + sizes[others[part]] - common)
            return hit

        return _links_in_groups(call, "component", near)

    return members.select("call", "part", "component", "id", "shingles").groupBy("call", "part").applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of ``words``-word shingles have ``percent`` or more of all their
    shingles in common; a component is what links connect, named by its smallest id. Texts are lower-cased
    (A-Z) and split at ASCII white space; texts without words, null included, have no links. Rows that
    repeat an id each get a row, and different texts under one id are linked apart from each other. A null id is
    never linked and stays (kept true).
    """
    return _compared(docs.select("doc_id", "text"), words, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _compared(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """What ``near_copies`` tells about each document, beside the columns of ``docs`` other than its text."""
    docs = docs.withColumn("text_key", F.xxhash64("text"))  # with the id, it tells the texts of one id apart
    rows = written(_each_text(docs, words, "n_shingles long, shape binary, sketch binary", _sketch), "sketches")
    groups = rows.where("n_shingles > 0 and doc_id is not null").groupBy("shape", "n_shingles")
    sets = groups.agg(F.min(F.struct("doc_id", "text_key")).alias("least"), F.first("sketch").alias("sketch"))
    sets = sets.select("shape", "n_shingles", "least.*", "sketch")
    sets = written(sets.withColumn("id", F.monotonically_increasing_id()), "sets")
    clusters = connected_components(_candidates(sets, percent / 100))
    clusters = written(clusters.join(sets.select("id", "doc_id", "text_key", "n_shingles"), "id"), "clusters")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    clustered, shingles = clusters.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    full = written(_clustered_sets(docs, clusters, sizes, clustered, words), "shingles")
    dealt = _in_calls(_in_parts(full, "component", "members"), "component", shingles // CALL_SHINGLES + 1)
    links = written(_exact_links(dealt, percent), "links")
    if not clusters.join(sizes.where(F.col("members") > GROUP), "component", "left_semi").isEmpty():
        links = links.unionByName(_remaining_links(clusters.join(sizes.where(F.col("members") > GROUP), "component"), full, links, percent))
    linked = written(connected_components(links).join(sets.select("id", "doc_id"), "id"), "linked")
    names = linked.groupBy("component").agg(F.min("doc_id").alias("name"))
    first = sets.join(linked.join(names, "component").select("id", "name"), "id", "left").select(
        "shape", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"))
    return rows.drop("sketch", "text_key").join(first, ["shape", "n_shingles"], "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _clustered_sets(docs: DataFrame, clusters: DataFrame, sizes: DataFrame, count: int, words: int) -> DataFrame:
    """id, component, members (their number, from ``sizes``) and full shingle set of the ``count`` documents in ``clusters``.

    Texts meet their clusters before they become shingles, which take more room.
    """
    texts = docs.select("doc_id", "text_key", "text")
    if count <= BROADCAST_IDS:
        texts = texts.join(F.broadcast(clusters.select("doc_id")), "doc_id", "left_semi")
    texts = texts.join(clusters.join(sizes, "component"), ["doc_id", "text_key"]).select("id", "component", "members", "text")
    return _each_text(texts, words, "shingles binary", lambda shingles: (shingles.tobytes(),))


def _remaining_links(clusters: DataFrame, full: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links that the parts of a large cluster can't show each other.

    Members outside a cluster's largest component so far are compared with all others.
    """
    found = connected_components(links)
    placed = clusters.join(found.withColumnRenamed("component", "found"), "id", "left").withColumn("found", F.coalesce("found", "id"))
    meetings = _in_calls(_meetings(written(placed, "placed")), "component", 1)
    return _exact_links(meetings.join(full.select("id", "shingles"), "id"), percent)


def _meetings(placed: DataFrame) -> DataFrame:
    """Deal members out in parts of about GROUP, so that each one outside the main component meets all others.

    ``placed`` has id, component, members (their number) and found, the component so far. All members are split
    into blocks and those outside also into teams; each team meets each block in a part of its own.
    """
    counts = placed.groupBy("component", "found").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("component").agg(F.max_by("found", F.struct("n", "found")).alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
    half = max(1, GROUP // 2)
    blocks, teams = F.ceil(F.col("members") / half).cast("int"), F.ceil(F.col("outside") / half).cast("int")
    place = F.xxhash64("id", "component")
    block, team = F.pmod(place, blocks).cast("int"), F.pmod(F.shiftright(place, 33), teams).cast("int")
    as_block = F.transform(F.sequence(F.lit(0), teams - 1), lambda t: t * blocks + block)
    as_team = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: team * blocks + b)
    parts = F.when(F.col("found") == F.col("main"), as_block).otherwise(F.array_union(as_block, as_team))
    return placed.join(largest, "component").where("outside > 0").withColumn("part", F.explode(parts))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents of which one stays per component, with their own columns.

    A row goes by its id and text together, so another text under the same id stays.
    """
    own = F.xxhash64("text")
    found = _compared(docs.select("doc_id", "text", own.alias("own")), words, percent)
    gone = found.where("not kept").select(F.col("doc_id").alias("gone_id"), F.col("own").alias("gone_text")).distinct()
    return docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_text"]), "left_anti")
