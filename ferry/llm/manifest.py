"""Merkle manifests: one digest for a whole dataset, and for every row a proof that it belongs to it.

The rows of each group form a tree, and the roots of the groups form another one above them. Each level is one
self-join: a node finds its siblings by their computed places, and the first node of every run emits the parent. The
proofs then come down from the root, level by level, so that a row of any group only ever meets its own parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.tables import written

DIGEST_BYTES = 32
LEVELS_PER_PLAN = 4  # proofs are written after so many levels, so that plans stay small however high the tree is


def row_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of the values one after the other, each as its size in bytes, a colon and its text.

    A null is a dash, so null, empty text and shifted borders between values all give different digests.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def merkle_manifest(rows: DataFrame, digest: str, group: str, order: str, fanout: int = 2) -> DataFrame:
    """The rows with a column ``manifest``: place, rows, group_place, groups, subroot, root and proof.

    ``digest`` names a column of hex digests, the leaves. Within a group they are sorted by ``order`` (null first),
    then by digest; every ``fanout`` nodes in a row become one parent, until one is left, the subroot. The subroots,
    sorted by group (null first), become the root in the same way. ``proof`` holds the digests (binary, 32 bytes each)
    of the siblings on the way up. Repeated rows are leaves of their own; a null digest counts as empty text; an empty
    table gives no rows; a column of the input named ``manifest`` is replaced.
    """
    leaves = written(rows.select(
        F.struct(*[rows[c] for c in rows.columns if c != "manifest"]).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
        F.unhex(F.coalesce(F.col(digest), F.sha2(F.lit(""), 256))).alias("digest"), F.monotonically_increasing_id().alias("tie")), "leaves")
    levels = _levels(_numbered(leaves), fanout)
    subroots = written(_tops(levels), "subroots")
    upper = _levels(_numbered(subroots.select(
        F.struct("group", "height", F.col("digest").alias("subroot")).alias("row"), F.lit(0).alias("group"), F.col("group").alias("order"),
        "digest", F.lit(0).cast("long").alias("tie"))), fanout)
    root = _tops(upper).select("group", "height", F.struct(F.col("digest").alias("root")).alias("above"), F.lit(b"").alias("proof"))
    tops = written(_proofs(upper, root, fanout).select(
        "row.group", "row.height", F.struct("above.root", "row.subroot", F.col("at").alias("group_place"), F.col("n").alias("groups")).alias("above"),
        "proof"), "subroot-proofs")
    hexed = {c: F.lower(F.hex(f"above.{c}")).alias(c) for c in ("subroot", "root")}
    return _proofs(levels, tops, fanout).select("row.*", F.struct(
        F.col("at").alias("place"), F.col("n").alias("rows"), "above.group_place", "above.groups", hexed["subroot"], hexed["root"], "proof").alias("manifest"))


def proof_digest(manifest: Column) -> Column:
    """SHA-256 of the hex digests of all siblings on the way to the root."""
    return F.sha2(F.lower(F.hex(manifest["proof"])), 256)


def folded_root(digest: Column, manifest: Column, fanout: int = 2) -> Column:
    """The root that follows from a row's digest and the siblings of its proof; another row gives another root."""
    start = F.struct(digest.alias("digest"), manifest["place"].alias("at"), manifest["rows"].alias("n"), F.lit(0).cast("long").alias("used"))
    below = _folded(start, manifest["proof"], fanout)
    top = F.struct(below["digest"].alias("digest"), manifest["group_place"].alias("at"), manifest["groups"].alias("n"), below["used"].alias("used"))
    return _folded(top, manifest["proof"], fanout)["digest"]


def _folded(start: Column, proof: Column, fanout: int) -> Column:
    def step(s: Column, _: Column) -> Column:
        slot = s["at"] % fanout
        others = F.least(F.lit(fanout), s["n"] - s["at"] + slot) - 1
        siblings = F.lower(F.hex(proof.substr((s["used"] * DIGEST_BYTES + 1).cast("int"), (others * DIGEST_BYTES).cast("int"))))
        left = (slot * 2 * DIGEST_BYTES).cast("int")
        parent = F.sha2(F.concat(siblings.substr(F.lit(1), left), s["digest"], siblings.substr(left + 1, F.length(siblings))), 256)
        return F.when(s["n"] > 1, F.struct(parent.alias("digest"), _up(s["at"], fanout).alias("at"), _runs(s["n"], fanout).alias("n"),
                                           (s["used"] + others).alias("used"))).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.length(F.bin(start["n"]))), start, step)


def _up(at: Column, fanout: int) -> Column:
    """Place of the parent."""
    return ((at - at % fanout) / fanout).cast("long")


def _runs(n: Column, fanout: int) -> Column:
    """Number of parents of n nodes."""
    return _up(n + fanout - 1, fanout)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with ``at``, the place in their group from 0, and ``n``, the group's size; no group has to fit in a task."""
    keys = ["group", "order", "digest", "tie"]
    lines = written(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "row", "group", "digest", F.monotonically_increasing_id().alias("line")), "sorted-leaves").withColumn("part", F.shiftright("line", 33))
    every = Window.partitionBy("group")
    parts = lines.groupBy("group", "part").agg(F.min("line").alias("first"), F.count("*").alias("size")).select(
        F.col("group").alias("its_group"), F.col("part").alias("its_part"), F.sum("size").over(every).alias("n"),
        (F.sum("size").over(every.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"))
    return lines.join(parts, F.col("group").eqNullSafe(F.col("its_group")) & (F.col("part") == F.col("its_part"))).select(
        "row", "group", (F.col("line") + F.col("shift")).alias("at"), "n", "digest")


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels from the leaves up, each node with the digests of its siblings from left to right."""
    levels = []
    biggest = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        level = written(_with_siblings(nodes, fanout), "tree-level")
        levels.append(level)
        if biggest <= 1:
            return levels
        biggest = -(-biggest // fanout)
        nodes = level.where((F.col("n") > 1) & (F.col("at") % fanout == 0)).select(
            "group", _up(F.col("at"), fanout).alias("at"), _runs(F.col("n"), fanout).alias("n"),
            F.unhex(F.sha2(F.lower(F.hex(F.concat("digest", "siblings"))), 256)).alias("digest"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    slot, found = F.col("at") % fanout, nodes
    for shift in range(1, fanout):
        place = F.col("at").bitwiseXOR(F.lit(1).cast("long")) if fanout == 2 else F.col("at") - slot + (slot + shift) % fanout
        shifted = nodes.select(F.col("group").alias("its_group"), F.col("at").alias("its_at"), F.struct("at", "digest").alias(f"sibling_{shift}"))
        found = found.withColumn("place", place).join(
            shifted, F.col("group").eqNullSafe(F.col("its_group")) & (F.col("place") == F.col("its_at")), "left").drop("place", "its_group", "its_at")
    names = [f"sibling_{shift}" for shift in range(1, fanout)]
    run = F.array_sort(F.array(*names))
    return found.withColumn("siblings", F.concat(*[F.coalesce(run[i]["digest"], F.lit(b"")) for i in range(fanout - 1)])).drop(*names)


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every group, and the level at which it stands."""
    tops = [level.where("n = 1").select("group", F.lit(height).alias("height"), "digest") for height, level in enumerate(levels)]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with the siblings on their way up, followed by the proof of their group's last node."""
    above = None
    for height in reversed(range(len(levels))):
        level = levels[height]
        ends = tops.where(F.col("height") == height).select(F.col("group").alias("its_group"), F.lit(0).cast("long").alias("its_at"), "above", "proof")
        # The last node of a group is its own parent here: it has no siblings and takes the proof from above.
        parents = ends if above is None else above.select(F.col("group").alias("its_group"), F.col("at").alias("its_at"), "above", "proof").unionByName(ends)
        above = level.withColumn("up", _up(F.col("at"), fanout)).join(
            parents, F.col("group").eqNullSafe(F.col("its_group")) & (F.col("up") == F.col("its_at"))
        ).withColumn("proof", F.concat("siblings", "proof")).drop("up", "its_group", "its_at", "siblings", "digest")
        if height and height % LEVELS_PER_PLAN == 0:
            above = written(above, "proofs")
    return above
