"""Merkle manifests against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ferry.llm.manifest import folded_root, merkle_manifest, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and for each leaf the siblings on its way up."""
    nodes, proofs, under = list(leaves), [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != node)
        nodes, under = [sha("".join(nodes[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_plain_tree(spark, fanout):
    sizes = {None: 1, "": 2, "a": 38, "b": 9, "ß": 1}
    rows = [(i, lang, f"text {i}" if i % 5 else None, "own") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, lang string, text string, manifest string").repartition(5)
    leaves = table.withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    proven = merkle_manifest(leaves, "leaf", "lang", "id", fanout)
    changed = row_digest(F.col("id"), F.concat("text", F.lit("!")))
    found = {(r.lang, r.id): r for r in proven.select(
        "*", proof_digest(F.col("manifest")).alias("proof"), folded_root(F.col("leaf"), F.col("manifest"), fanout).alias("same"),
        folded_root(changed, F.col("manifest"), fanout).alias("other")).collect()}
    assert len(found) == len(rows)

    groups = {}
    for i, lang, text, _ in rows:
        groups.setdefault(lang, []).append(sha(f"{len(str(i))}:{i}" + ("-" if text is None else f"{len(text)}:{text}")))
    trees = {lang: tree(own, fanout) for lang, own in groups.items()}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, upper = tree([trees[lang][0] for lang in order], fanout)
    for i, lang, text, _ in rows:
        r = found[lang, i]
        assert (r.leaf, r.manifest.subroot, r.manifest.root) == (groups[lang][i], trees[lang][0], root)
        assert r.proof == sha(trees[lang][1][i] + upper[order.index(lang)])
        assert r.same == root and (r.other == root) == (text is None)


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a", None)] * 3 + [(1, "a", "x")] * 2, "id long, root string, digest string").withColumn("leaf", F.sha2("digest", 256))
    proven = merkle_manifest(rows, "leaf", "root", "id")
    assert proven.count() == 5 and proven.columns == [*rows.columns, "manifest"]
    assert sorted(r[0] for r in proven.select("manifest.place").collect()) == [0, 1, 2, 3, 4]
    assert proven.where(folded_root(F.coalesce("leaf", F.sha2(F.lit(""), 256)), F.col("manifest")) != F.col("manifest.root")).count() == 0
    assert merkle_manifest(rows.limit(0), "leaf", "root", "id").count() == 0
