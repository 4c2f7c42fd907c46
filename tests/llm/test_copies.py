"""Exact copies, near copies and repeated passages against brute force on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from ferry.llm import near_copies as near
from ferry.llm.exact_copies import exact_copies, without_exact_copies
from ferry.llm.near_copies import near_copies
from ferry.llm.repeats import remove_repeats
from ferry.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, row string, id string, component string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, edited copies, shared passages, and odd rows at the end."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéfg", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(3, 90))) for _ in range(40)]
    out = list(base)
    for _ in range(40):
        changed = rng.choice(base).split()
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        out.append(" ".join(changed))
    out += [base[0][:70] + " " + base[1][-80:] + x for x in ("", " one", " two")]
    rng.shuffle(out)
    odd = [None, "", " \t\n", "Two words", "two  WORDS", "-" * 300, "-" * 290, "x " * 40_000]
    return list(enumerate(out + odd)) + [(0, out[0]), (None, out[1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "r", "i", "c") for i, t in texts], SCHEMA)


def test_exact_copies(texts, docs):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in texts]
    rows = exact_copies(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [(i, t) for i, t in plain if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(same), min(i for i, _ in same if i is not None))
        assert r.doc_id in [i for i, _ in same]
    assert sum(r.kept for r in rows) == len({t for _, t in plain})
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t for _, t in plain})


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()}


def test_near_copies(texts, docs):
    sets = {}
    for i, t in texts:
        if i is not None:
            sets[i] = shingles(t, 4)
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[root[a]] for a in root):
            break
    rows = near_copies(docs, words=4).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_members_of_a_loose_cluster_meet_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(near, "GROUP", 40)
    rows = [(i, 0, 300, 0 if i < 60 else i) for i in range(300)] + [(1_000 + i, 1_000, 50, 1_000) for i in range(50)]
    parts = {}
    for r in near._meetings(spark.createDataFrame(rows, "id long, component long, members long, found long")).collect():
        parts.setdefault((r.component, r.part), set()).add(r.id)
    assert max(map(len, parts.values())) < 80 and {c for c, _ in parts} == {0}
    for i in range(60, 300):
        assert set().union(*[p for p in parts.values() if i in p]) == set(range(300))


def test_clusters_get_the_right_text_of_an_id(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "e f g h i"), (2, "a b"), (None, "a b c d")], "doc_id long, text string").selectExpr("*", "xxhash64(text) AS text_key")
    clusters = docs.where("text = 'e f g h i'").selectExpr("doc_id", "text_key", "7L AS id", "3L AS component")
    sizes = clusters.selectExpr("component", "2L AS members")
    for count in (1, near.BROADCAST_IDS + 1):
        found = near._clustered_sets(docs, clusters, sizes, count, 4).collect()
        assert [(r.id, r.component, r.members, len(r.shingles)) for r in found] == [(7, 3, 2, 16)]


def test_small_groups_are_compared_in_few_calls(spark):
    groups = [(f"{i} {k}", i, 2) for i in range(1_000) for k in range(2)] + [(f"large {k}", -1, 200) for k in range(200)]
    members = spark.createDataFrame(groups, "id string, node long, members long")
    calls = {}
    for r in near._in_calls(members, "node", 5).collect():
        calls.setdefault(r.call, []).append(r.node)
    assert len(calls) == 6 and [-1] * 200 in calls.values()
    assert sum(len(set(nodes)) for nodes in calls.values()) == 1_001


def test_large_nodes_branch_without_moving_sketches(spark):
    """Made-up sketches: 0 and 1 agree, 2 agrees with nothing, and 3 is in a small node."""
    sketches = [np.full(near.HASHES, x, "<u4").tobytes().hex() for x in (5, 5, 6, 5)]
    placed = spark.sql("SELECT * FROM VALUES " + ", ".join(f"({i}L, X'{s}', {i // 3}L)" for i, s in enumerate(sketches)) + " AS t(id, sketch, node)")
    children = near._in_children(placed, spark.sql("SELECT 0L AS node"))
    found = {}
    for r in children.collect():
        found.setdefault(r.node, set()).add(r.id)
    assert sorted(map(sorted, found.values())) == [[0, 1], [0, 1], [2], [2]]
    assert "Exchange hashpartitioning" not in children._jdf.queryExecution().executedPlan().toString()


def test_groups_of_one_call_stay_apart(spark):
    """Made-up sketches: in each node the first two agree, and those of both nodes agree too."""
    same, other = np.arange(near.HASHES, dtype="<u4").tobytes(), np.full(near.HASHES, 9, "<u4").tobytes()
    rows = [(0, 0, node, 10 * node + k, sketch) for node in (1, 2) for k, sketch in enumerate([same, same, other])]
    found = near._links_in_nodes(spark.createDataFrame(rows, "call long, part int, node long, id long, sketch binary"), 0.6)
    assert sorted(tuple(sorted(r)) for r in found.collect()) == [(10, 11), (20, 21)]


def test_repeated_passages(texts, docs):
    order = sorted(texts, key=lambda x: (x[0] is None, x[0]))
    seen, want = {}, {}
    for i, t in order:
        data, gone = (t or "").encode(), set()
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) != i:
                gone.update(range(k, k + 50))
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest())
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id]


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 10, 50, 400):
        for letters in (1, 2, 4, 255):
            text = rng.integers(0, letters, n).astype(np.uint8)
            data = text.tobytes()
            found = suffix_array(text, 60).tolist()
            assert sorted(found) == list(range(n))
            starts = [data[i:i + 60] for i in found]
            assert starts == sorted(starts)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_copies(none).count() == near_copies(none).count() == remove_repeats(none).count() == 0
