"""Language, quality and likelihood scores on made-up languages and texts."""

import math
import random
import tracemalloc
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ferry.llm import suffix_tree
from ferry.llm.language import CharacterModel, LanguageModels, identify_languages, in_known_languages, learn_languages, letters
from ferry.llm.quality import learn_quality, learn_quality_by_id, score_quality
from ferry.llm.suffix_tree import score_texts
from ferry.session import checkpoint_root


def speech(rng, parts, n, longest=3):
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, longest))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    kinds = {"aa": ["ta", "ne", "ki", "so"], "bb": ["bro", "gür", "alt", "em"]}
    rows = [(i, speech(rng, kinds[k], rng.randint(8, 60)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = learn_languages(docs.where("doc_id < 80"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 .. 34", "aa"), (-3, "щжы ъэю щжы ъэю " * 20, None)], docs.schema)
    found = {r.doc_id: r for r in identify_languages(docs.unionByName(odd), models).collect()}
    assert all(found[i].lang_pred == k and not found[i].rejected for i, _, k in rows if i >= 80)
    assert found[-1].lang_pred == found[-2].lang_pred == "und" and found[-1].score == 0
    assert found[-3].rejected and found[-3].lang_pred in kinds
    assert in_known_languages(docs.unionByName(odd), models).where("doc_id < 0").count() == 0
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_wrong_labels_do_not_widen_a_language(spark):
    rng = random.Random(5)
    rows = [(i, speech(rng, ["ta", "ne", "ki", "so"], rng.randint(8, 60)), "aa") for i in range(200)]
    # Made-up texts in other letters, some of them labelled wrongly on purpose.
    other = [speech(rng, "абвгдежзиклмнопрстуфхцчшщ", 40, 9) for _ in range(26)]
    rows += [(1_000 + i, t, "aa") for i, t in enumerate(other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = learn_languages(docs.where("doc_id < 1006"))
    kept = {r.doc_id for r in in_known_languages(docs, models).collect()}
    assert kept == set(range(200))


def test_long_texts_are_judged_in_little_memory():
    rng = random.Random(9)
    texts = [speech(rng, ["ta", "ne", "ki", "so"], n) for n in (3, 200_000, 40, 90_000)]
    models = LanguageModels(["aa"], [CharacterModel.learn([speech(rng, ["ta", "ne", "ki"], 500)])], np.zeros((1, 3)))
    tracemalloc.start()
    found = models.entropies(texts)[:, 0]
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 50 * sum(map(len, texts))
    for text, entropy in zip(texts, found):
        assert math.isclose(models.entropies([text])[0, 0], entropy, rel_tol=1e-9)


def test_quality(spark):
    rng = random.Random(2)
    good, bad = ["the ", "river ", "runs ", "slowly ", "home "], ["$$# ", "BUY ", "!!! ", "win$ ", "xx% "]
    rows = [(i, "".join(rng.choices(good if i % 2 else bad, k=60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(docs.where("doc_id < 300"))
    odd = spark.createDataFrame([(-1, None, 1), (-2, "", None)], docs.schema)
    found = {r.doc_id: r.score for r in score_quality(docs.unionByName(odd), model).collect()}
    assert all((found[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 300)
    assert found[-1] == found[-2] and 0 <= found[-1] <= 1
    assert score_quality(docs.limit(5), learn_quality(docs.limit(0))).where("score = 0.5").count() == 5


def test_quality_with_labels_of_their_own(spark):
    words = {1: ["the", "river", "flows", "past", "green", "hills", "and", "old", "mills"], 0: ["$$", "buy", "!!", "click", "###", "win", "%%", "now"]}
    draw = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(draw.choices(words[i % 2], k=30)), "own") for i in range(600)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None), (9_999, 0)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(docs, learn_quality_by_id(docs, labels, texts_per_label=100)).collect()}
    assert len(found) == 600 and sum((found[i] > 0.5) == (i % 2 == 1) for i in range(300, 600)) >= 295
    for some, score in ((labels.where("quality = 1"), 0.98), (labels.where("quality = 0"), 0.02), (labels.limit(0), 0.5), (labels.where("doc_id = 9999"), 0.02)):
        assert score_quality(docs, learn_quality_by_id(docs, some)).where(f"abs(score - {score}) > 0.01").count() == 0



def test_likelihoods(spark):
    rng = random.Random(4)
    rows = [(i, speech(rng, ["ta", "ne", "Ki", "so", "mu"], rng.randint(0, 50), 6), i % 5 != 0) for i in range(200)]
    rows += [(1_000 + i, t[::-1], False) for i, t, _ in rows if i % 5 == 0]  # the same letters in an order that is never learnt
    rows += [(300, None, True), (301, " A\tb ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    tokens = {i: (t or "").lower().split() + [None] for i, t, _ in rows}
    counts = Counter(w for i, _, learn in rows if learn for w in tokens[i])
    total = sum(counts.values())
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    assert len(found) == len(rows)
    for i, words in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score < 0
    held_out = [i for i in range(0, 200, 5) if len(tokens[i]) > 5]
    assert all(found[i].score > found[1_000 + i].score for i in held_out)
    assert score_texts(docs.where(F.lit(False))).count() == 0


def test_likelihoods_of_a_block_read_by_several_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "one two three", True) for i in range(12)], "doc_id long, text string, learn boolean").coalesce(1)
    blocks = suffix_tree.text_blocks
    monkeypatch.setattr(suffix_tree, "text_blocks", lambda *a: blocks(*a).repartition(3))
    assert all(math.isclose(r.base_score, 4 * math.log10(13 / (48 + 4 + 1))) for r in score_texts(docs).collect())


def test_likelihoods_depend_on_word_order(spark):
    rng = random.Random(6)
    after = {w: rng.sample(range(300), 2) for w in range(300)}  # two words can follow each word

    def walk(n):
        word, words = rng.randrange(300), []
        for _ in range(n):
            words.append(f"w{word}")
            word = rng.choice(after[word])
        return words

    texts = [walk(60) for _ in range(440)]
    rows = [(i, " ".join(t), i < 400) for i, t in enumerate(texts)]
    rows += [(1_000 + i, " ".join(rng.sample(texts[i], 60)), False) for i in range(400, 440)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    for i in range(400, 440):
        assert math.isclose(found[i].base_score, found[1_000 + i].base_score)
        assert found[i].score > found[1_000 + i].score + 60  # ten times likelier a word, at the least


def test_likelihoods_use_every_context_that_helps(spark, monkeypatch):
    rng = random.Random(8)
    copied = [rng.choice("abcdefgh") for _ in range(30)]
    texts = [[rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))] for _ in range(60)]
    texts += [copied] * 6 + [copied[5:25]] * 3 + [["a", "b"] * 12 + ["c"]] * 4
    learn = [i % 6 != 0 for i in range(len(texts))]
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 300)
    monkeypatch.setattr(suffix_tree, "grow_tree", lambda counts, divergence: counts.select("key", F.lit(-0.5).alias("value")))
    texts = [(*t, "") for t in texts]
    counts, followers = Counter(), {}
    for t in (t for t, known in zip(texts, learn) if known):
        for i in range(len(t)):
            for k in range(i + 1):
                counts[t[k:i + 1]] += 1
                followers.setdefault(t[k:i], set()).add(t[i])
    total, distinct = sum(n for t, n in counts.items() if len(t) == 1), sum(len(t) == 1 for t in counts)

    @cache
    def retained(context):
        n, gain = counts[context], 0
        for word in followers[context]:
            p, again = probability(context[1:], word), counts[*context, word]
            gain += again * math.log((again - 1 + n ** 0.5 * p) / (n - 1 + n ** 0.5) / p)
        return gain >= 4 and looked_at(context)

    def looked_at(context):
        shorter = context[1:]
        return not shorter or looked_at(shorter) and (retained(shorter) or len(shorter) == 1 or retained(shorter[1:]))

    @cache
    def probability(context, word):
        if not context:
            return (counts[word,] + distinct * 10 ** (-0.5 * (2 if word else 1))) / (total + distinct)
        p, n = probability(context[1:], word), counts[context]
        return (counts[*context, word] + n ** 0.5 * p) / (n + n ** 0.5) if n > 1 and retained(context) else p

    docs = spark.createDataFrame([(i, " ".join(t), known) for i, (t, known) in enumerate(zip(texts, learn))], "doc_id long, text string, learn boolean")
    for r in score_texts(docs, divergence=4).collect():
        t = texts[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(probability(t[:i], t[i])) for i in range(len(t))), rel_tol=1e-9)
    assert max(len(c) for c in followers if c and counts[c] > 1 and retained(c)) > 3


def test_likelihoods_keep_no_copy_of_the_texts(spark):
    runs = Path(checkpoint_root(spark).removeprefix("file:")) / "ferry-runs"
    before, tables = set(runs.glob("*")), {t.name for t in spark.catalog.listTables()}
    docs = spark.createDataFrame([(i, f"w{i % 7} again and again", i % 3 > 0) for i in range(40)], "doc_id long, text string, learn boolean")
    assert score_texts(docs).count() == 40
    files = [file for path in set(runs.glob("*")) - before for file in path.glob("*.parquet")]
    assert files and all("text" not in pq.read_schema(file).names for file in files)
    assert {t.name for t in spark.catalog.listTables()} == tables


def test_letters_keep_only_their_own_marks(spark):
    texts = {"❤️ ☀️ 12": "", "\u0301\u0301": "", "Cafe\u0301, 2 THÉS!": "cafe\u0301 thés", "  a1b ": "a b", "": "", "1️⃣ one": "one", None: None}
    rows = spark.createDataFrame([(t, e) for t, e in texts.items()], "text string, expected string")
    assert rows.where(~letters(F.col("text")).eqNullSafe(F.col("expected"))).collect() == []
