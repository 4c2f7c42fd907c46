"""Chat examples, source mixes, benchmark leaks and token files on made-up rows."""

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm.chat import format_replies, read_back
from ferry.llm.decontaminate import find_leaks, without_leaks
from ferry.llm.mixing import mix_sources, mixed_documents, route, share_targets
from ferry.llm.token_files import count_tokens


def test_chat_round_trip(spark):
    # Made-up turns that imitate control strings.
    odd = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\|im_end|>", "<|im_end|><|im_start|>assistant", "", None, "é" * 3, "$0 \\ <"]
    talks = {1: ["user", "assistant"] * 4, 2: ["system", "user"], 3: ["assistant"] * 3 + ["user"], None: [None, "assistant"]}
    rows = [(c, t, r, odd[(t + (c or 0)) % len(odd)]) for c, roles in talks.items() for t, r in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = format_replies(turns)
    assert examples.where("conv_id = 1").count() == 4 and examples.where("conv_id = 3").count() == 4
    for r in read_back(examples).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        whole = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)
        loss = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert read_back(format_replies(turns.limit(0))).count() == 0


def test_route_finds_the_cheapest_full_flow():
    capacity = {("a",): 2, ("a", "b"): 3, ("b", "c"): 1}
    for quota in itertools.product(range(5), repeat=3):
        flow = route(capacity, dict(zip("abc", quota)), 2)
        used = {p: sum(f.values()) for p, f in flow.items()}
        sent = sum(used.values())
        best = max((total, -sum(max(0, x - c) for x, c in zip(split, capacity.values())))
                   for split, total in reachable(capacity, quota))
        assert (sent, -sum(max(0, used[p] - capacity[p]) for p in capacity)) == best


def reachable(capacity, quota):
    """All amounts that the patterns of the test can send without exceeding a quota."""
    a, b, c = quota
    for only_a, to_a, to_b, b_too, to_c in itertools.product(range(5), range(7), range(7), range(3), range(3)):
        if to_a + to_b <= 6 and b_too + to_c <= 2 and only_a + to_a <= a and to_b + b_too <= b and to_c <= c:
            yield (only_a, to_a + to_b, b_too + to_c), only_a + to_a + to_b + b_too + to_c


def test_targets_are_shared_again_above_the_cap():
    targets = share_targets({"b": 100, "a": 10, None: 90}, 200, (1, 2, 3), 3)
    assert targets == {"a": 30.0, "b": 68.0, None: 102.0} or sum(targets.values()) == pytest.approx(200)
    assert targets["a"] <= 30 and share_targets({}, 0, (1,), 3) == {}


def test_mix_meets_targets(spark):
    rows = [(i, i % 17 + 1, ["abc"[i % 3]] if i % 5 else ["a", "b"]) for i in range(3_000)] + [(1, 2, [None])] * 2 + [(None, 0, ["a"])]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    taken, sources = mix_sources(docs)
    total = taken.agg(F.sum("rows"), F.sum(F.col("size") * F.col("times") * F.col("rows")), F.max("times")).first()
    want = sources.agg(F.sum("target")).first()[0]
    assert total[0] == len(rows) and abs(total[1] - want) < 20 and total[2] <= 3
    table = spark.createDataFrame([(i, "x y", "s", 1) for i in (1, 2, 2)], "doc_id long, text string, source string, size int")
    mixed = mixed_documents(table, F.lit(2).cast("long"))
    assert mixed.columns == table.columns and mixed.count() == 3
    assert mix_sources(docs.limit(0))[0].count() == 0


def test_mix_meets_targets_beside_very_long_documents(spark):
    rows = [(i, i % 7 + 4, ["abcdef"[i % 6]]) for i in range(600)] + [(1_000 + i, 300 + i, ["abcdef"[i]]) for i in range(6)]
    taken, sources = mix_sources(spark.createDataFrame(rows, "doc_id long, size long, sources array<string>"))
    words = {r[0]: r[1] for r in taken.groupBy(F.element_at("pattern", 1)).agg(F.sum(F.col("size") * F.col("times"))).collect()}
    assert taken.count() == len(rows)
    assert all(abs(words[r.source] - r.target) <= 10 or words[r.source] == 3 * r.source_size for r in sources.collect())


def test_leaks_with_exchanged_values(spark):
    # A made-up question, once with other values throughout and once with values that contradict each other.
    item = "A farmer called Anna sells 12 boxes of red apples and then Anna buys 12 more boxes from her neighbour"
    texts = [f"Before. {item}. After.", item.replace("Anna", "Berta").replace("12", "30"), item.replace("12", "30", 1).replace("Anna", "Berta", 1),
             "Nothing of that kind is in here, only 12 plain words and a few more", None, "", item[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {0, 1} and found[0].exchanged == 0 and found[1].exchanged == 2
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5, 6}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_with_repeated_phrases(spark):
    # Made-up questions that repeat a phrase with other values.
    item = "It takes 4 hours to paint a fence and 7 hours to paint a wall. How long does it take to paint both of them?"
    texts = [item, f"So. {item} Well.", item.replace("4", "5").replace("7", "9"), item.replace("fence", "shed")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.exchanged for r in find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"), share=0.7).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 0}


def test_leaks_with_names_at_any_place(spark):
    # A made-up question with names at the start of sentences.
    item = "Tom has 12 red apples in a basket. Tom gives some of them to his sister in May. Tom then buys as many apples as Anna has left."
    texts = [item.replace("Tom", "Ben"), item.lower(), item.upper(), item.replace(" ", "\n"), item.replace("Anna", "\nBerta"), "Tom has 12 red apples in a basket."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.exchanged for r in find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert found == {0: 1, 1: 0, 2: 0, 3: 0, 4: 1}


def test_leaks_with_numbers_and_names_of_any_form(spark):
    # A made-up question, and short ones.
    item = "Anna buys 12 bags of rice for her shop and sells each of them for 20 dollars. How much money does Anna take in after she has sold 3 bags?"
    texts = [item.replace("12", "3.5"), item.replace("12", "1,200").replace("20", "2,500"), item.replace("12", "twelve").replace("3 bags", "two hundred bags"),
             item.replace("Anna", "Anna Maria"), "He asked: so what?\nWho wrote  Hamlet? Nobody knew.", "who wrote hamlet", "I know who wrote Hamlet and when.",
             item.replace("Anna", "Ben", 1).replace("Anna", "Eve") + " " + "Other words follow here. " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "Who wrote Hamlet?"), (3, "?"), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.exchanged for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (5, 2)}
    assert (found[0, 1], found[1, 1], found[2, 1], found[4, 2]) == (1, 2, 2, 0)
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_documents_run_across_token_files(spark, tmp_path):
    lengths = [3, 0, 11, 1, 0, 25, 2]
    stream = np.concatenate([np.r_[np.full(n, 9), 2] for n in lengths] + [np.full(4, 9)]).astype("<u2")
    for k, part in enumerate(np.split(stream, [5, 6, 20, 33])):
        (tmp_path / f"part-{k}.bin").write_bytes(part.tobytes())
    rows = count_tokens(spark, str(tmp_path), end_id=2, block_tokens=4).orderBy("document").collect()
    assert [r.n_tokens for r in rows] == [*lengths, 4]
    assert [r.document for r in rows] == list(range(len(lengths) + 1))
    assert [r.n_tokens for r in count_tokens(spark, str(tmp_path), end_id=2, block_tokens=1_000).orderBy("document").collect()] == [*lengths, 4]


def test_token_files_of_odd_sizes(spark, tmp_path):
    (tmp_path / "a b.bin").write_bytes(b"")
    assert count_tokens(spark, str(tmp_path), end_id=2).count() == 0
    (tmp_path / "c.bin").write_bytes(np.array([2, 7, 2], "<u4").tobytes())
    assert [r.n_tokens for r in count_tokens(spark, str(tmp_path), end_id=2, token_type="<u4").orderBy("document").collect()] == [0, 1]
    (tmp_path / "d.bin").write_bytes(b"123")
    with pytest.raises(Exception, match="not a whole number of tokens"):
        count_tokens(spark, str(tmp_path), end_id=2)


def test_a_task_reads_only_its_blocks_of_a_large_file(spark, tmp_path):
    # Longer than one record of Spark's whole-file source may be; nothing but its last token takes room on disk.
    with open(tmp_path / "large.bin", "wb") as file:
        file.seek((1 << 31) + 10)
        file.write(np.array([2], "<u2").tobytes())
    assert [r.n_tokens for r in count_tokens(spark, str(tmp_path), end_id=2, block_tokens=50_000_000).collect()] == [(1 << 30) + 5]
