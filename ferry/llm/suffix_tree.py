"""Language-model scores from a probabilistic suffix tree over the words of a text.

A text is the sequence of its lower-case words and a final end. The tree's contexts are the words before a
word, as many as help: a context is retained where what follows it is predicted better, by the divergence
given, than after the next shorter context. Contexts grow word by word until ``AHEAD`` lengths in a row were not
retained, or until no longer one can gain enough. Each word is scored by the longest retained context before it,
smoothed with the shorter ones. Without context, a word's own frequency is smoothed with its spelling, so new
words cost what their letters do; spelling has a suffix tree of its own, over up to ``DEPTH`` bytes.

Counts come from all learning texts. Texts are handled in blocks. A block sends the keys of its word sequences
with what it adds to their sums, and gets just those sums back, one word of length more at a time. Between
lengths it keeps only the tokens whose contexts may still grow. So no task ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.blocks import text_blocks
from ferry.llm.tables import PlacedTable, shuffles_removed, written
from ferry.llm.words import PLAIN, mix, word_hashes

DEPTH = 4
AHEAD = 2
END = b"\n"  # never part of a word
END_KEY = np.uint64(1)
BLOCK_BYTES = 5_000_000
UNIT = 256  # gains are summed as whole numbers of this part of a nat, so their order does not matter
SENT = "block long, part int, keys binary, sums binary"
SUMS = "block long, part int, sums binary, total long, distinct long"
WORDS = "block long, tokens array<binary>, n binary, words binary, letters array<long>, learnt array<long>"
COUNTED = "block long, counts binary"
STATE = "block long, live long, state array<binary>"


def plain(text: bytes) -> bytes:
    """The text's words, A-Z lower-cased, with one space between them."""
    return b" ".join(text.split()).translate(PLAIN)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed by place of their bytes, after how many they are."""
    places = numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes()
    return numbers.size.to_bytes(8, "little") + pa.compress(places, codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    places = np.frombuffer(pa.decompress(packed[8:], 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, size).T).view(np.int64).reshape(-1)


def _numbered(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and the number of each value's among them."""
    found = values.dictionary_encode()
    return found.dictionary, found.indices.to_numpy()


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of the bytes of all words, each with the DEPTH bytes before it; then each byte's key and word, as numbers.

    A word ends with a space; the end of a text, given as an empty word, is END.
    """
    parts = [END * DEPTH + (w + b" " if w else END) for w in words]
    stream = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    inside = np.ones(len(stream), bool)
    for k in range(DEPTH):
        inside[np.cumsum(sizes) - sizes + k] = False  # the padding before a word is context only
    keys = np.zeros(len(stream) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        keys |= stream[k:k + len(keys)].astype(np.int64) << (8 * k)
    keys, of = _numbered(pa.array(keys[inside[DEPTH:]]))
    return keys.to_numpy(), of, np.repeat(np.arange(len(words)), sizes - DEPTH)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """How many tokens each text has, every token's number among the distinct ones, and those: keys in order, and words."""
    joined = b"".join([t + b" " + END + b" " if t else END + b" " for t in texts])
    starts = np.concatenate([np.zeros(1, np.int32), np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).astype(np.int32) + 1])
    tokens = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(joined)])
    words, of = _numbered(tokens)
    words = [w[:-1] for w in words.to_pylist()]
    end = words.index(END)
    sizes = np.diff(np.flatnonzero(of == end), prepend=-1)
    words[end] = b""
    keys = np.insert(word_hashes([b" ".join(words)])[0] >> np.uint64(1), end, END_KEY)
    order = np.argsort(keys)
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return sizes, number[of], keys[order], [words[i] for i in order]


def grow_tree(counts: DataFrame, divergence: float) -> DataFrame:
    """Log10 probability of the last byte of each key after the bytes before it: key, value.

    ``counts`` has key (DEPTH context bytes, the oldest lowest, then the byte that follows) and n. Keys that
    were never counted (n = 0) get the probability that the smoothing leaves them. A context is retained where
    its count times the divergence of its distribution from the shorter context's reaches ``divergence``.
    """
    levels = [counts.select(F.shiftright("key", 8 * DEPTH).alias("next"), F.col("key").bitwiseAND((1 << 8 * DEPTH) - 1).alias("context"), "n")]
    for depth in range(DEPTH, 0, -1):
        longer = levels[-1].select("next", F.shiftright("context", 8).alias("context"), "n")
        levels.append(longer.groupBy("next", "context").agg(F.sum("n").alias("n")))
    levels.reverse()
    everything = Window.partitionBy("context")
    shares = levels[0].withColumn("p", (F.col("n") + 1 / 256) / (F.sum("n").over(everything) + 1)).select("next", "context", "p")
    for depth in range(1, DEPTH + 1):
        above = written(shares, "suffix-tree").withColumnRenamed("context", "shorter")
        shorter = F.shiftright("context", 8)
        rows = levels[depth].withColumn("shorter", shorter).join(above, ["next", "shorter"])
        total, kinds = F.sum("n").over(everything), F.sum((F.col("n") > 0).cast("long")).over(everything)
        rows = rows.withColumn("total", total).withColumn("kinds", kinds)
        gain = F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("total") / F.col("p"))).otherwise(0.0)
        rows = rows.withColumn("gain", F.sum(gain).over(everything))
        smoothed = (F.col("n") + F.col("kinds") * F.col("p")) / (F.col("total") + F.col("kinds"))
        shares = rows.select("next", "context", F.when(F.col("gain") >= divergence, smoothed).otherwise(F.col("p")).alias("p"))
    return shares.select((F.shiftleft("next", 8 * DEPTH) + F.col("context")).alias("key"), F.log10("p").alias("value"))


def _smoothed(n: np.ndarray, total: np.ndarray, weight: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    """Log probability of what followed a context n of ``total`` times, where log_p is that of the shorter context."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(n), np.log(weight) + log_p) - np.log(total + weight)


def _sent(block: int, keys: np.ndarray, sums: np.ndarray, parts: int, bits: int) -> pd.DataFrame:
    """Rows that ask for the sums over all blocks; keys are in order and dealt to parts by size."""
    edges = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << bits) // parts))
    edges = [0, *edges.tolist(), len(keys)]
    return pd.DataFrame([(block, part, _packed(np.diff(keys[a:b], prepend=keys.dtype.type(0))), _packed(np.ascontiguousarray(sums[:, a:b])))
                         for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a], columns=["block", "part", "keys", "sums"])


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums over all blocks for each key that a block sent, in its order."""
    keys = [np.cumsum(_unpacked(k)) for k in rows["keys"]]
    added = np.concatenate([_unpacked(s).reshape(-1, len(k)) for s, k in zip(rows["sums"], keys)], axis=1)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    keys, of = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.stack([np.bincount(of, column) for column in added]).astype(np.int64)
    out = rows[["block", "part"]].copy()
    out["sums"] = [_packed(np.ascontiguousarray(sums[:, o])) for o in np.split(of, ends)]
    out["total"], out["distinct"] = 0, 0
    out.iloc[0, out.columns.get_loc("total")] = sums[0].sum()
    out.iloc[0, out.columns.get_loc("distinct")] = (sums[0] > 0).sum()
    return out


def _answer(rows: pd.DataFrame, columns: int) -> np.ndarray:
    """The sums that a block gets back, in the order of its keys."""
    sums = [_unpacked(s).reshape(columns, -1) for s in rows.sort_values("part")["sums"]]
    return np.concatenate([np.zeros((columns, 0), np.int64), *sums], axis=1)


def _words_of_block(texts: pd.DataFrame) -> pd.DataFrame:
    """The tokens of a block's texts as numbers of its distinct words, with how often it learns each word and its letters."""
    sizes, of, keys, words = _tokens(texts["text"].tolist())
    learn = texts["learn"].to_numpy().astype(np.int64)
    n = np.bincount(of, np.repeat(learn, sizes), len(keys)).astype(np.int64)
    letters, of_letter, of_word = _letters(words)
    return pd.DataFrame({
        "block": texts["block"].iloc[:1].to_numpy(), "tokens": [[_packed(x) for x in (texts["row"].to_numpy(), sizes, learn, of, keys)]],
        "n": [_packed(n)], "words": [b" ".join(words)], "letters": [letters],
        "learnt": [np.bincount(of_letter, n[of_word]).astype(np.int64)]})


class _Block:
    """Tokens of the texts of one block, and those of them whose contexts may still grow.

    The latter are those ``at`` some places. The context looked at has ``length`` - 1 words and was counted ``total``
    times. ``log_p`` is the token's log probability so far, and ``done`` the sum of those that are settled, by text.
    """

    def __init__(self, block: int, tokens: list[bytes], state: list[bytes]):
        self.block = block
        self.rows, self.sizes, learn, self.of, self.keys = map(_unpacked, tokens)
        self.keys, self.text = self.keys.view(np.uint64), np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.starts, self.learn = np.cumsum(self.sizes) - self.sizes, learn.astype(bool)[self.text]
        self.at, self.total, self.missed, values, of, done = map(_unpacked, state)
        values, self.done = values.view(np.float64), done.view(np.float64)
        if len(done):
            self.log_p = values[of]
        else:  # at first, total and values are those of the distinct words
            self.at, self.log_p, self.done = np.arange(len(self.of)), values[self.of], np.zeros(len(self.sizes))
            self.total, self.missed = np.roll(self.total[self.of], 1), np.zeros(len(self.of), np.int64)
            self.keep((self.place() >= 1) & (self.total > 1))

    def state(self) -> pd.DataFrame:
        values, of = np.unique(self.log_p, return_inverse=True)
        state = [_packed(x) for x in (self.at, self.total, self.missed, values, of, self.done)]
        return pd.DataFrame({"block": [self.block], "live": [len(self.at)], "state": [state]})

    def place(self) -> np.ndarray:
        return self.at - self.starts[self.text[self.at]]

    def keep(self, live: np.ndarray) -> None:
        """Settle all tokens but the live ones."""
        self.done = self.done + np.bincount(self.text[self.at[~live]], self.log_p[~live], len(self.done))
        self.at, self.total, self.missed, self.log_p = (x[live] for x in (self.at, self.total, self.missed, self.log_p))

    def sequences(self, ends: np.ndarray, length: int) -> np.ndarray:
        """Keys of the sequences of so many words that end at the given places."""
        keys = self.keys[self.of[ends]]
        for back in range(1, length):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + self.keys[self.of[ends - back]]) >> np.uint64(8)
        return keys

    def needed(self, length: int) -> np.ndarray:
        """Places where the sequences end whose counts are needed."""
        needed = np.zeros(len(self.of), bool)
        needed[self.at] = needed[self.at[self.place() >= length] - 1] = True  # the latter as longer contexts
        return np.flatnonzero(needed)

    def ask_counts(self, length: int, parts: int) -> pd.DataFrame:
        needed = self.needed(length)
        keys = np.sort(self.sequences(needed, length) << np.uint64(1) | self.learn[needed])
        learn, keys = (keys & np.uint64(1)).astype(np.int64), keys >> np.uint64(1)
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return _sent(self.block, keys[first], np.add.reduceat(learn, first)[None], parts, 56)

    def take_counts(self, length: int, answer: np.ndarray) -> np.ndarray:
        """The count of each needed sequence, by place."""
        return answer[0][np.unique(self.sequences(self.needed(length), length), return_inverse=True)[1]]

    def counted(self, length: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each live token follows its context, and the count of its next longer context."""
        counts = np.zeros(len(self.of), np.int64)
        counts[self.needed(length)] = found
        n = counts[self.at]
        following = np.where(self.place() >= length, counts[self.at - 1], 0)
        live = (self.total > 2) | (n != 1)  # else two different tokens follow, which tell nothing
        self.keep(live)
        return n[live], following[live]

    def ask_gains(self, length: int, parts: int, found: np.ndarray) -> pd.DataFrame:
        n, _ = self.counted(length, found)
        learnt = self.learn[self.at]
        n, at, total, log_p = n[learnt], self.at[learnt], self.total[learnt], self.log_p[learnt]
        keys, of = np.unique(self.sequences(self.at - 1, length - 1), return_inverse=True)
        of, weight, again = of[learnt], np.sqrt(total), n > 1
        gain = np.log(weight) + log_p - np.log(total - 1 + weight) - log_p  # as the others predict it
        rest, rest_if_retained = np.where(again, -log_p, 0), np.zeros(len(at))
        n, total, weight, log_p = n[again], total[again], weight[again], log_p[again]
        gain[again] = _smoothed(n - 1, total - 1, weight, log_p) - log_p
        rest_if_retained[again] = -_smoothed(n, total, weight, log_p)
        sums = [np.bincount(of, np.rint(UNIT * x), len(keys)) for x in (gain, rest, rest_if_retained)]
        return _sent(self.block, keys, np.stack(sums).astype(np.int64), parts, 63 if length == 2 else 56)

    def take_gains(self, length: int, found: np.ndarray, answer: np.ndarray, divergence: float) -> None:
        n, following = self.counted(length, found)
        _, of = np.unique(self.sequences(self.at - 1, length - 1), return_inverse=True)
        gain, rest, rest_if_retained = answer
        retained = gain >= UNIT * divergence
        # No longer context can gain more than all that repeated followers still cost.
        hope = (np.where(retained, rest_if_retained, rest) >= UNIT * divergence)[of]
        retained = retained[of]
        total = self.total[retained]
        self.log_p[retained] = _smoothed(n[retained], total, np.sqrt(total), self.log_p[retained])
        self.missed = np.where(retained, 0, self.missed + 1)
        self.total = following
        self.keep(hope & (self.missed < AHEAD) & (following > 1))


def _block(rows: pd.DataFrame) -> _Block:
    return _Block(*rows[["block", "tokens", "state"]].iloc[0])


def score_texts(docs: DataFrame, divergence: float = 12.0) -> DataFrame:
    """Scores of every whole text: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``docs`` has doc_id, text and learn (boolean, null: false), which says whether a text is learnt from. Tokens
    are the words, A-Z lower-cased, and one end; a null text has the end only. ``n_known`` counts tokens that
    occur in learning texts, ``train_tokens`` all of those texts' tokens. ``base_score`` is the log10
    probability under single-token counts with one added to each, ``score`` that under the suffix tree.
    A context is retained where it gains ``divergence`` nats over the next shorter one in the learning texts,
    each token being predicted from the others.
    """
    with shuffles_removed(docs.sparkSession), ExitStack() as tables:
        return _score_texts(docs, divergence, tables)


def _score_texts(docs: DataFrame, divergence: float, tables: ExitStack) -> DataFrame:
    placed: list[PlacedTable] = []

    def place(rows: DataFrame) -> DataFrame:
        placed.append(PlacedTable(rows, "block"))
        tables.callback(placed[-1].drop)
        return placed[-1].rows

    texts = text_blocks(docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn")), plain, BLOCK_BYTES, place)
    parts = texts.select("block").distinct().count() // 3 + 1

    def add_up(sent: DataFrame) -> DataFrame:
        return sent.groupBy("part").applyInPandas(_add_up, SUMS)

    def each_block(rows: DataFrame, answers: DataFrame, work, schema: str) -> DataFrame:
        return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(work, schema)

    def send_words(rows: pd.DataFrame) -> pd.DataFrame:
        r = rows.iloc[0]
        return _sent(r["block"], _unpacked(r["tokens"][-1]).view(np.uint64), _unpacked(r["n"])[None], parts, 63)

    words = place(texts.groupBy("block").applyInPandas(_words_of_block, WORDS))
    ids = written(texts.select("block", "row", "doc_id"), "text-ids")
    placed.pop(0).drop()
    sums = written(add_up(words.select("block", "tokens", "n").groupBy("block").applyInPandas(send_words, SENT)), "word-counts")
    train_tokens, distinct = sums.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    letters = words.select("block", F.inline(F.arrays_zip(F.col("letters").alias("key"), F.col("learnt").alias("n"))))
    tree = grow_tree(written(letters.groupBy("key").agg(F.sum("n").alias("n")), "letter-counts"), divergence)
    spelling = letters.join(tree, "key").groupBy("block").agg(F.collect_list("key").alias("spelt"), F.collect_list(F.col("value") * np.log(10).item()).alias("log_p"))

    def without_context(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        r, n = rows.iloc[0], _answer(answers, 1)[0]
        keys, of, of_word = _letters(r["words"].split(b" "))
        order = np.argsort(r["spelt"])
        log_p = np.bincount(of_word, r["log_p"][order][np.searchsorted(r["spelt"], keys, sorter=order)][of])
        if train_tokens:
            log_p = _smoothed(n, np.array(train_tokens), np.array(distinct), log_p)
        _, sizes, _, of, _ = map(_unpacked, r["tokens"])
        starts, nothing = np.cumsum(sizes) - sizes, np.zeros(0, np.int64)
        return pd.DataFrame({
            "block": [r["block"]], "live": [1], "state": [[_packed(x) for x in (nothing, n, nothing, log_p, nothing, nothing)]],
            "known": [np.add.reduceat((n > 0).astype(np.int64)[of], starts)],
            "base": [np.add.reduceat(np.log10((n + 1) / (train_tokens + distinct + 1))[of], starts)]})

    known = words.select("block", "tokens", "words").join(spelling, "block")
    state = place(each_block(known, sums, without_context, f"{STATE}, known array<long>, base array<double>"))
    base = written(state.select("block", "known", "base"), "base-scores")
    tokens, state, length = words.select("block", "tokens"), state.select("block", "live", "state"), 2
    while length == 2 or state.where("live > 0").limit(1).count():
        def ask_counts(rows: pd.DataFrame) -> pd.DataFrame:
            return _block(rows).ask_counts(length, parts)

        def take_counts(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            counts = _block(rows).take_counts(length, _answer(answers, 1))
            return pd.DataFrame({"block": rows["block"], "counts": [_packed(counts)]})

        def ask_gains(rows: pd.DataFrame) -> pd.DataFrame:
            return _block(rows).ask_gains(length, parts, _unpacked(rows["counts"].iloc[0]))

        def take_gains(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            block = _block(rows)
            block.take_gains(length, _unpacked(rows["counts"].iloc[0]), _answer(answers, 3), divergence)
            return block.state()

        blocks = tokens.join(state, "block")
        blocks = blocks.join(place(each_block(blocks, add_up(blocks.groupBy("block").applyInPandas(ask_counts, SENT)), take_counts, COUNTED)), "block")
        state = place(each_block(blocks, add_up(blocks.groupBy("block").applyInPandas(ask_gains, SENT)), take_gains, STATE))
        for table in placed[1:-1]:  # all but the tokens and the new state
            table.drop()
        del placed[1:-1]
        length += 1

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        r = rows.iloc[0]
        return pd.DataFrame({
            "block": r["block"], "row": _unpacked(r["tokens"][0]), "n_tokens": _unpacked(r["tokens"][1]), "n_known": r["known"],
            "train_tokens": train_tokens, "base_score": r["base"], "score": _unpacked(r["state"][-1]).view(np.float64) / np.log(10)})

    scores = tokens.join(state, "block").join(base, "block").groupBy("block").applyInPandas(
        score, "block long, row long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return written(ids.join(scores, ["block", "row"]).drop("block", "row"), "text-scores")
