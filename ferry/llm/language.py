"""Language identification with one interpolated Kneser-Ney character model per language.

A model is learnt from a bounded sample of labelled texts and kept as sorted arrays of n-gram hashes.
A text gets the language whose model codes it with the fewest bits per character; texts that no model
codes about as well as the texts it was fitted on are rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.words import chunks

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
ALPHABET = 5_000  # characters a model reckons with beyond those that it has seen
PART = 250_000  # characters whose n-grams are held at a time while texts are judged
# Odd multipliers that spread the characters of an n-gram over 64 bits, the last character first.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def letters(text):
    """Lower-case letters of a text with their marks, other characters between them as one space; null gives null.

    Marks that follow no letter, as in many emoji, are no part of a word.
    """
    return F.trim(F.lower(F.regexp_replace(text, r"(?:^|[^\p{L}\p{M}])[^\p{L}]*", " ")))


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each after ORDER - 1 spaces and before one; and where each begins."""
    joined = "".join([" " * (ORDER - 1) + t + " " for t in texts])
    starts = np.cumsum([0] + [len(t) + ORDER for t in texts])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"), starts


def _grams(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1- to ORDER-grams that end at each position from ORDER - 1 on."""
    codes, n, out, total = codes + np.uint64(1), len(codes) - ORDER + 1, [], np.uint64(0)
    for k in range(ORDER):
        total = total + codes[ORDER - 1 - k:ORDER - 1 - k + n] * SPREAD[k]
        out.append(total ^ (total >> np.uint64(29)))
    return out


def _contexts(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the contexts of 1 to ORDER - 1 characters before each position from ORDER - 1 on."""
    codes, n, out, total = codes + np.uint64(1), len(codes) - ORDER + 1, [], np.uint64(0)
    for k in range(1, ORDER):
        total = total + codes[ORDER - 1 - k:ORDER - 1 - k + n] * SPREAD[k - 1]
        out.append(total ^ (total >> np.uint64(29)))
    return out


@dataclass
class CharacterModel:
    """Sorted hash arrays: per order the n-grams' discounted shares, per context the share left to shorter ones."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def learn(cls, texts: list[str]) -> CharacterModel:
        codes, starts = _codes(texts)
        keep = np.ones(len(codes) - ORDER + 1, bool)
        for gap in range(1, ORDER):  # no n-gram ends in the spaces put before a text
            keep[np.maximum(starts[1:-1] + ORDER - 1 - gap - (ORDER - 1), 0)] = False
        grams, contexts = ([a[keep] for a in f(codes)] for f in (_grams, _contexts))
        last = codes[ORDER - 1:][keep]
        learnt, backoff = [], []
        for k in range(ORDER):
            if k == ORDER - 1:
                where, counts = np.unique(grams[k], return_index=True, return_counts=True)[1:]
            else:  # how many different characters come before the n-gram
                longer = np.unique(grams[k + 1], return_index=True)[1]
                first, counts = np.unique(grams[k][longer], return_index=True, return_counts=True)[1:]
                where = longer[first]
            keys = grams[k][where]
            if k:
                ids, group = np.unique(contexts[k - 1][where], return_inverse=True)
                sums, kinds = np.bincount(group, counts), np.bincount(group)
                backoff.append((ids, (DISCOUNT * kinds / sums).astype(np.float32)))
                share = (counts - DISCOUNT) / sums[group]
            else:
                share = (counts - DISCOUNT) / counts.sum()
                backoff.append((np.zeros(0, np.uint64), np.array([DISCOUNT * len(keys) / counts.sum() / ALPHABET], np.float32)))
            order = np.argsort(keys)
            learnt.append((keys[order], share[order].astype(np.float32)))
        assert len(last) == len(grams[0])
        return cls(learnt, backoff)

    def log_probability(self, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        """Natural log of each character's interpolated probability, from its n-gram and context hashes."""
        p = np.full(len(grams[0]), self.contexts[0][1][0], np.float64)
        for k in range(ORDER):
            if k:
                p *= _look_up(*self.contexts[k], contexts[k - 1], 1.0)
            p += _look_up(*self.grams[k], grams[k], 0.0)
        return np.log(p)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


@dataclass
class LanguageModels:
    """All languages' models with what calibrates them.

    ``limits`` holds per language the bits (nats) per character of its fitting texts on average, their
    spread for one character, and the largest excess that a usual fitting text showed beyond that.
    """

    names: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    sharpness: float = 8.0

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Nats per character of each text (rows) under each model (columns)."""
        codes, starts = _codes(texts)
        begin, length = starts[:-1], np.diff(starts) - ORDER + 1
        out = np.zeros((len(texts), len(self.models)))
        for at in range(0, len(codes) - ORDER + 1, PART):
            part = codes[at:at + PART + ORDER - 1]
            grams, contexts = _grams(part), _contexts(part)
            group, _ = pd.factorize(grams[-1])
            first = np.full(group.max() + 1, 0)
            first[group[::-1]] = np.arange(len(group))[::-1]
            grams, contexts = [g[first] for g in grams], [c[first] for c in contexts]
            a, b = (np.clip(x - at, 0, len(group)) for x in (begin, begin + length))
            for j, model in enumerate(self.models):
                sums = np.concatenate([[0.0], np.cumsum(model.log_probability(grams, contexts)[group])])
                out[:, j] -= sums[b] - sums[a]
        return out / length[:, None]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its score from 0 to 1, and whether the text is rejected."""
        entropy = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy.min(axis=1)
        score = 1 / np.exp(-self.sharpness * (entropy - least[:, None])).sum(axis=1)
        n = np.array([len(t) + 1 for t in texts])
        mean, spread, excess = self.limits[best].T
        return best, score, least > mean + 4 * spread / np.sqrt(n) + excess


def _usual(model: CharacterModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts that a model codes about as well as most others, their nats per character and their lengths.

    Short texts vary more, so a text's distance from the median counts times the root of its length. Outliers lie
    further above the upper quartile than three times the quartiles' distance, and a quarter above the median.
    """
    entropy, n = LanguageModels([""], [model], np.zeros((1, 3))).entropies(texts)[:, 0], np.array([len(t) + 1 for t in texts])
    middle = np.median(entropy)
    off = (entropy - middle) * np.sqrt(n)
    low, high = np.quantile(off, [0.25, 0.75])
    usual = (off <= high + 3 * (high - low)) | (entropy <= 1.25 * middle)
    return [t for t, u in zip(texts, usual) if u], entropy[usual], n[usual]


def learn_languages(labelled: DataFrame, chars_per_language: int = 1_500_000, longest: int = 50_000) -> LanguageModels:
    """Fit a model per language on a random sample of about ``chars_per_language`` characters each.

    ``labelled`` has text and lang. Rows with a null in either, texts without a letter and texts longer than
    ``longest`` characters are not learnt from. Without any labelled text the result knows no language.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.char_length("text").between(1, longest))
    sizes = {r["lang"]: r["chars"] for r in rows.groupBy("lang").agg(F.sum(F.char_length("text")).alias("chars")).collect()}
    if not sizes:
        return LanguageModels([], [], np.zeros((0, 3)))
    share = F.create_map(*[F.lit(x) for s, n in sizes.items() for x in (s, min(1.0, chars_per_language / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(place < share[F.col("lang")]).select("lang", letters(F.col("text")).alias("text")).where("text != ''")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(group["text"])
        learnt, judged = texts[::2] or texts, texts[1::2] or texts
        # Each half without its outliers, so that texts with a wrong label neither teach the model nor set its limit.
        judged = _usual(CharacterModel.learn(learnt), judged)[0]
        learnt = _usual(CharacterModel.learn(judged), learnt)[0]
        model = CharacterModel.learn(learnt)
        _, entropy, n = _usual(model, judged)
        mean = np.average(entropy, weights=n)
        spread = np.sqrt(np.mean((entropy - mean) ** 2 * n))
        excess = max(0.0, (entropy - mean - 4 * spread / np.sqrt(n)).max()) + 0.1 * mean
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "model": [pickle.dumps((model, (mean, spread, excess)))]})

    fitted = sorted((r["lang"], pickle.loads(r["model"])) for r in sample.groupBy("lang").applyInPandas(fit, "lang string, model binary").collect())
    return LanguageModels([lang for lang, _ in fitted], [m for _, (m, _) in fitted], np.array([x for _, (_, x) in fitted]).reshape(-1, 3))


def _judge(known: LanguageModels, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and rejection of texts that hold letters and single spaces only, or are null."""
    names, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.flatnonzero(sizes) if known.names else np.zeros(0, np.int64)
    for part in chunks(sizes[rows]):
        best, scores[rows[part]], rejected[rows[part]] = known.predict(texts.take(pa.array(rows[part])).to_pylist())
        for i, k in zip(rows[part], best):
            names[i] = known.names[k]
    return names, scores, rejected


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and rejected of every document, from its whole text.

    Null texts and texts without a letter get ``und``, score 0 and are rejected; so does every text if no
    language was learnt. All other texts get a learnt language, even where rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = _judge(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", letters(F.col("text")).alias("text")).mapInArrow(
        score, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")


def in_known_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The documents that no model rejects, with their own columns.

    Texts without a letter go. Where no language was learnt, nothing tells a foreign text, so all others stay.
    """
    if not models.names:
        return docs.where(letters(F.col("text")) != "")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("boolean")
    def known(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(~_judge(shared.value, batch)[2])

    return docs.where(known(letters(F.col("text"))))
