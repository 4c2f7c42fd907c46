"""Quality scores from compression with dictionaries of good and bad text.

Two zstandard dictionaries are built from labelled texts. A text that shrinks more with the good
dictionary than with the bad one resembles good text; the difference of the two compressed sizes,
normalised by the text's size, becomes a probability through a curve fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = 3


@dataclass
class CompressionClassifier:
    good: bytes
    bad: bytes
    weights: np.ndarray  # of the features, for the logistic score

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = [zstandard.ZstdCompressionDict(d) for d in (self.good, self.bad)]
        for d in dictionaries:
            d.precompute_compress(level=LEVEL)
        return [zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False) for d in dictionaries]


def build_dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:] or b"\n" * 8


def size_difference(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float]:
    """Difference of the compressed sizes (bad less good) over their mean, and that mean over the text's size."""
    good, bad = (len(c.compress(text)) for c in compressors)
    return 2 * (bad - good) / (bad + good), (good + bad) / 2 / (len(text) + 20)


def features(pairs: np.ndarray) -> np.ndarray:
    """Terms of the calibration: the difference, bent at both ends, and how far the text shrinks at all."""
    difference, ratio = pairs[:, 0], pairs[:, 1]
    return np.column_stack([np.ones(len(pairs)), difference * 10, np.minimum(difference, 0) * 10, ratio, np.log(ratio), ratio ** 2])


def calibrate(x: np.ndarray, label: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (label - p) - 1e-2 * w)
    return w


def learn_quality(labelled: DataFrame, texts_per_label: int = 3_000, dictionary_bytes: int = 110_000, longest: int = 50_000) -> CompressionClassifier:
    """Build both dictionaries and the calibration from at most about ``2 * texts_per_label`` texts.

    ``labelled`` has text and quality (1 good, 0 bad). Null labels, empty texts and texts above ``longest``
    characters are not learnt from. Half of the sample fills the dictionaries, the other half calibrates.
    Without texts of both labels every text scores the same: 0.98 if all are good, 0.02 if all are bad, 0.5 without any.
    """
    rows = labelled.where(F.col("quality").isin(0, 1) & F.char_length("text").between(1, longest))
    counts = _count(rows)
    return _fit(rows.where(_drawn(F.xxhash64("text"), counts, texts_per_label)), counts, dictionary_bytes)


def learn_quality_by_id(docs: DataFrame, labels: DataFrame, texts_per_label: int = 3_000, dictionary_bytes: int = 110_000,
                        longest: int = 50_000) -> CompressionClassifier:
    """``learn_quality`` for labels (doc_id, quality) in a table of their own.

    The sample is drawn from the labels, so only its texts, about ``2 * texts_per_label``, are fetched and moved.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    counts = _count(known)
    drawn = F.broadcast(known.where(_drawn(F.xxhash64("doc_id"), counts, texts_per_label)))
    texts = docs.select("doc_id", "text").join(drawn, "doc_id").where(F.char_length("text").between(1, longest))
    return _fit(texts, counts, dictionary_bytes)


def _count(labels: DataFrame) -> dict[int, int]:
    return {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}


def _drawn(number: Column, counts: dict[int, int], texts_per_label: int) -> Column:
    """Whether a row with this 64-bit hash is among about ``texts_per_label`` rows of its label."""
    keep = F.when(F.col("quality") == 1, texts_per_label / counts.get(1, 1)).otherwise(texts_per_label / counts.get(0, 1))
    return number / F.lit(2.0**64) + 0.5 <= keep


def _fit(sample: DataFrame, counts: dict[int, int], dictionary_bytes: int) -> CompressionClassifier:
    """Dictionaries and calibration from a sample of texts; ``counts`` are the numbers of all labelled texts."""
    def constant(weight: float) -> CompressionClassifier:
        return CompressionClassifier(b"", b"", np.array([weight, 0, 0, 0, 0, 0]))

    if set(counts) != {0, 1}:
        return constant(0.0 if not counts else 4.0 if 1 in counts else -4.0)
    sample = sample.select("quality", F.col("text").cast("binary").alias("text"))

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("text", ignore_index=True)
        halves = [sample["text"][(sample["quality"] == label) & (sample.index % 2 == 0)].tolist() for label in (1, 0)]
        built = [build_dictionary(texts, dictionary_bytes) for texts in halves]
        model = CompressionClassifier(*built, np.zeros(0))
        rest = sample[sample.index % 2 == 1]
        tools = model.compressors()
        x = features(np.array([size_difference(t, tools) for t in rest["text"]]).reshape(-1, 2))
        # Each label counts as often as it does among all labelled texts.
        label = rest["quality"].to_numpy()
        weights = calibrate(x, label)
        taken = {k: max(1, int((label == k).sum())) for k in (0, 1)}
        weights[0] += np.log(counts[1] / counts[0]) - np.log(taken[1] / taken[0])
        return pd.DataFrame({"good": [built[0]], "bad": [built[1]], "weights": [weights.tolist()]})

    fitted = sample.groupBy().applyInPandas(fit, "good binary, bad binary, weights array<double>").first()
    if fitted is None:  # labels, but none of a text
        return constant(0.0)
    return CompressionClassifier(bytes(fitted["good"]), bytes(fitted["bad"]), np.array(fitted["weights"]))


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """doc_id and score (0 to 1, higher: good likelier) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        tools = known.compressors() if known.good else None
        for batch in batches:
            pairs = np.array([size_difference(t or b"", tools) if tools else (0.0, 1.0) for t in batch["text"]]).reshape(-1, 2)
            total = features(pairs) @ known.weights
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(score, f"doc_id {id_type}, score double")
