"""Removing passages that repeat across documents, with suffix arrays of shards.

Every string of ``length`` bytes is filed under the smallest hash of the short grams inside it, so equal
strings meet in the same shard wherever they stand. Strings whose smallest hash occurs in one document only
can't repeat and are never moved. The others travel with their neighbours as short segments; each shard
sorts its segments' suffixes and tells which strings also start in an earlier document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.blocks import text_blocks
from ferry.llm.suffix_array import repeats_earlier, suffix_array
from ferry.llm.tables import written
from ferry.llm.words import chunks, span_hashes

GRAM = 25
SHARD_BYTES = 2_000_000
BROADCAST_DOCUMENTS = 1_000_000
NO_ID = np.iinfo(np.int64).max
SEGMENT = np.dtype([("id", "<i8"), ("row", "<i4"), ("start", "<i4"), ("size", "<i4")])
SPAN = np.dtype([("row", "<i4"), ("start", "<i4"), ("end", "<i4")])


def _runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share their smallest gram hash: hash, text, first start, last start."""
    sizes = np.array([len(t) for t in texts], np.int64)
    joined = np.frombuffer(b"".join(texts), np.uint8)
    n = len(joined) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    gram = min(GRAM, length)
    starts = np.arange(len(joined) - gram + 1)
    least, width, wanted = span_hashes(joined, starts, starts + gram), 1, length - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:len(least) - step], least[step:]), width + step
    text = np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum(sizes) - sizes
    inside = text[:n] == text[length - 1:]
    new = np.ones(n, bool)
    new[1:] = (least[1:n] != least[:n - 1]) | (text[1:n] != text[:n - 1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]]))
    return least[first], text[first], first - begins[text[first]], ends - begins[text[first]]


def _short(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and 39 further bits of a hash."""
    return hashes % np.uint64(shards), hashes // np.uint64(shards) & np.uint64((1 << 39) - 1)


def _pack(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.reshape(-1).view("<u8")


def _squeeze(segments: np.ndarray) -> bytes:
    """Segments with all their first bytes, then all second ones and so on, which compresses well."""
    return zstandard.compress(segments.view(np.uint8).reshape(len(segments), -1).T.tobytes(), 1)


def _expand(data: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(SEGMENT.itemsize, -1)
    return np.ascontiguousarray(columns.T).view(SEGMENT).ravel()


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(shard[part[0]]), part


def _shared_hashes(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """Per block, the smallest hashes that occur in more than one document: block, shard, hashes."""
    def list_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, group in batch.groupby("block", sort=False):
                rows = group["text"].tolist()
                for part in chunks(np.array([len(t) for t in rows])):
                    hashes, text, _, _ = _runs(rows[part], length)
                    order = np.lexsort((text, hashes))
                    hashes, text = hashes[order], text[order]
                    once = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(hashes)]
                    values, times = np.unique(hashes[once], return_counts=True)
                    shard, value = _short(values, shards)
                    value = value << np.uint64(1) | (times > 1).astype(np.uint64)
                    yield pd.DataFrame([(s, block, _pack(value[i])) for s, i in _by_shard(shard)], columns=["shard", "block", "hashes"])

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(h) for h in group["hashes"]]
        marked = np.concatenate(parts)
        _, number, times = np.unique(marked >> np.uint64(1), return_inverse=True, return_counts=True)
        keep = (marked & np.uint64(1) == 1) | (times > 1)[number]
        ends = np.cumsum([len(v) for v in parts])
        kept = [_pack((v >> np.uint64(1))[k]) for v, k in zip(parts, np.split(keep, ends[:-1]))]
        return pd.DataFrame({"block": group["block"], "shard": group["shard"], "hashes": kept})

    found = texts.select("block", "text").mapInPandas(list_hashes, "shard long, block long, hashes binary")
    return found.groupBy("shard").applyInPandas(shared, "block long, shard long, hashes binary").where(F.length("hashes") > 0)


def _later_copies(ids: np.ndarray, contents: list[bytes]) -> np.ndarray:
    """Whether an equal content stands in a document with a smaller id."""
    same = pd.factorize(np.array(contents, object))[0]
    least = np.full(same.max() + 1, NO_ID)
    np.minimum.at(least, same, ids)
    return ids > least[same]


def _whole(segments: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays([segments["row"], segments["start"], segments["start"] + segments["size"]], dtype=SPAN)


def _cut(length: int, shards: int):
    """Function of a block's texts and shared hashes that returns its segments, by shard.

    Of equal segments in a block only those of the smallest document travel. All strings of the others
    repeat an earlier document; they leave as finished spans.
    """
    def cut(texts: pd.DataFrame, hashes: pd.DataFrame) -> pd.DataFrame:
        known = np.unique(np.concatenate([_unpack(h) * np.uint64(shards) + np.uint64(s) for h, s in zip(hashes["hashes"], hashes["shard"])] or [np.zeros(0, np.uint64)]))
        rows, ids, numbers = texts["text"].tolist(), texts["id"].to_numpy(), texts["row"].to_numpy()
        parts, contents, of_shard = [], [], []
        for part in chunks(np.array([len(t) for t in rows])) if len(known) else ():
            values, text, first, last = _runs(rows[part], length)
            shard, value = _short(values, shards)
            at = value * np.uint64(shards) + shard
            hit = known[np.minimum(np.searchsorted(known, at), len(known) - 1)] == at
            text, first, end = text[hit] + part.start, first[hit], last[hit] + length
            contents += [rows[t][a:b] for t, a, b in zip(text.tolist(), first.tolist(), end.tolist())]
            parts.append(np.rec.fromarrays([ids[text], numbers[text], first, end - first], dtype=SEGMENT))
            of_shard.append(shard[hit].astype(np.int64))
        out = []
        if contents:
            segments, shard = np.concatenate(parts), np.concatenate(of_shard)
            later = _later_copies(segments["id"], contents)
            out = [(-1 - int(texts["block"].iloc[0]), int(texts["block"].iloc[0]), _whole(segments[later]).tobytes(), b"")]
            stay = np.flatnonzero(~later)
            for s, i in _by_shard(shard[stay]):
                out.append((s, int(texts["block"].iloc[0]), _squeeze(segments[stay[i]]), zstandard.compress(b"".join(contents[k] for k in stay[i]), 1)))
        return pd.DataFrame(out, columns=["shard", "block", "places", "content"])

    return cut


def _compare(length: int):
    """Function of a shard's segments that returns, per block, the spans that repeat an earlier document.

    Of equal segments only those of the smallest document are sorted; the others repeat it as a whole.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        if group["shard"].iloc[0] < 0:
            return group[["block", "places"]].rename(columns={"places": "spans"})
        places = [_expand(p) for p in group["places"]]
        segments, block = np.concatenate(places), np.repeat(np.arange(len(places)), [len(p) for p in places])
        joined, ends = b"".join(zstandard.decompress(c) for c in group["content"]), np.cumsum(segments["size"], dtype=np.int64)
        contents = [joined[a:b] for a, b in zip((ends - segments["size"]).tolist(), ends.tolist())]
        later = _later_copies(segments["id"], contents)
        copies, copy_block = _whole(segments[later]), block[later]
        segments, block = segments[~later], block[~later]
        text = np.frombuffer(b"".join(compress(contents, ~later)), np.uint8)
        owner = np.repeat(np.arange(len(segments)), segments["size"])
        begins = np.cumsum(segments["size"], dtype=np.int64) - segments["size"]
        offset = np.arange(len(text)) - begins[owner]
        whole = offset + length <= segments["size"][owner]
        order = suffix_array(text, length)
        new = ~repeats_earlier(text, order, length)[order]
        ids = np.where(whole, segments["id"][owner], NO_ID)[order]
        starts = np.flatnonzero(new)
        least = np.repeat(np.minimum.reduceat(ids, starts), np.diff(starts, append=len(order)))
        repeated = np.zeros(len(text), bool)
        repeated[order] = least < ids
        repeated &= whole
        edges = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
        of = owner[first]
        base = segments["start"][of]
        spans = np.rec.fromarrays([segments["row"][of], base + offset[first], base + offset[last] + length], dtype=SPAN)
        spans, block = np.concatenate([copies, spans]), np.concatenate([copy_block, block[of]])
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(len(places) + 1))
        return pd.DataFrame({"block": group["block"], "spans": [spans[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    return compare


def _join_spans(group: pd.DataFrame) -> pd.DataFrame:
    """The spans of each document of a block, joined where they touch."""
    spans = np.sort(np.frombuffer(b"".join(group["spans"]), SPAN), order=("row", "start"))
    if not len(spans):
        return pd.DataFrame({"block": [], "row": [], "spans": []})
    row, start = spans["row"].astype(np.int64), spans["start"].astype(np.int64)
    reach = np.maximum.accumulate((row << 32) + spans["end"])
    new = np.concatenate([[True], (row[1:] << 32) + start[1:] > reach[:-1]])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(spans)]]) - 1
    out = pd.DataFrame({"row": row[first], "start": start[first], "end": reach[last] & 0xFFFFFFFF})
    packed = out.groupby("row")[["start", "end"]].apply(lambda g: g.to_numpy("<i4").tobytes())
    return pd.DataFrame({"block": int(group["block"].iloc[0]), "row": packed.index, "spans": packed.to_numpy()})


def _apply_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"]):
            cuts = np.frombuffer(spans or b"", "<i4").reshape(-1, 2)
            kept, at = hashlib.sha256(), 0
            for start, end in cuts:
                kept.update(text[at:start])
                at = end
            kept.update(text[at:])
            out.append((len(text), int((cuts[:, 1] - cuts[:, 0]).sum()), len(cuts), kept.hexdigest(), b"".join(
                text[a:b] for a, b in zip([0, *cuts[:, 1]], [*cuts[:, 0], len(text)]))))
        rest = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), rest], axis=1)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts without what repeats: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text (binary).

    A byte goes if a string of ``length`` bytes (26 or more) that covers it also starts in a document with a
    smaller id; texts are bytes in UTF-8, null counts as empty, and matches never run across documents. Rows
    that share an id don't repeat each other. A null id is larger than all others.
    """
    numbered = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID) - 1)).alias("id"))
    texts = text_blocks(numbered)
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    shared = _shared_hashes(texts, length, shards)
    segments = texts.select("block", "row", "id", "text").groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
        _cut(length, shards), "shard long, block long, places binary, content binary")
    spans = segments.groupBy("shard").applyInPandas(_compare(length), "block long, spans binary")
    spans = spans.where(F.length("spans") > 0).groupBy("block").applyInPandas(_join_spans, "block long, row long, spans binary")
    spans = written(spans, "repeated-spans")
    if spans.count() <= BROADCAST_DOCUMENTS:
        spans = F.broadcast(spans)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["block", "row"], "left").select("doc_id", "text", "spans").mapInPandas(
        _apply_spans, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")
