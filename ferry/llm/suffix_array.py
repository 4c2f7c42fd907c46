"""Suffix arrays by induced sorting, with array operations on whole buckets.

Suffixes are classed as smaller or larger than the next one. The leftmost-smaller ones (LMS) are sorted
first, recursively by pairs of ever longer pieces; the order of all others follows from theirs in one pass
over the buckets upwards and one downwards.
"""

from __future__ import annotations

import numpy as np

from ferry.llm.words import span_hashes


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one is larger than the empty suffix."""
    change = np.flatnonzero(text[1:] != text[:-1])
    ends = np.concatenate([change, [len(text) - 1]])
    rises = np.concatenate([text[change] < text[change + 1], [False]])
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _deal(at: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first characters, in order."""
    letters = text[at]
    order = np.argsort(letters, kind="stable")
    at, letters = at[order], letters[order]
    cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    for part, letter in zip(np.split(at, cuts), letters[np.concatenate([[0], cuts])] if len(at) else ()):
        buckets[letter].append(part)


def _sweep(text: np.ndarray, smaller: np.ndarray, wanted: bool, letters: range, seeds: list, others: list) -> list[list[np.ndarray]]:
    """Order the suffixes of one class: each is placed when the suffix after it is passed."""
    found: list[list[np.ndarray]] = [[] for _ in seeds]

    def place(passed: np.ndarray) -> None:
        before = passed[passed > 0] - 1
        _deal(before[smaller[before] == wanted], text, found)

    if not wanted:
        _deal(np.array([len(text) - 1]), text, found)  # before the empty suffix, the smallest of all
    for letter in letters:
        done = 0
        while done < len(found[letter]):  # more of the same letter come in while its bucket is passed
            passed, done = np.concatenate(found[letter][done:]), len(found[letter])
            place(passed)
        for part in others[letter]:
            place(part)
    return found


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the LMS suffixes in order."""
    size = int(text.max()) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(size)]
    _deal(lms, text, seeds)
    larger = _sweep(text, smaller, False, range(size), seeds, seeds)
    upside_down = [[part[::-1] for part in reversed(parts)] for parts in larger]
    small = _sweep(text, smaller, True, range(size - 1, -1, -1), seeds, upside_down)
    parts = []
    for letter in range(size):
        parts += larger[letter]
        parts += [part[::-1] for part in reversed(small[letter])]
    return np.concatenate(parts)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array in order of at least their first ``depth`` bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    smaller = _smaller(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        order = _induce(text, smaller, lms)
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        ordered = order[is_lms[order]]  # by LMS substrings: from one LMS suffix up to the next one's first byte
        ends = np.full(len(text), len(text))
        ends[lms[:-1]] = lms[1:] + 1
        pieces = span_hashes(text, ordered, ends[ordered])
        sizes = ends[ordered] - ordered
        differs = (pieces[1:] != pieces[:-1]) | (sizes[1:] != sizes[:-1])
        rank = np.zeros(len(text), np.int64)
        rank[ordered] = np.concatenate([[0], np.cumsum(differs)]) + 1
        rank = rank[lms]
        step = 1
        while rank.max() < len(lms) and 2 * step < depth + 2:  # a piece has two bytes or more
            pairs = rank * (len(lms) + 1)
            pairs[:-step or None] += rank[step:]
            rank = np.unique(pairs, return_inverse=True)[1] + 1
            step *= 2
        lms = lms[np.argsort(rank, kind="stable")]
    return _induce(text, smaller, lms)


def repeats_earlier(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """For each start, in text order, whether ``length`` bytes agree with the suffix sorted before it."""
    before = np.full(len(text), -1)
    before[suffixes[1:]] = suffixes[:-1]
    starts = np.arange(max(0, len(text) - length + 1))
    codes = np.concatenate([span_hashes(text, starts, starts + length), np.arange(len(text) - len(starts), dtype=np.uint64)])
    whole = np.arange(len(text)) < len(starts)
    return (before >= 0) & whole & whole[before] & (codes == codes[before])
