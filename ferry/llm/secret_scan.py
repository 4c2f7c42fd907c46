"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Every candidate string is read once. A window slides over it, and the counts of its characters change by one that
enters and one that leaves, so the entropy of each window costs the same however long the window is.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms: pattern, the group that holds the secret, and the least length of that group.
KNOWN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Character classes: pattern of one character, the characters told apart, and the least entropy in bits of a secret's window.
# Of random strings, 99 in 100 windows of 20 characters are above it.
CLASSES = {
    "random_hex": ("[0-9A-Fa-f]", "0123456789abcdefABCDEF", 2.9),
    "random_text": ("[A-Za-z0-9+/_-]", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.7),
}
WINDOW = 20
# Strings that look random and are none: numbers, words also joined to paths or names, separators, alphabets, samples.
ALLOWED = (
    r"^[0-9+/_-]+$",
    r"^[+/_-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})([+/_-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[+/_-]*$",
    r"^[a-z]*([A-Z][a-z]+)*[0-9]{0,4}$",
    r"(?i)abcdefgh|01234567|qwerty|example|sample|placeholder|changeme|your_",
)
BLOCK = 256


def find_secrets(docs: DataFrame, text: str = "text", window: int = WINDOW, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The documents with ``findings``: an array of (start, rule, kind, end), ordered by start and rule.

    Places count code points from 0, the end is not included. Matches of one known form never overlap each other;
    those of several forms may. A string of one character class is a finding from its first to its last window whose
    entropy reaches the limit of the class, unless a pattern of ``allowed`` is found in the string; known forms are
    reported all the same. Null and empty texts have no findings; a column of the input named ``findings`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = [_known(value, rule, kind) for rule, kind in enumerate(KNOWN)]
    found += [_random(value, rule, kind, window, allowed) for rule, kind in enumerate(CLASSES, len(KNOWN))]
    return docs.withColumn("findings", F.array_sort(F.concat(*found)))


def spans_text(findings: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _finding(start: Column, rule: int, kind: str, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), F.lit(rule).alias("rule"), F.lit(kind).alias("kind"), end.cast("long").alias("end"))


def _known(text: Column, rule: int, kind: str) -> Column:
    pattern, group, least = KNOWN[kind]
    return F.transform(F.filter(_matches(text, pattern, group), lambda m: F.length(m["value"]) >= least),
                       lambda m: _finding(m["start"], rule, kind, m["end"]))


def _random(text: Column, rule: int, kind: str, window: int, allowed: tuple[str, ...]) -> Column:
    character, alphabet, limit = CLASSES[kind]
    strings = F.filter(_matches(text, f"{character}{{{window},}}", 0), lambda m: ~F.greatest(F.lit(False), *[m["value"].rlike(a) for a in allowed]))
    spans = F.transform(strings, lambda m: _let(_hot_windows(m["value"], alphabet, window, limit), lambda hot: F.when(
        hot["last"] > 0, _finding(m["start"] + hot["first"], rule, kind, m["start"] + hot["last"]))))
    return F.filter(spans, lambda s: s.isNotNull())


def _hot_windows(value: Column, alphabet: str, window: int, limit: float) -> Column:
    """Where the first window with enough entropy starts and the last one ends; 0 and 0 without any.

    The entropy of a window is log2(window) - sum(n * log2(n)) / window over the counts n of its characters.
    """
    gains = [0.0] + [n * log2(n) - (n - 1) * log2(n - 1) if n > 1 else 0.0 for n in range(1, window + 1)]
    gain = F.array(*[F.lit(g) for g in gains])  # how much the n-th equal character adds to the sum
    most = window * (log2(window) - limit)

    def slide(codes: Column) -> Column:
        def step(s: Column, code: Column) -> Column:
            gone = F.when(s["at"] >= window, F.get(codes, s["at"] - window)).otherwise(-1)
            left = F.when(gone >= 0, F.get(gain, F.get(s["counts"], gone))).otherwise(0.0)
            total = s["total"] - left + F.get(gain, F.get(s["counts"], code) + F.when(code == gone, 0).otherwise(1))
            counts = F.transform(s["counts"], lambda n, i: n + F.when(i == code, 1).otherwise(0) - F.when(i == gone, 1).otherwise(0))
            hot = (s["at"] >= window - 1) & (total <= most)
            return F.struct(
                (s["at"] + 1).alias("at"), counts.alias("counts"), total.alias("total"),
                F.when(hot & (s["last"] == 0), s["at"] + 1 - window).otherwise(s["first"]).alias("first"),
                F.when(hot, s["at"] + 1).otherwise(s["last"]).alias("last"))

        start = F.struct(F.lit(0).alias("at"), F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(0).alias("first"), F.lit(0).alias("last"))
        return F.aggregate(codes, start, step)

    return _let(F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c) - 1), slide)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """All matches from left to right as (start, end, value), where value is one group of the pattern."""
    whole, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.struct(whole.alias("whole"), values.alias("values"), F.split(text, pattern).alias("between"))

    def placed(p: Column) -> Column:
        steps = F.transform(p["whole"], lambda m, i: F.length(m) + F.length(F.get(p["between"], i)))
        return _let(_running_sums(steps), lambda ends: F.transform(p["whole"], lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), F.get(p["values"], i).alias("value"))))

    return F.when(text.rlike(pattern), _let(parts, placed)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _running_sums(values: Column) -> Column:
    """Sum of the values up to each one, by sums of whole blocks, so that long arrays don't take the square of their length."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda s, v: s + v)

    def sums(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(v), 8)), lambda b: total(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))
        return _let(blocks, lambda whole: F.transform(v, lambda _, i: total(F.slice(whole, F.lit(1), F.shiftright(i, 8)))
                                                      + total(F.slice(v, i - i % BLOCK + 1, i % BLOCK + 1))))
    return _let(values, sums)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, not at each use inside of a lambda."""
    return F.transform(F.array(value), body)[0]
