"""Secret scans against plain regular expressions and entropies. All credentials here are made up for the tests."""

import math
import random
import re
import string

from pyspark.sql import functions as F

from ferry.llm.secret_scan import ALLOWED, CLASSES, WINDOW, find_secrets, spans_text

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_scan(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    for rule, (kind, (character, _, limit)) in enumerate(CLASSES.items(), 3):
        for m in re.finditer(character + "+", text):
            hot = [i for i in range(len(m[0]) - WINDOW + 1) if entropy(m[0][i:i + WINDOW]) >= limit]
            if hot and not any(re.search(a, m[0]) for a in ALLOWED):
                found.append((m.start() + hot[0], rule, kind, m.start() + hot[-1] + WINDOW))
    return sorted(found)


def entropy(window):
    shares = [window.count(c) / len(window) for c in set(window)]
    return -sum(s * math.log2(s) for s in shares)


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id long, text string, findings string")
    return {r.id: r for r in find_secrets(docs).withColumn("spans", spans_text(F.col("findings"))).collect()}


def test_scan_equals_plain_search(spark):
    draw = random.Random(5)
    base64 = string.ascii_letters + string.digits + "+/"
    pieces = ["token = ", "token:token:abcdef", "PassWord='", "api_key\" : \"", "secret=ab ", "AKIA", "AKIAAKIA", "é😀 ", "\n", " ", "ſecret=abcdefg ",
              "f" * 30, "/usr/share/doc/packages ", "Donaudampfschifffahrtsgesellschaft ", "0123456789abcdef0123456789abcdef", "4465758382889437 "]
    texts = [None, "", " "]
    for _ in range(300):
        parts = [draw.choice([draw.choice(pieces), "".join(draw.choices(draw.choice([base64, "0123456789abcdef", "ABCDEF0123456789", "ab", string.ascii_uppercase]),
                                                                       k=draw.randint(1, 50)))]) for _ in range(draw.randint(1, 12))]
        texts.append("".join(parts))
    texts.append(" ".join(f"token={i:06d}" for i in range(5_000)))
    texts.append("".join(draw.choices(base64, k=20_000)))
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        want = plain_scan(text or "")
        assert [tuple(f) for f in found[i].findings] == want, text[:300]
        assert found[i].spans == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in want)


def test_random_strings_are_found_and_words_are_not(spark):
    draw = random.Random(7)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    words = ["Rechtsschutzversicherungsgesellschaften", "internationalization-and-localization", "org/example/project/ModuleLoader", "CamelCaseIdentifierOfSomeClass2",
             "____________________________", "2024-05-06-2024-05-07-000001", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "/var/log/service/2024/05/06/errors"]
    found = scan(spark, [f"The key {k} is new." for k in keys] + [f"See {w} for more." for w in words])
    assert sum(bool(found[i].findings) for i in range(len(keys))) >= 198
    assert not any(found[len(keys) + i].findings for i in range(len(words)))
    assert find_secrets(spark.createDataFrame([], "text string")).count() == 0
