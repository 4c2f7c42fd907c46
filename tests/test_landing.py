import json
import os

import pytest


def test_range_predicates_cover_each_key_once():
    from ferry.sources.files import range_predicates
    preds = range_predicates("id", 1, 103, 10)
    assert preds[-1] == "id IS NULL" and len(preds) == 11
    covered = []
    for p in preds[:-1]:
        lo, hi = [int(x) for x in p.replace("id BETWEEN ", "").split(" AND ")]
        covered.extend(range(lo, hi + 1))
    assert covered == list(range(1, 104))
    assert range_predicates("id", 5, 4, 3) == ["id IS NULL"]


def test_records_per_file_is_clamped():
    from ferry.sources.files import records_per_file
    assert records_per_file(10) == 500_000
    assert records_per_file(10_000_000) == 100
    assert records_per_file(1000) == 32 * 1024 * 1024 // 1000
