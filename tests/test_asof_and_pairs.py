"""The latest earlier row and shared members of groups, against brute force, with one key and one group that hold most rows."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from cartwheel.operators import pairs

T0 = dt.datetime(2025, 1, 1)


def test_pairs_of_a_huge_group_are_all_counted(spark, monkeypatch):
    monkeypatch.setattr(pairs, "MEMBERS_PER_BLOCK", 7)
    rnd = random.Random(5)
    groups = {"huge": range(100), "one": [3]} | {f"g{i}": rnd.sample(range(120), rnd.randint(1, 20)) for i in range(40)}
    rows = [(g, f"m{m:03d}") for g, members in groups.items() for m in members]
    want = Counter(pair for g in groups for pair in itertools.combinations(sorted(m for h, m in rows if h == g), 2))
    found = pairs.pair_counts(spark.createDataFrame(rows, "g string, m string"), "g", "m").collect()
    assert {(r.a, r.b): r.groups for r in found} == dict(want) and len(found) == len(want)
