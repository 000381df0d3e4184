"""Runs of repeated words against a comparison of all words at all distances."""

import random

import numpy as np

from cartwheel.llm import periodic


def expected(words):
    """All runs (start, length, period) of a list of words."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rnd):
    """Words in which stretches repeat themselves, with few or many distinct words."""
    out = []
    for _ in range(rnd.randint(1, 6)):
        part = [rnd.choice("ab" if rnd.random() < 0.5 else "abcdefgh") for _ in range(rnd.choice([1, 2, 3, 5, 9, 10, 11, 21, 40]))]
        times = rnd.choice([1, 3, 4, 5, 9])
        part = part * times + part[:rnd.randrange(len(part) + 1)]
        if rnd.random() < 0.3:
            part[rnd.randrange(len(part))] = "x"
        out += part
    return out


def test_transform_multiplies_polynomials():
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(0, periodic.PRIME, (2, 3, 8), dtype=np.uint64)
    product = periodic.restored(periodic.transform(a) * periodic.transform(b) % np.uint64(periodic.PRIME))
    for x, y, z in zip(a.tolist(), b.tolist(), product.tolist()):
        assert z == [sum(x[i] * y[(k - i) % 8] for i in range(8)) % periodic.PRIME for k in range(8)]


def test_runs_are_those_of_brute_force():
    rnd = random.Random(5)
    texts = [made_up(rnd) for _ in range(700)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 500, ["a", "b"] * 300, list(map(str, range(3000)))]
    rnd.shuffle(texts)
    found = periodic.runs_of_texts([" ".join(words).encode() for words in texts])
    assert sum(map(len, found)) > 700
    for words, runs in zip(texts, found):
        assert runs == expected(words)


def test_documents_keep_one_period(spark):
    schema = "doc_id long, text string, runs string, collapsed int"
    long = "the end of it\n" * 50_000
    rows = [(1, "x  a b a b\ta b a b y"), (2, None), (3, ""), (3, ""), (4, "é é é é é é é"), (5, long + "last"), (None, "a a")]
    docs = spark.createDataFrame([(i, t, "r", 0) for i, t in rows], schema)
    found = periodic.collapse_runs(docs).collect()
    assert sorted((r.doc_id or 0, r.collapsed) for r in found) == [
        (0, "a a"), (1, "x a b y"), (2, ""), (3, ""), (3, ""), (4, "é"), (5, "the end of it last")]
    report = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert tuple(report[1])[1:6] == (1, 1, 8, 2, 4000)
    assert tuple(report[2])[1:6] == (0, None, None, None, None)
    assert tuple(report[5])[1:6] == (1, 0, 200_000, 4, 50_000_000)
    assert periodic.run_report(docs.limit(0)).count() == 0
