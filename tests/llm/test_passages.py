"""Removal of repeated passages against a comparison of all windows."""

import hashlib
import random

import pytest

from cartwheel.llm import passages


def expected(rows):
    """Kept words per (id, text), by looking every window up among all others."""
    first = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            key = tuple(words[i:i + 50])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < doc:
                gone.update(range(i, i + 50))
        out[doc, text] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


def test_cover_holds_every_difference():
    found = {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER}
    assert found == set(range(passages.PERIOD))


@pytest.mark.parametrize("seed", range(3))
def test_passages_of_earlier_documents_go(spark, seed):
    """Made-up texts that share stretches of 45 to 130 words, with odd rows between them."""
    rnd = random.Random(seed)
    stock = ["".join(rnd.choice("abcé") for _ in range(4)) for _ in range(900)]
    texts = [None, "", " \n", "one word", " ".join(stock[:50]), " ".join(stock[:49]), " ".join(stock[:50]), "na " * 400, "na " * 60]
    for _ in range(60):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            a = rnd.randrange(0, 800, 7)
            parts += stock[a:a + rnd.choice([45, 49, 50, 51, 60, 80, 81, 130])] + [str(rnd.random())] * rnd.randint(0, 2)
        texts.append(rnd.choice([" ", "\n", "\t "]).join(parts))
    texts.append(" ".join(stock * 20))
    rnd.shuffle(texts)
    rows = [(i * 3, text, "x", 1) for i, text in enumerate(texts)]
    rows += [rows[5], (rows[9][0], rows[20][1], "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string, first int")
    found = passages.remove_passages(docs).collect()
    want = expected([(r[0], r[1]) for r in rows])
    got = sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed),
                  hashlib.sha256(r.kept.encode()).hexdigest() if r.kept is not None else r.words_sha256) for r in found)
    assert got == sorted((doc, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for (doc, _), (n, gone, kept) in want.items())
    assert any(0 < r[2] < r[1] for r in got)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert passages.remove_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(80)))
    rows = passages.remove_passages(spark.createDataFrame([(None, text), (1, text), (2, text)], schema)).collect()
    assert {r.doc_id: len(r.removed) for r in rows} == {None: 0, 1: 0, 2: 1}
