"""The text operators against brute force on small made-up texts, odd rows included."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import (bpe, language, linking, mixing, neighbors, paragraph_sketch, personal_data, preferences, repeats,
                           set_join)

SCHEMA = "doc_id long, text string, lang string, source string, bucket int, id string"


def words(rnd, n):
    return ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a common passage, and nulls, empty, short and very long ones."""
    rnd = random.Random(4)
    passage = " ".join(words(rnd, 60))
    out = [None, "", " ", "one", "a b c d", "a b c d", "\n\n", "é" * 300, "ab" * 3000, passage]
    for _ in range(25):
        base = words(rnd, rnd.randint(4, 300))
        out += [" ".join(base), " ".join(base)]
        changed = list(base)
        changed[rnd.randrange(len(base))] = "changed"
        out += [" ".join(changed), "\n".join([" ".join(base[:40]), passage, " ".join(words(rnd, 30))])]
    out.append("\n".join(" ".join(words(rnd, 12)) for _ in range(3000)))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 4}" if i % 9 else None, 1, "x") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings(docs, none, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for i, t in data.items():
        for j in range(len(t) - 199):
            seen[t[j:j + 200]] = seen.get(t[j:j + 200], 0) + 1
    for row in repeats.remove_repeats(docs).collect():
        t = data[row.doc_id]
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - 199):
            if seen[t[j:j + 200]] > 1:
                gone[j:j + 200] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(t), gone.sum(), hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(none).count() == 0


def test_prefix_intervals_form_the_tree():
    assert sorted(repeats.prefix_intervals([2, 3, 0, 1])) == [(1, 3, 4), (2, 0, 2), (3, 1, 2)]


def test_similar_documents(docs, none, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in range(5):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert set_join.similar_groups(none).count() == 0


def test_large_group_of_copies_edited_to_different_degrees(spark):
    """Some copies link with many others, some with none although they share most of their text."""
    rnd = random.Random(11)
    base, texts = words(rnd, 150), []
    for i in range(120):
        copy = list(base)
        for j in rnd.sample(range(len(base)), i % 12):
            copy[j] = f"edit{i}x{j}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[j:j + 5]) for j in range(len(base) - 4)} for t in texts]
    group = list(range(len(sets)))
    for _ in range(6):
        for a, b in itertools.combinations(range(len(sets)), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert 1 < len(set(group)) < len(group)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in set_join.similar_groups(rows).collect()} == dict(enumerate(group))


@pytest.mark.parametrize("size", [400, 540, 1500, 6000])
def test_marks_rule_out_long_texts_that_share_half(spark, size):
    """A long text beside one with the same half, and beside one with few changed words."""
    rnd = random.Random(size)
    base = [f"w{rnd.random()}" for _ in range(size)]
    half = base[:size // 2] + [f"w{rnd.random()}" for _ in range(size // 2)]
    near = [f"edit{i}" if i % 50 == 0 else word for i, word in enumerate(base)] + [f"end{i}" for i in range(size // 100)]
    rows = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate((base, half, near))], "doc_id long, text string")
    marks = set_join.profile(rows).select("doc_id", F.struct("size", "parity", "large_parity").alias("mark"))
    other = marks.select(F.col("doc_id").alias("other"), F.col("mark").alias("other_mark"))
    close = marks.filter("doc_id = 0").crossJoin(other).filter(set_join.close_marks(F.col("mark"), F.col("other_mark")))
    assert {r.other for r in close.collect()} == {0, 2}


@pytest.mark.parametrize("size", [4, 5, 7, 9, 12, 16, 20, 31, 40, 65, 130])
def test_similar_sets_share_a_subset(size):
    """Every pair at the very limit of similarity meets in an indexed subset."""
    rnd = np.random.default_rng(size)
    for _ in range(150):
        a = np.unique(rnd.integers(0, 2**63, size).astype(np.uint64))
        apart = rnd.integers(0, size // 4 + 1)
        b = np.unique(np.concatenate([a[rnd.permutation(len(a))][apart:], rnd.integers(0, 2**63, rnd.integers(0, size // 4 + 1)).astype(np.uint64)]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 80 * (len(a) + len(b) - common) and common < max(len(a), len(b)):
            assert set(set_join.subset_names(a)[0]) & set(set_join.subset_names(b)[0])


def test_tokens_equal_the_tokenizers_library(docs, none, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    vocabulary = bpe.read_vocabulary()
    for row in bpe.encode_and_decode(docs, vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert bpe.encode_and_decode(none, vocabulary).count() == 0
    rnd, parts = random.Random(2), ["a", " ", "  ", "\n", "é", "1", "'s", "ing", "\t", "漢", "🙂", "<|endoftext|>", "\r\n", "aaa", "\0", "_"]
    pairs = bpe.codec(vocabulary)
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(12))
        assert np.frombuffer(pairs.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_language_of_held_out_documents(spark, data_root, none):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.learn(docs.filter(~language.held_out(F.col("doc_id"))))
    rest = docs.filter(language.held_out(F.col("doc_id")))
    right = language.identify(rest, model).join(rest, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    letterless = [None, "", "12 !", "——————", "🙂🙂🙂🙂", "“…”", "１２３４５", "！！！"]
    assert model.predict(letterless)[0] == ["und"] * len(letterless)
    assert language.learn(none).predict(["text"])[0] == ["und"]


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(1)
    vectors = rnd.standard_normal((400, 8)).round(2)
    vectors[50:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbors.nearest(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in range(0, 400, 50):
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(400), apart)) if i != q][:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        hits += len(set(best) & {r.vec_id for r in mine})
    assert hits >= 72
    assert neighbors.nearest(table.limit(0), F.lit(True)).count() == 0


def test_personal_data(spark, none):
    # made-up addresses and numbers
    card = "4465758382889437"
    rows = [(1, f"a.b@c.de, 1.2.3.4, {card} x +1 (743) 555-3824"), (2, f"{card} {card}"), (3, None), (4, "999.1.1.1 a@b")]
    rows += [(i, f"pay {card} now") for i in range(10, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.learn(docs)).collect()}
    assert [s.kind for s in found[1].base] == ["email", "ip", "card", "phone"]
    assert not found[2].base and [(s.start, s.end, s.kind) for s in found[2].added] == [(0, 16, "card"), (17, 33, "card")]
    assert not found[3].base and not found[3].added and not found[4].base
    assert personal_data.find_personal_data(none, personal_data.learn(none)).count() == 0


def test_fingerprints_recover_the_common_share(docs, none, texts):
    order = sorted(texts, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]]))
    import re

    def pieces(t):
        return {p for p in re.split(paragraph_sketch.PARAGRAPH_END, t) if p}

    def alike(a, b):
        return len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b)) if pieces(a) | pieces(b) else 1
    for row in paragraph_sketch.fingerprint_edits(docs).collect():
        text, other = texts[row.doc_id] or "", texts[following[row.doc_id]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(alike(text, edited)) and row.near_next == pytest.approx(alike(text, other))
    assert paragraph_sketch.fingerprint_edits(none).count() == 0
    twice = paragraph_sketch.fingerprint_edits(docs.unionByName(docs.filter("doc_id % 3 = 0"))).collect()
    assert len(twice) == len(texts) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in twice)


def test_sketches_of_unlike_texts_are_compared_once(spark, monkeypatch):
    """Made-up texts of many sentences; larger tables for a second comparison are hardly ever needed."""
    rnd, again = random.Random(4), []
    rows = [(i, ". ".join(" ".join(words(rnd, 6)) for _ in range(8))) for i in range(600)]
    store = paragraph_sketch.stored

    def counted(df, name):
        out = store(df, name)
        again.extend([out.count()] if name == "sketch-mixed" else [])
        return out
    monkeypatch.setattr(paragraph_sketch, "stored", counted)
    assert paragraph_sketch.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).count() == 600
    assert again[0] <= 2


def test_language_of_many_texts_takes_little_memory():
    """Made-up texts of 8 MB in one Arrow batch."""
    import tracemalloc

    import pandas as pd
    import pyarrow as pa

    from cartwheel.llm.common import text_slices
    model = language.LanguageFilter.build(pd.DataFrame({"lang": ["en"], "gram": [1]}), ["en"])
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 100] * 4000})
    tracemalloc.start()
    for part in text_slices(iter([batch]), "text"):
        model.predict(part.column("text").to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_rows_of_one_id_give_one_row(spark):
    rnd = random.Random(9)
    long = [" ".join(words(rnd, 200)) for _ in range(3)]
    rows = [(1, long[0]), (1, long[1] + long[0]), (2, long[2]), (2, long[2]), (3, long[0] + long[2])]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3] and all(r.n_removed for r in found)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j - 1] + (x != y), before[j] + 1, row[-1] + 1))
    return row[-1]


def test_mix_meets_its_targets(docs, none):
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size and max(r.copies for r in own) <= 3
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.mix_sources(none).count() == 0


def test_preferences_share_their_prompt_once(spark):
    turns = "array<struct<role: string, text: string>>"
    # made-up chat turns
    pairs = spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yes")], [("user", "hi"), ("assistant", "no")]), (2, None, [("user", "x")]), (3, [("user", None)], [("user", None)]),
                                   (4, [("user", "hi")], [("user", "hi"), (None, None)])],
                                  f"pair_id long, chosen {turns}, rejected {turns}")
    rows = {r.pair_id: r for r in preferences.format_preferences(pairs).collect()}
    assert rows[1].prompt == "<|user|>\nhi\n" and rows[1].chosen.text == "<|assistant|>\nyes\n"
    start, end = rows[1].chosen.learn[0]
    assert rows[1].chosen.text[start:end] == "yes\n"
    assert rows[2].prompt == "" and rows[2].chosen.text == "" and rows[2].rejected.learn == []
    assert rows[3].n_prompt_turns == 1 and rows[3].chosen.text == ""
    assert rows[4].n_prompt_turns == 1 and rows[4].rejected.text == "<||>\n\n"


def test_texts_are_paired_without_dealing_them_out_by_id(spark):
    """Each further shuffle of the texts takes as much disk as the texts themselves."""
    docs = spark.createDataFrame([(i, f"Text {i}.") for i in range(9)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)   # as for tables of unknown size
    try:
        plan = paragraph_sketch.with_next(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_buckets_with_the_same_ids_are_searched_once(spark):
    """Ids 1 and 2 share a hundred buckets, 2 and 3 one; id 4 has the group of 3 and shares a bucket with it alone."""
    rows = [(b, i, i, True) for b in range(100) for i in (1, 2)] + [(100, i, i, True) for i in (2, 3)] + [(101, i, 3, True) for i in (3, 4)]
    placed = spark.createDataFrame(rows, "bucket long, id long, component long, searches boolean")
    assert sorted(r.bucket for r in linking.unlike_buckets(placed).collect()) == [0, 100]


def test_python_workers_get_texts_in_small_batches(spark):
    """Texts of 12 MB in one partition."""
    import pyarrow as pa

    from cartwheel.llm.common import BATCH_BYTES_SETTING, stored

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})
    before = spark.conf.get(BATCH_BYTES_SETTING, None)
    texts = spark.range(0, 6000, 1, 1).select(F.repeat(F.lit("x"), 2000).alias("text"))
    found = [r.n for r in stored(texts.mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(found) == 6000 and max(found) < 2500
    assert spark.conf.get(BATCH_BYTES_SETTING, None) == before
