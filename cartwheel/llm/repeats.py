"""Remove long strings that occur more than once, by their maximal repeats.

A sparse suffix array does the work. Only suffixes at anchors take part: an
anchor is the start of the short string with the smallest hash in some window,
chosen so that every string of the minimal length holds an anchor, at the same
place in all of its copies. Suffixes that start alike are sorted together. A
scan with a stack turns the common-prefix lengths of neighbours into the tree of
common-prefix intervals; each interval is a group of occurrences that go on
alike to the right. Its members are then told apart by what stands to their
left, which gives the maximal repeats with all of their occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, map_arrow, stored, text_slices
from cartwheel.llm.linking import shared
from cartwheel.llm.shingles import BASE, U64, mix

# Shortest string, in bytes, whose copies are removed.
REPEAT_BYTES = 200
# Bytes that are hashed to choose anchors.
SEED_BYTES = 25
SEEDS = REPEAT_BYTES - SEED_BYTES + 1


def seed_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each position on, for all positions with enough of them."""
    parts, size, out, at = (codes.astype(U64) + U64(1)) * U64(0xD6E8FEB86659FD93), 1, None, 0
    while size <= SEED_BYTES:  # join hashes of 1, 2, 4 ... bytes as the length's binary digits ask
        if SEED_BYTES & size:
            count = len(codes) - at - size + 1
            out = parts[:count].copy() if out is None else out[:count] * U64(pow(BASE, size, 1 << 64)) + parts[at:at + count]
            at += size
        parts = parts[:-size] * U64(pow(BASE, size, 1 << 64)) + parts[size:] if len(parts) > size else parts[:0]
        size *= 2
    return mix(out)


def window_minima(values: np.ndarray) -> np.ndarray:
    """Position of the first smallest value of every window of ``SEEDS`` values."""
    size, best = 1, np.arange(len(values))

    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    while 2 * size <= SEEDS:
        best = lower(best[:-size], best[size:])
        size *= 2
    count = len(values) - SEEDS + 1
    return lower(best[:count], best[SEEDS - size:SEEDS - size + count])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: hash, position, and the first string that belongs to each.

    Every string of ``REPEAT_BYTES`` belongs to one anchor; those of an anchor
    start one after another.
    """
    if len(text) < REPEAT_BYTES:
        return np.zeros(0, U64), np.zeros(0, int), np.zeros(0, int)
    hashes = seed_hashes(np.frombuffer(text, np.uint8))
    owner = window_minima(hashes)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return hashes[owner[starts]], owner[starts], starts


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    apart = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (apart.bit_length() + 7) // 8


def prefix_intervals(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals (depth, first, last) of sorted suffixes from the common-prefix lengths of neighbours."""
    stack = [(0, 0)]
    for i, length in enumerate([*lengths, 0]):
        first = i
        while stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, i
        if stack[-1][0] < length:
            stack.append((length, first))


def maximal_repeats(contexts: list[tuple[bytes, bytes]]) -> list[tuple[int, int]]:
    """How far each distinct context is part of a repeat: bytes to the left and right of its anchor.

    A context is the text before the anchor, reversed, and the text from it on.
    (0, 0): no repeat of the minimal length holds the anchor.
    """
    order = sorted(range(len(contexts)), key=lambda i: contexts[i][1])
    suffixes = [contexts[i][1] for i in order]
    reach = [(0, 0)] * len(contexts)
    for depth, first, last in prefix_intervals([common_prefix(a, b) for a, b in zip(suffixes, suffixes[1:])]):
        needed = REPEAT_BYTES - depth
        # occurrences in order of what stands to their left: neighbours share the most
        members = sorted(order[first:last + 1], key=lambda i: contexts[i][0])
        shared_left = [common_prefix(contexts[a][0], contexts[b][0]) for a, b in zip(members, members[1:])]
        for i, before, after in zip(members, [-1, *shared_left], [*shared_left, -1]):
            left = max(before, after)
            if left >= needed and left >= 0:
                reach[i] = max(reach[i][0], left), max(reach[i][1], depth)
    return reach


def profile(docs: DataFrame) -> DataFrame:
    """Length, digest and anchors of every document's bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            texts = [text.encode() if text else b"" for text in batch.column("text").to_pylist()]
            found = [anchors(text) for text in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                pa.array([f[0].view(np.int64) for f in found], pa.list_(pa.int64()))], ["doc_id", "n_bytes", "sha256", "seeds"])

    return map_arrow(docs, run, "doc_id long, n_bytes long, sha256 string, seeds array<long>")


def contexts(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Text around the anchors whose hash occurs again: seed, doc_id, at, before, after.

    ``repeated``: doc_id, places (numbers of such anchors in the document).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            for doc, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                data = text.encode()
                seeds, at, starts = anchors(data)
                ends = np.append(starts[1:] - 1, len(data) - REPEAT_BYTES) + REPEAT_BYTES
                for part in np.array_split(np.array(sorted(places)), len(places) // 20_000 + 1):
                    rows = list(zip(at[part].tolist(), starts[part].tolist(), ends[part].tolist()))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(seeds[part].view(np.int64)), pa.array([doc] * len(part), pa.int64()), pa.array(at[part], pa.int64()),
                        pa.array([data[s:a][::-1] for a, s, _ in rows], pa.binary()), pa.array([data[a:e] for a, _, e in rows], pa.binary())],
                        ["seed", "doc_id", "at", "before", "after"])

    rows = docs.join(repeated, "doc_id").select("doc_id", "text", "places")
    return map_arrow(rows, run, "seed long, doc_id long, at long, before binary, after binary")


def repeat_spans(around: DataFrame) -> DataFrame:
    """Occurrences of maximal repeats: doc_id, start, end (bytes, end exclusive), seed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part in range(0, batch.num_rows, 2000):
                    yield from zip(*(c.to_pylist() for c in batch.slice(part, 2000).columns))

        out: list[tuple] = []
        for seed, group in groupby(rows(), key=lambda r: r[0]):
            places: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
            for _, doc, at, before, after in group:
                places.setdefault((before, after), []).append((doc, at))
            kinds = list(places)
            for kind, (left, right) in zip(kinds, maximal_repeats(kinds) if len(kinds) > 1 else [(0, 0)]):
                if len(places[kind]) > 1:  # all of the context occurs again
                    left, right = len(kind[0]), len(kind[1])
                if right:
                    out += [(doc, at - left, at + right, seed) for doc, at in places[kind]]
            if len(out) > 50_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], ["doc_id", "start", "end", "seed"])

    ordered = around.repartition("seed").sortWithinPartitions("seed").select("seed", "doc_id", "at", "before", "after")
    return map_arrow(ordered, run, "doc_id long, start long, end long, seed long")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that touch or overlap, joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every string of at least 200 bytes that occurs elsewhere out of all documents.

    Returns one row per document: id, n_bytes, removed (array of start, end in
    bytes), n_removed, kept_sha256 (of the remaining bytes). Occurrences may
    overlap and may lie in the same document; all of them go. Null texts count
    as empty. Ids are integers and unique; of rows that repeat an id one is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    profiles = stored(profile(texts), "anchors")
    if not profiles.groupBy("doc_id").count().filter("count > 1").isEmpty():
        texts = stored(texts.dropDuplicates(["doc_id"]), "single-texts")
        profiles = stored(profile(texts), "anchors")
    # equal texts are one text that occurs several times
    kinds = stored(profiles.groupBy("sha256").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")), "texts")
    firsts = profiles.filter("size(seeds) > 0").join(kinds.select("doc_id"), "doc_id", "left_semi")
    seeds = firsts.select("doc_id", F.posexplode("seeds").alias("place", "bucket"))
    places = seeds.select("bucket", F.struct("doc_id", "place").alias("id"))
    repeated = shared(places).groupBy("id.doc_id").agg(F.collect_list("id.place").alias("places"))
    spans = repeat_spans(contexts(texts, repeated)).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    whole = profiles.select("doc_id", "n_bytes", "sha256").join(kinds.select("sha256", F.col("doc_id").alias("first"), "copies"), "sha256")
    single = stored(whole.filter("copies = 1 or n_bytes < 200").join(spans, "doc_id", "left").select("doc_id", "n_bytes", "sha256", "spans"), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            cut, digests = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, at, kept = text.encode(), 0, hashlib.sha256()
                cut.append(merged([(s["start"], s["end"]) for s in spans]))
                for start, end in [*cut[-1], (len(data), len(data))]:
                    kept.update(data[at:start])
                    at = end
                digests.append(kept.hexdigest())
            removed = pa.array([[{"start": s, "end": e} for s, e in c] for c in cut], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), removed, pa.array(digests, pa.string())],
                                             ["doc_id", "n_bytes", "removed", "kept_sha256"])

    kind = "array<struct<start: long, end: long>>"
    part = map_arrow(texts.join(single.filter("spans is not null"), "doc_id").select("doc_id", "text", "n_bytes", "spans"), run,
                     f"doc_id long, n_bytes long, removed {kind}, kept_sha256 string")
    none = single.filter("spans is null").select("doc_id", "n_bytes", F.array().cast(kind).alias("removed"), F.col("sha256").alias("kept_sha256"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    copies = whole.filter("copies > 1 and n_bytes >= 200").select("doc_id", "n_bytes", everything.alias("removed"), F.sha2(F.lit(b""), 256).alias("kept_sha256"))
    out = part.unionByName(none).unionByName(copies)
    return out.withColumn("n_removed", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def repeated_strings_job(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = remove_repeats(documents(spark, base))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
