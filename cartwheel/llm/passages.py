"""Remove passages that a document with a smaller id already holds.

Copies of a passage start at any place of their documents, so places can't be
compared by their number alone. A difference cover makes up for that: a few
places modulo a period, such that any two places reach places of the cover by
one common step shorter than the period. Short windows are hashed at places of
the cover only. Two copies of a long window then have such an anchor in common,
at the same distance from their starts. Only around shared anchors are windows
of full length hashed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, map_arrow, stored, text_slices
from cartwheel.llm.shingles import U64, mix
from cartwheel.llm.words import window_hashes, words_of

# Fewest words in a row that count as a passage.
PASSAGE_WORDS = 50
# Every difference modulo the period is the difference of two places of the cover.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
# An anchor reaches from a place of the cover, at most PERIOD - 1 words into a passage, to no more than its end.
ANCHOR_WORDS = PASSAGE_WORDS - PERIOD + 1
SLICE_BYTES = 1 << 20


def cover_places(count: int) -> np.ndarray:
    """The places of the cover among the first ``count`` places."""
    places = (np.arange(0, count, PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places < count]


def anchor_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of the short windows at the cover's places; none in a text without room for a passage."""
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, U64)
    hashes = window_hashes(words, ANCHOR_WORDS)
    return hashes[cover_places(len(hashes))]


def around(places: np.ndarray, count: int) -> np.ndarray:
    """Starts of the passages that hold one of the anchors ``places``, in a text of ``count`` words."""
    starts = count - PASSAGE_WORDS + 1
    anchors = cover_places(count - ANCHOR_WORDS + 1)
    anchors = anchors[places[places < len(anchors)]]
    edges = np.zeros(starts + 1, int)
    np.add.at(edges, np.clip(anchors - PERIOD + 1, 0, starts), 1)
    np.add.at(edges, np.clip(anchors + 1, 0, starts), -1)
    return np.flatnonzero(np.cumsum(edges[:-1]))


def word_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The stretches (start, end) that windows of ``width`` words from ``starts`` on cover together."""
    starts = np.unique(starts)
    gaps = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + width).tolist()))


def profile(texts: DataFrame) -> DataFrame:
    """Number of words, digest of the words, and anchors of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            data = [text.encode() for text in batch.column("text").to_pylist()]
            words, cuts = words_of(data)
            anchors = [anchor_hashes(words[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("version"), pa.array(np.diff(cuts), pa.int64()),
                pa.array([hashlib.sha256(b" ".join(text.split())).hexdigest() for text in data], pa.string()),
                pa.array(anchors, pa.list_(pa.int64()))], ["doc_id", "version", "n_words", "words_sha256", "anchors"])

    return map_arrow(texts, run, "doc_id long, version long, n_words long, words_sha256 string, anchors array<long>")


def full_windows(candidates: DataFrame) -> DataFrame:
    """Passage-long windows around shared anchors, under two independent hashes of 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            words, cuts = words_of([text.encode() for text in batch.column("text").to_pylist()])
            columns = [batch.column(name).to_pylist() for name in ("doc_id", "version", "places")]
            for doc, version, places, a, b in zip(*columns, cuts[:-1].tolist(), cuts[1:].tolist()):
                if b - a < PASSAGE_WORDS:
                    continue
                starts = around(np.array(places), b - a)
                one = window_hashes(words[a:b], PASSAGE_WORDS)[starts].view(np.int64)
                two = window_hashes(mix(words[a:b] + U64(1)), PASSAGE_WORDS)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(one), pa.array(two), pa.array(np.full(len(starts), doc)), pa.array(np.full(len(starts), version)),
                    pa.array(starts, pa.int64())], ["one", "two", "doc_id", "version", "start"])

    return map_arrow(candidates, run, "one long, two long, doc_id long, version long, start long")


def cut_out(candidates: DataFrame) -> DataFrame:
    """Removed stretches and remaining text of documents with ``starts`` of repeated passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            removed, kept = [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
                words, rest, at = text.encode().split(), [], 0
                removed.append([{"start": a, "end": b} for a, b in word_spans(np.array(starts), PASSAGE_WORDS)])
                for span in removed[-1]:
                    rest += words[at:span["start"]]
                    at = span["end"]
                kept.append(b" ".join(rest + words[at:]).decode())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("version"),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string())],
                ["doc_id", "version", "removed", "kept"])

    return map_arrow(candidates, run, "doc_id long, version long, removed array<struct<start: long, end: long>>, kept string")


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of 50 words or more that also stands in a document with a smaller id.

    Returns one row per document: doc_id, n_words, removed (array of start, end
    in words), kept (the other words joined by blanks; null where nothing is
    removed and the text stays as it is), words_sha256 (of all words joined by
    blanks). Passages are judged on the input, so a passage goes even where the
    smaller document loses it as well.

    Null and empty texts have no words. Ids are integers; rows that repeat both
    id and text give one row, other rows of one id are not compared with each
    other. A row without an id keeps its text. An empty table gives an empty
    result, and further columns are not looked at.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    profiles = stored(profile(texts), "anchors")
    # texts of equal words: all but the first lose everything
    kinds = stored(profiles.groupBy("words_sha256").agg(F.min("doc_id").alias("first")), "kinds")
    whole = stored(profiles.drop("anchors").dropDuplicates(["doc_id", "version"]).join(kinds, "words_sha256"), "whole")
    copies = stored(whole.filter("doc_id > first").select("doc_id", "version"), "copies")
    anchors = profiles.join(copies, ["doc_id", "version"], "left_anti").select("doc_id", F.posexplode("anchors").alias("place", "anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    places = anchors.join(stored(shared.select("anchor"), "shared"), "anchor", "left_semi")
    places = stored(places.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "places")
    candidates = stored(texts.join(places, "doc_id").dropDuplicates(["doc_id", "version"]), "candidates")
    windows = stored(full_windows(candidates), "windows")
    earliest = windows.groupBy("one", "two").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    late = windows.join(stored(earliest.select("one", "two", "low"), "earliest"), ["one", "two"]).filter("doc_id > low")
    starts = late.groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"))
    cut = cut_out(candidates.drop("places").join(starts, ["doc_id", "version"]))
    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= PASSAGE_WORDS)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return whole.join(cut, ["doc_id", "version"], "left").select(
        "doc_id", "n_words", F.when(copy, everything).otherwise(F.coalesce("removed", F.array().cast(cut.schema["removed"].dataType))).alias("removed"),
        F.when(copy, "").otherwise(F.col("kept")).alias("kept"), "words_sha256")


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document holds."""
    found = remove_passages(documents(spark, base))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"),
                        F.coalesce(F.sha2("kept", 256), F.col("words_sha256")).alias("kept_sha256"))
