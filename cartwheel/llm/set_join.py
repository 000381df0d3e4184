"""Exact Jaccard join of documents by their word shingles.

The hash space is cut into segments, their number set by a size band. Two sets
that are similar enough differ in few elements, fewer than there are segments,
so some segment holds the same subset in both. Every document indexes the
subsets of just as many segments as could differ, plus one, taking the largest
subsets first because they are the rarest; the order is global, so a shared
subset is found from one side or the other. A few more subsets are indexed than
needed, so that each document can skip those that very many documents hold, such
as the inside of a common passage. Where a small set has too few
filled segments, subsets with one element deleted are indexed too, which allows
for one difference inside a segment. Candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, map_arrow, stored, text_slices
from cartwheel.llm.linking import linked_groups, shared
from cartwheel.llm.shingles import U64, mix, shingle_sets

# Similarity in hundredths: documents link at 100 * common >= SIMILARITY * all.
SIMILARITY = 80
# Subsets are named by this many bits; a clash only costs a comparison.
NAME_BITS = 44
# One spare subset is indexed for so many elements.
SPARE_SHARE = 25
# Words of 64 parity bits that sum up a set while pairs are formed.
PARITY_WORDS = 8
# The larger two unlike sets are, the fewer such pairs those bits rule out; sets from this size on have more bits besides.
LARGE_SET, LARGE_PARITY_WORDS = 512, 64
# Documents compared with one copy of the document that they share a bucket with.
PAIRS_PER_COPY = 256


def most_differences(size: int) -> int:
    """Elements in which a set of this size and a similar one can differ at most.

    All elements are at most the smaller set over the similarity, and at most
    one in five of them is not common.
    """
    return (100 - SIMILARITY) * size // SIMILARITY


def bands(size: int) -> list[int]:
    """Size bands, powers of two, in which a set may meet a similar one: its own, and the one below if near."""
    own = size.bit_length() - 1
    return [own, own - 1] if SIMILARITY * size <= 100 * ((1 << own) - 1) else [own]


def subset_names(elements: np.ndarray) -> tuple[np.ndarray, int]:
    """The indexed segment subsets of one set, as integers, and how many of them are spare."""
    size = len(elements)
    needed = most_differences(size) + 1
    if needed == 1:
        return np.zeros(0, np.int64), 0  # only an equal set is similar
    values, names, spare = mix(elements), [], size // SPARE_SHARE
    for band in bands(size):
        segments = (3 << band) // 4 + 2
        segment = (elements >> U64(20)) % U64(segments)
        order = np.argsort(segment, kind="stable")
        used, first, count = np.unique(segment[order], return_index=True, return_counts=True)
        sums = np.add.reduceat(values[order], first)
        label = mix(used + U64(band << 40))
        if len(used) >= needed:
            whole = mix(sums + label)
            spare = min(spare, len(used) - needed)
            names.append(whole[np.lexsort((whole, count))[-needed - spare:]])
            continue
        spare = 0
        left = np.repeat(sums + label, count) - values[order]
        names += [mix(sums + label), mix(left[np.repeat(count, count) > 1])]
        if np.minimum(count, 2).sum() < needed:
            names.append(mix(mix(np.setdiff1d(np.arange(segments, dtype=U64), used) + U64(band << 40))))
    return np.unique(np.concatenate(names) & U64((1 << NAME_BITS) - 1)).astype(np.int64), spare


def histogram(elements: np.ndarray) -> bytes:
    """Elements per part of the hash space, about six in each; the sum of differences bounds that of the sets."""
    parts = 1 << max(len(elements) // 6, 1).bit_length()
    return np.minimum(np.bincount((elements >> U64(40)).astype(np.int64) & (parts - 1), minlength=parts), 255).astype(np.uint8).tobytes()


def parities(elements: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """Whether each part of the hash space holds an odd number of elements, as 64-bit words.

    Every element that only one of two sets holds turns one bit, so the bits in
    which two sets differ never outnumber the elements in which they do.
    """
    parts = 64 * words
    odd = np.bincount((elements >> U64(8)).astype(np.int64) % parts, minlength=parts) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def large_parities(elements: np.ndarray) -> np.ndarray:
    """More parities of a large set; none of a small one."""
    return parities(elements, LARGE_PARITY_WORDS) if len(elements) >= LARGE_SET else np.zeros(0, np.int64)


def close_marks(a: Column, b: Column) -> Column:
    """Holds for the sizes and parities of any two similar sets."""
    apart = sum(F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i])) for i in range(PARITY_WORDS))
    # beside a small set, the words of a large one meet nulls, which count as equal
    turned = F.zip_with(a["large_parity"], b["large_parity"], lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0)))
    far_apart = F.aggregate(turned, F.lit(0), lambda total, bits: total + bits)
    most = (100 - SIMILARITY) * (a["size"] + b["size"])
    return ((100 * F.least(a["size"], b["size"]) >= SIMILARITY * F.greatest(a["size"], b["size"]))
            & ((100 + SIMILARITY) * apart <= most) & ((100 + SIMILARITY) * far_apart <= most))


def may_be_similar(a: bytes, b: bytes, size_a: int, size_b: int) -> bool:
    """False only for sets that cannot be similar, judging by size and histogram."""
    low, high = sorted((size_a, size_b))
    if 100 * low < SIMILARITY * high:
        return False
    x, y = np.frombuffer(a, np.uint8).astype(np.int32), np.frombuffer(b, np.uint8).astype(np.int32)
    if x.max(initial=0) == 255 or y.max(initial=0) == 255:
        return True
    parts = min(len(x), len(y))
    apart = np.abs(x.reshape(-1, parts).sum(axis=0) - y.reshape(-1, parts).sum(axis=0)).sum()
    return apart <= most_differences(low)


def profile(docs: DataFrame) -> DataFrame:
    """Per document: size of its set, the set's digest, histogram, parities and indexed subsets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist())
            indexed = [subset_names(s) for s in sets]
            digests = [[int(mix(s ^ U64(k)).sum(dtype=U64)).to_bytes(8, "big") for k in (0, 0xA5A5A5A5)] for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array([a + b for a, b in digests], pa.binary()),
                pa.array(map(histogram, sets), pa.binary()), pa.array([n for n, _ in indexed], pa.list_(pa.int64())), pa.array([k for _, k in indexed], pa.int32()),
                pa.array(map(parities, sets), pa.list_(pa.int64())), pa.array(map(large_parities, sets), pa.list_(pa.int64()))],
                ["doc_id", "size", "digest", "parts", "names", "spare", "parity", "large_parity"])

    return map_arrow(docs, run, "doc_id long, size long, digest binary, parts binary, names array<long>, spare int, parity array<long>, "
                     "large_parity array<long>")


def plausible(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Leave out pairs that their sizes and histograms rule out."""
    def side(name: str) -> DataFrame:
        return profiles.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("parts").alias(f"parts_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("parts_a", "parts_b", "size_a", "size_b")]
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(*row) for row in zip(*columns)], pa.bool_()))

    near = pairs.join(side("a"), "a").join(side("b"), "b").filter(
        (100 * F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b")))
    return map_arrow(near.select("a", "b", "parts_a", "parts_b", "size_a", "size_b"), run, "a long, b long")


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar, compared exactly.

    Rows are sorted so that each first document comes right before those it is
    compared with; a document with many partners is sent in several copies.
    """
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(1 << 20)))
    crowd = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_COPY).alias("copies"))
    pairs = pairs.join(crowd, "a").select("a", (F.col("part") % F.col("copies")).alias("copy"), "b")
    wanted = pairs.withColumn("doc_id", F.col("b")).unionByName(
        pairs.select("a", "copy").distinct().select("a", "copy", F.lit(None).cast("long").alias("b"), F.col("a").alias("doc_id")))
    rows = wanted.join(texts, "doc_id").select("a", "copy", "b", "text")
    rows = rows.repartition("a", "copy").sortWithinPartitions("a", "copy", F.asc_nulls_first("b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, U64)
        for batch in text_slices(batches, "text"):
            kept = []
            for b, elements in zip(batch.column("b").to_pylist(), shingle_sets(batch.column("text").to_pylist())):
                if b is None:
                    first, verdict = elements, False
                else:
                    common = len(np.intersect1d(first, elements, assume_unique=True))
                    verdict = 100 * common >= SIMILARITY * (len(first) + len(elements) - common)
                kept.append(verdict)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return map_arrow(rows, run, "a long, b long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Returns one row per document: id, n_shingles, component_id (the smallest id
    that links reach, or its own). Null texts and texts without words have no
    shingles and no links. Ids are integers; rows that repeat an id and its text
    come back as often.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = stored(profile(texts), "profiles")
    kinds = profiles.filter("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = profiles.filter("size(names) > 0").join(kinds.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    names = firsts.select(F.explode("names").alias("bucket"), F.col("doc_id").alias("id"))
    members = stored(shared(names), "members")
    involved = members.select(F.col("id").alias("doc_id")).distinct()
    needed = stored(texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    light = stored(profiles.select("doc_id", "size", "parts", "spare", "parity", "large_parity").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "parts")
    groups = linked_groups(members, lambda pairs: similar(stored(plausible(pairs, light), "plausible"), needed),
                           light.select(F.col("doc_id").alias("id"), F.struct("size", "parity", "large_parity").alias("mark")), close_marks,
                           light.select(F.col("doc_id").alias("id"), "spare"))
    kinds = kinds.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id"))
    return profiles.select("doc_id", F.col("size").alias("n_shingles"), "digest").join(kinds, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document: shingle sets with a Jaccard similarity of at least 0.8."""
    return similar_groups(documents(spark, base))


def distinct_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    groups = similar_groups(docs)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)
