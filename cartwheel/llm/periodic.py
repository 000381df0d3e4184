"""Find stretches of text that repeat themselves, and keep each repetition once.

A stretch of period q equals itself moved on by q words. At every scale the
words are cut into blocks of 2, 4, 8 ... words, and each block is looked up in
the words that follow it: the sum of squared differences between the block and
every place there, taken as one convolution, is zero where the block occurs
again. A number-theoretic transform computes the sums in integers, so zero means
zero. The distance to such a place is a possible period; from there the stretch
is followed to both sides, word by word.

A block is only looked up if each of its words comes again soon enough, which
rules out nearly all blocks of ordinary text and none that could match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import map_arrow, text_slices
from cartwheel.llm.shingles import U64, mix
from cartwheel.llm.words import words_of

# A run has at least so many words, and so many periods.
RUN_WORDS = 6
RUN_PERIODS = 4
# A prime with transforms of up to 2 ** 27 places, and a generator of its units.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
# Numbers transformed at once.
TRANSFORM_CELLS = 1 << 19


@lru_cache(maxsize=None)
def roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``half - 1`` of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, U64)
    while len(out) < half:
        out = np.concatenate([out, out * U64(pow(root, len(out), PRIME)) % U64(PRIME)])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, its values in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        low, high = np.moveaxis(rows.reshape(count, -1, 2, half), 2, 0)
        rows = np.stack([(low + high) % U64(PRIME), (low + U64(PRIME) - high) % U64(PRIME) * roots(half, False) % U64(PRIME)], axis=2)
        half //= 2
    return rows.reshape(count, size)


def restored(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given."""
    count, size = rows.shape
    half = 1
    while half < size:
        low, high = np.moveaxis(rows.reshape(count, -1, 2, half), 2, 0)
        high = high * roots(half, True) % U64(PRIME)
        rows = np.stack([(low + high) % U64(PRIME), (low + U64(PRIME) - high) % U64(PRIME)], axis=2)
        half *= 2
    return rows.reshape(count, size) * U64(pow(size, -1, PRIME)) % U64(PRIME)


def periods_of(size: int) -> tuple[int, int]:
    """Least and greatest period that blocks of ``size`` words find.

    A run of four such periods holds a whole block and the block's next copy,
    wherever the blocks begin.
    """
    return (2 * size + 1) // 3, (4 * size + 1) // 3 - 1


def occurrences(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks that occur again, and the distances at which they do.

    Words stand for small numbers here, few enough that a sum of squares stays
    below the prime; unlike words may share one.
    """
    low, high = periods_of(size)
    codes = np.concatenate([words % U64(isqrt((PRIME - 1) // size)), np.zeros(high + size, U64)])
    places, distances = [np.zeros(0, int)], [np.zeros(0, int)]
    step = max(1, TRANSFORM_CELLS // (2 * size))
    for first in range(0, len(blocks), step):
        at = blocks[first:first + step] * size
        block = codes[at[:, None] + np.arange(size)]
        window = codes[at[:, None] + np.arange(low, high + size)]
        turned = np.zeros((len(at), 2 * size), U64)
        turned[:, -np.arange(size)] = block
        padded = np.zeros_like(turned)
        padded[:, :window.shape[1]] = window
        products = restored(transform(turned) * transform(padded) % U64(PRIME))[:, :high - low + 1]
        squares = np.concatenate([np.zeros((len(at), 1), U64), np.cumsum(window * window, axis=1)], axis=1)
        sums = squares[:, size:] - squares[:, :-size] + (block * block).sum(axis=1)[:, None]
        row, lag = np.nonzero(sums % U64(PRIME) == 2 * products % U64(PRIME))
        places.append(at[row])
        distances.append(lag + low)
    place, distance = np.concatenate(places), np.concatenate(distances)
    inside = place + distance + size <= len(words)
    return place[inside], distance[inside]


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) among ``words``, whose texts have at most ``longest`` words."""
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    runs: list[tuple[int, int, int]] = []
    # of the runs over each place, the end and the period of the one that ends last
    reach, period = np.zeros(len(words), int), np.ones(len(words), int)
    size, worst = 2, again[:len(again) // 2 * 2].reshape(-1, 2).max(axis=1)
    while RUN_PERIODS * periods_of(size)[0] <= longest:
        place, distance = occurrences(words, np.flatnonzero(worst <= periods_of(size)[1]), size)
        sort = np.lexsort((place, distance))
        place, distance = place[sort], distance[sort]
        # neighbouring blocks at one distance belong together
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(place) != size) | (np.diff(distance) != 0)])[:len(place)])
        first, q = place[heads], distance[heads]
        last = place[np.append(heads[1:], len(place)) - 1] + size if len(heads) else first
        known = (reach[first] >= last + q) & (q % period[first] == 0)
        for a, b, q in zip(first[~known].tolist(), last[~known].tolist(), q[~known].tolist()):
            left, right = max(0, a - size), min(len(words) - q, b + size)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], words[left:right] == words[left + q:right + q], [False]]).view(np.int8)))
            for start, end in (edges + left).reshape(-1, 2).tolist():
                end += q
                whole = start < b and end - q > a and end - start >= max(RUN_WORDS, RUN_PERIODS * q)
                if whole and not (reach[start] >= end and q % period[start] == 0):
                    runs.append((start, end, q))
                    later = np.flatnonzero(reach[start:end] < end) + start
                    reach[later], period[later] = end, q
        size, worst = 2 * size, worst[:len(worst) // 2 * 2].reshape(-1, 2).max(axis=1)
    return runs


def runs_of_texts(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, by start and period."""
    hashes, cuts = words_of(texts)
    # a mark of its own after each text keeps runs from crossing over
    words = mix(np.arange(len(hashes) + len(texts), dtype=U64))
    sizes = np.diff(cuts)
    words[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), sizes)] = hashes
    firsts = cuts[:-1] + np.arange(len(texts))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, q in find_runs(words, int(sizes.max(initial=0))):
        text = int(np.searchsorted(firsts, start, side="right")) - 1
        out[text].append((start - int(firsts[text]), end - start, q))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in out]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that follow the first period of a run."""
    rest, at = [], 0
    for start, end in sorted((start + q, start + length) for start, length, q in runs):
        rest += words[at:max(at, start)]
        at = max(at, end)
    return b" ".join(rest + words[at:])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's runs, and its text with each of them cut down to one period.

    A run is a stretch of words that repeats its first ``period`` words at
    least four times and has at least six words; it is as long as it can be, and
    its period as short. Returns one row per input row: doc_id, runs (array of
    start, length, period, in words), collapsed (the kept words, joined by
    blanks).

    A null text counts as empty, without words or runs. Runs may overlap; a word
    goes if any of them repeats it. Repeated rows and rows without an id are
    treated like others, further columns are not looked at, and an empty table
    gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in text_slices(batches, "text", 1 << 20):
            texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
            runs = runs_of_texts(texts)
            rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            kept = [collapsed(text.split(), found).decode() for text, found in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind), pa.array(kept, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(texts, run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that repeats most often, and digests of all runs and of the kept text."""
    found = collapse_runs(docs)
    most = F.reduce("runs", F.lit(None).cast(found.schema["runs"].dataType.elementType), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listing = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    out = found.withColumn("most", most)
    return out.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(listing, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
