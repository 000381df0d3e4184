"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. They miss numbers that run into each other or are written loosely. For
those, the number-like tokens of a document form a graph: neighbours in the text
are linked, and so are repeated or similar tokens however far apart. Message
passing over all links gives each token a label in view of the others, so the
same number gets the same label throughout a document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, map_arrow, text_slices

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What the random field labels besides the spans found by pattern: number-like tokens without blanks.
TOKEN = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9][0-9().-]{5,}+(?![A-Za-z])")
DIGIT = re.compile("[0-9]")
# Documents read to learn the field's weights, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 20_000
ROUNDS = 6
# A label is given from this probability on.
CERTAIN = 0.9
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data as (start, end, kind); the order of kinds decides ties."""
    found: list[Span] = []
    end = 0
    if "@" in text:
        for match in DOMAIN.finditer(text):
            start = match.start()
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < match.start():
                end = match.end()
                found.append((start, end, "email"))
    if DIGIT.search(text):
        found += [(m.start(), m.end(), "ip") for m in ADDRESS.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            if 12 <= len(match[0]) and 12 <= len(digits := digits_of(match[0])) <= 19 and luhn(digits):
                found.append((match.start(), match.end(), "card"))
        if "+" in text:
            found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(token: str) -> str:
    """What a token looks like: digits, check digit, sign, brackets and points."""
    digits = digits_of(token)
    return f"{min(len(digits), 20)}{'L' if 12 <= len(digits) <= 19 and luhn(digits) else ''}{'+' if token[0] == '+' else ''}{'(' if '(' in token else ''}{'.' * min(token.count('.'), 4)}"


def mentions(text: str, spans: list[Span]) -> list[tuple[int, int, str | None]]:
    """Tokens to label in text order; those inside a pattern's span come with its kind."""
    if not DIGIT.search(text):
        return []
    out, at, known = [], 0, [s for s in spans if s[2] != "email"]
    for match in TOKEN.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip("(.-"))
        while at < len(known) and known[at][1] <= start:
            at += 1
        if not (at < len(known) and known[at][0] < end):
            out.append((start, end, None))
    return sorted([*out, *known])


@dataclass
class SkipChain:
    """Learned weights: log potentials of a token's shape, of neighbours, and of similar tokens."""

    shapes: dict[str, np.ndarray]
    neighbours: np.ndarray
    similar: np.ndarray

    def labels(self, text: str, tokens: list[tuple[int, int, str | None]]) -> np.ndarray:
        """Probability of every label for every token, by sum-product message passing."""
        flat = np.full(len(LABELS), -math.log(len(LABELS)))
        own = np.array([self.shapes.get(shape(text[a:b]), flat) if kind is None else
                        np.where(np.array(LABELS) == kind, 0.0, -20.0) for a, b, kind in tokens])
        latest: dict[str, int] = {}
        pairs, skips = [(i, i + 1) for i in range(len(tokens) - 1)], []
        for i, (a, b, _) in enumerate(tokens):
            key = digits_of(text[a:b])[-10:]
            if key in latest:
                skips.append((latest[key], i))
            latest[key] = i
        links = np.array([*pairs, *skips], int).reshape(-1, 2)
        weights = np.concatenate([np.repeat(self.neighbours[None], len(pairs), 0), np.repeat(self.similar[None], len(skips), 0)])
        source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        weights, back = np.concatenate([weights, weights.transpose(0, 2, 1)]), np.roll(np.arange(2 * len(links)), len(links))
        messages = np.zeros((len(source), len(LABELS)))
        belief = own
        for _ in range(ROUNDS if len(links) else 0):
            inner = belief[source] - messages[back]
            messages = np.logaddexp.reduce(inner[:, :, None] + weights, axis=1)
            messages -= np.logaddexp.reduce(messages, axis=1, keepdims=True)
            belief = own.copy()
            np.add.at(belief, target, messages)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The spans found by pattern, and those that the field adds."""
        base = pattern_spans(text)
        tokens = mentions(text, base)
        if all(kind for _, _, kind in tokens):
            return base, []
        chance = self.labels(text, tokens)
        added = [(a, b, LABELS[best]) for (a, b, kind), best, p in zip(tokens, chance.argmax(axis=1), chance.max(axis=1))
                 if kind is None and p >= CERTAIN and LABELS[best] != "none"]
        return base, added


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SkipChain:
    """Count how shapes, neighbours and similar tokens go with the patterns' labels, over a bounded sample."""
    total = docs.count()
    place = F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                tokens = mentions(text, pattern_spans(text)) if text else []
                named = [kind or "none" for _, _, kind in tokens]
                rows += [("shape", shape(text[a:b]), kind) for (a, b, _), kind in zip(tokens, named)]
                rows += [("next", a, b) for a, b in zip(named, named[1:])]
            yield pa.RecordBatch.from_pydict({name: pa.array([r[i] for r in rows], pa.string()) for i, name in enumerate(("what", "a", "b"))})

    seen = map_arrow(docs.filter(place < min(1.0, sample / max(total, 1))).select("text"), count, "what string, a string, b string")
    counts = seen.groupBy("what", "a", "b").count().collect()  # shapes and labels are few by construction
    shapes: dict[str, np.ndarray] = {}
    neighbours = np.ones((len(LABELS), len(LABELS)))
    for what, a, b, n in counts:
        if what == "shape":
            shapes.setdefault(a, np.full(len(LABELS), 0.1))[LABELS.index(b)] += n
        else:
            neighbours[LABELS.index(a), LABELS.index(b)] += n
    # neighbours count by how much more often they meet than by chance, bounded so that shapes lead
    lift = np.log(neighbours * neighbours.sum() / neighbours.sum(axis=1, keepdims=True) / neighbours.sum(axis=0, keepdims=True))
    agree = np.where(np.eye(len(LABELS), dtype=bool), 0.0, -3.0)
    agree[-1, :-1] = agree[:-1, -1] = -2.0  # a token that patterns miss may still repeat one that they find
    return SkipChain({k: np.log(v / v.sum()) for k, v in shapes.items()}, np.clip(lift, -0.5, 0.5), agree)


def find_personal_data(docs: DataFrame, model: SkipChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: id, base and added, both arrays of (start,
    end, kind) in code points, end exclusive, in text order. A null or empty
    text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            both = [shared.value.spans(text) if text else ([], []) for text in batch.column("text").to_pylist()]
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in pair[i]] for pair in both], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "added"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = "array<struct<start: int, end: int, kind: string>>"
    return map_arrow(picked, run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, base {spans}, added {spans}")


def span_text(spans) -> F.Column:
    """Spans as kind:start:end, by start and then in the order of ``KINDS``."""
    order = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> F.Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = documents(spark, base)
    found = find_personal_data(docs, learn(docs))
    return found.select("doc_id", *map(count_of, KINDS), F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        span_text(F.concat("base", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))
