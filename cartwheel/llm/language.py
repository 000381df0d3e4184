"""Language identification with n-gram filters that answer for all languages at once.

Learning counts byte n-grams per language over a bounded sample of labelled
documents. A language holds an n-gram if the n-gram is about as frequent in it
as in the language where it is most frequent. All languages share one Bloom
filter whose cells are bit masks, one bit per language: the bits left after
AND-ing an n-gram's cells name the languages that hold it. A text's hits per
language, less the false positives expected from how full that language's bits
are, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, map_arrow, text_slices

UNDETERMINED = "und"
GRAM = 4
# Labelled documents that learning reads per language, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 2000
# Most frequent n-grams kept per language.
GRAMS_PER_LANGUAGE = 30_000
# An n-gram belongs to a language if its share there is at least this part of its largest share.
RELATIVE_SHARE = 0.35
CELLS = 1 << 20
# Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# A text with a smaller part of its n-grams known to any language is taken as no language.
MIN_EVIDENCE = 0.05


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of lower-cased texts as 32-bit numbers, and the row of each.

    ASCII digits, punctuation and controls count as blanks; an n-gram with two
    blanks in a row, or across two texts, tells nothing and is left out.
    """
    parts = [f" {text.lower()} ".encode() if text else b"" for text in texts]
    data = np.frombuffer(b"".join(parts) + b"\0" * GRAM, np.uint8)
    rows = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    data = SEPARATORS[data]
    codes = data[:-GRAM].astype(np.uint32)
    for i in range(1, GRAM):
        codes |= data[i:i - GRAM].astype(np.uint32) << np.uint32(8 * i)
    whole = np.zeros(len(codes), bool)
    last = len(codes) - GRAM + 1
    if last > 0:
        blanks = (data[:-1] == 32) & (data[1:] == 32)
        doubled = np.concatenate([[0], np.cumsum(blanks)])
        whole[:last] = (rows[:last] == rows[GRAM - 1:]) & (doubled[GRAM - 1:GRAM - 1 + last] == doubled[:last])
    return codes[whole], rows[whole]


# Bytes of letters stay; ASCII digits, punctuation and controls become blanks.
SEPARATORS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def cell_of(codes: np.ndarray, multiplier: int, cells: int) -> np.ndarray:
    mixed = codes * np.uint32(multiplier)
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(cells - 1)


@dataclass
class LanguageFilter:
    """Bit masks per cell, in slices of 64 languages, and each language's false-positive rate."""

    languages: list[str]
    slices: list[np.ndarray]
    chance: np.ndarray

    @classmethod
    def build(cls, members: pd.DataFrame, languages: list[str], cells: int = CELLS) -> LanguageFilter:
        """``members``: lang, gram pairs that the filter must hold."""
        slices = [np.zeros(cells, np.uint64) for _ in range(0, max(len(languages), 1), 64)]
        chance = np.zeros(len(languages))
        for i, language in enumerate(languages):
            codes = members.loc[members["lang"] == language, "gram"].to_numpy().astype(np.uint32)
            bit, part = np.uint64(1 << (i % 64)), slices[i // 64]
            for multiplier in HASHES:
                part[cell_of(codes, multiplier, cells)] |= bit
            chance[i] = np.mean((part & bit) != 0) ** len(HASHES)
        return cls(languages, slices, chance)

    def hits(self, codes: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Per row, its n-grams and how many of them each language holds."""
        out = np.zeros((count, len(self.languages)))
        for part, masks in enumerate(self.slices):
            found = np.bitwise_and.reduce([masks[cell_of(codes, m, len(masks))] for m in HASHES])
            for i in range(64 * part, min(64 * part + 64, len(self.languages))):
                held = (found >> np.uint64(i % 64)) & np.uint64(1)
                out[:, i] = np.bincount(rows, held, count)
        return np.bincount(rows, minlength=count), out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (its part of all corrected hits) and evidence (its part of the text's n-grams).

        Texts too short for an n-gram get the most frequent language, score 0 and evidence 1.
        """
        total, hits = self.hits(*grams(texts), len(texts))
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        share = np.maximum(hits / np.maximum(total, 1)[:, None] - self.chance, 0) / (1 - self.chance)
        best = share.argmax(axis=1)
        evidence = share.max(axis=1)
        score = evidence / np.maximum(share.sum(axis=1), 1e-12)
        lettered = [bool(text) and any(map(str.isalpha, text)) for text in texts]
        names = [self.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)]
        known = np.array(lettered, bool)
        return names, np.where(known, score, 0.0), np.where(known, np.where(total > 0, evidence, 1.0), 0.0)


def learn(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilter:
    """Fit the filter on doc_id, text, lang rows; null texts and languages teach nothing.

    Reads about ``sample`` whole documents per language, so what reaches the
    driver is bounded by languages times ``per_language`` n-grams.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageFilter([], [np.zeros(CELLS, np.uint64)], np.zeros(0))
    place = F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1) / float(1 << 30)
    parts = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, sample / n)))])
    chosen = labelled.filter(place < parts[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                codes, n = np.unique(grams(texts.tolist())[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "gram": codes.astype(np.int64), "n": n.astype(np.int64)})

    seen = map_arrow(chosen, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequent = (seen.withColumn("total", F.sum("n").over(Window.partitionBy("lang")))
                .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
                .filter(F.col("place") <= per_language)
                .select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).toPandas())
    largest = frequent.groupby("gram")["share"].transform("max")
    return LanguageFilter.build(frequent[frequent["share"] >= RELATIVE_SHARE * largest],
                                sorted(counts, key=lambda lang: (-counts[lang], lang)))


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: id, lang_pred, score (0 to 1), evidence (0 to 1).

    Texts that are null or hold no letter are ``und`` with score 0. Ties go to
    the language with most labelled documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            names, score, evidence = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(evidence)],
                                             ["doc_id", "lang_pred", "score", "evidence"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return map_arrow(picked, run, f"doc_id {kind}, lang_pred string, score double, evidence double")


def held_out(doc_id) -> F.Column:
    """A fixed fifth of the documents, kept from learning to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def language_job(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a fifth of the labels is held out from learning."""
    docs = documents(spark, base)
    model = learn(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "evidence")


def language_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are in no known language: null texts, texts without letters or without evidence."""
    found = identify(docs, learn(docs.filter(~held_out(F.col("doc_id")))))
    good = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("evidence") >= MIN_EVIDENCE)).select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)
